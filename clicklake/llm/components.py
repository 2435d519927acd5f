"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicklake.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest node.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node and its smaller neighbours on the smallest of these. Edges never
    grow in number, and the rounds grow with the logarithm of the longest path.
    Null ends are left out; a graph without edges gives no rows.

    Spark's driver keeps a thread for a minute for every shuffle and broadcast, so a
    round turns edges around within their rows rather than by unions, which would
    repeat the shuffles in front of them.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        least = _both(edges, ("a", "b"), ("b", "a")).groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hung = edges.join(least.toDF("b", "root"), "b").select("a", F.col("root").alias("b")).distinct()
        joined = hung.join(hung.groupBy("a").agg(F.min("b").alias("root")), "a")
        edges = stored(_both(joined, ("a", "root"), ("b", "root")).where("a <> b").distinct(), "edges")
        before, now = now, _state(edges)
    return _both(edges, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")


def _both(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Edges (a, b) between each of these pairs of columns."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends))))


def _state(edges: DataFrame) -> Row:
    """Equal for equal sets of edges."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
