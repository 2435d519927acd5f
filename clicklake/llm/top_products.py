"""Exact search for the largest inner products, in buckets of vectors of like length.

1. Components become whole numbers, and the vectors are ordered by length, longest
   first. Consecutive ones form buckets of bounded size, the queries among them
   blocks of bounded size.
2. Every query meets the bucket of the longest vectors. Its k-th best product there
   is a lower bound for its result.
3. A query goes on to those buckets only whose longest vector could still reach
   that bound. In such a bucket the bound is a least cosine. Where it is high, only
   vectors whose component at the query's largest one is near enough to it are
   tried; elsewhere those that are long enough. What is left is multiplied exactly.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.numbered import numbered
from clicklake.llm.stored import stored

SCALE = 64
TOP = 20
_BUCKET_CELLS = 1 << 22
_BLOCK_CELLS = 1 << 23
_PRODUCTS_AT_ONCE = 1 << 22
_COORDINATE_COSINE = 0.8
_ROUNDING = 1e-6
_KEYS = ["size", "bucket", "block"]
_FOUND = "query long, query_id long, row long, vec_id long, score long"


def _rows(column: pa.ChunkedArray, count: int, size: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(count, size)


def _exact(queries: np.ndarray, vectors: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """Both sides in the smallest type that holds every product and partial sum exactly."""
    if largest < 2**53:
        kind = np.float32 if largest < 2**24 else np.float64
        return queries.astype(kind), vectors.astype(kind)
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries), whole(vectors)


def _near_axis(query: np.ndarray, cosine: float, directions: np.ndarray, orders: dict[int, np.ndarray]) -> np.ndarray:
    """Vectors that may have at least this cosine with the query, judged by its largest component.

    Two directions that are at most an angle apart stand at angles to any axis that differ by no more.
    """
    axis = int(np.argmax(np.abs(query)))
    if axis not in orders:
        orders[axis] = np.argsort(directions[:, axis])
    order = orders[axis]
    own, apart = np.arccos(np.clip(query[axis], -1, 1)), np.arccos(min(1.0, cosine))
    low, high = np.cos(min(np.pi, own + apart)) - _ROUNDING, np.cos(max(0.0, own - apart)) + _ROUNDING
    ordered = directions[order, axis]
    return order[np.searchsorted(ordered, low, "left") : np.searchsorted(ordered, high, "right")]


def _search(asked: pa.Table, held: pa.Table, top: int) -> pa.Table:
    """The ``top`` best vectors of one bucket for each query of one block, as far as they reach its bound."""
    held = held.sort_by([("length", "descending")])
    size = asked["size"][0].as_py()
    queries, vectors = (_rows(t["parts"], len(t), size) for t in (asked, held))
    query_lengths, lengths = (t["length"].to_numpy() for t in (asked, held))
    query_rows, rows, ids = asked["row"].to_numpy(), held["row"].to_numpy(), held["vec_id"].to_numpy()
    turn = np.empty(len(held), np.int64)
    turn[np.lexsort((rows, ids))] = np.arange(len(held))  # of equal products the smaller id comes first
    bounds = asked["bound"].to_numpy()
    exact_queries, exact_vectors = _exact(queries, vectors, query_lengths.max() * lengths[0])
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(at: np.ndarray, chosen: np.ndarray, products: np.ndarray) -> None:
        other = query_rows[at] != rows[chosen]
        at, chosen, products = at[other], chosen[other], products[other]
        order = np.lexsort((turn[chosen], -products, at))
        at, chosen, products = at[order], chosen[order], products[order]
        best = np.arange(len(at)) - np.searchsorted(at, at) < top
        found.append((at[best], chosen[best], products[best]))

    with np.errstate(divide="ignore", invalid="ignore"):
        # the least length that reaches the bound, and the least cosine with the longest vector
        least = np.where(bounds > 0, bounds / query_lengths, 0.0) * (1 - _ROUNDING)
        cosines = np.where(bounds > 0, least / lengths[0], -1.0)
        directions = np.nan_to_num(vectors / lengths[:, None]) if (cosines >= _COORDINATE_COSINE).any() else vectors
    orders: dict[int, np.ndarray] = {}
    for at in np.flatnonzero((cosines >= _COORDINATE_COSINE) & (cosines <= 1)):
        chosen = _near_axis(queries[at] / query_lengths[at], cosines[at], directions, orders)
        products = exact_vectors[chosen] @ exact_queries[at]
        reached = products >= bounds[at]
        keep(np.full(int(reached.sum()), at), chosen[reached], products[reached])

    by_length = np.flatnonzero(cosines < _COORDINATE_COSINE)
    step = max(1, _PRODUCTS_AT_ONCE // len(held))
    for start in range(0, len(by_length), step):
        part = by_length[start : start + step]
        long_enough = int(np.searchsorted(-lengths, -least[part].min(), "right"))
        products = exact_queries[part] @ exact_vectors[:long_enough].T
        bound = bounds[part]
        if long_enough > top + 1:  # one more than asked for, as the query itself may be among them
            bound = np.maximum(bound, np.partition(products, long_enough - top - 1, axis=1)[:, long_enough - top - 1])
        at, chosen = np.nonzero(products >= bound[:, None])
        keep(part[at], chosen, products[at, chosen])

    at, chosen, products = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3
    if products.dtype == object:
        products = np.clip(products, -(2**63), 2**63 - 1)
    score = products.astype(np.int64)
    return pa.table({"query": query_rows[at], "query_id": asked["vec_id"].to_numpy()[at], "row": rows[chosen], "vec_id": ids[chosen], "score": score})


def _met(asked: DataFrame, table: DataFrame, top: int) -> DataFrame:
    """Search each query's bucket for it; every task holds one bucket and one block of queries."""
    tiles = asked.select(*_KEYS).distinct()
    held = table.select("size", "bucket", "row", "vec_id", "parts", "length").join(tiles, ["size", "bucket"])
    asked = asked.toDF(*asked.columns)  # columns of its own: both sides come from one table
    return asked.groupBy(*_KEYS).cogroup(held.groupBy(*_KEYS)).applyInArrow(lambda left, right: _search(left, right, top), _FOUND)


def top_products(vectors: DataFrame, asks: Column, top: int = TOP) -> DataFrame:
    """For each query its ``top`` vectors by inner product, the query's own row left out.

    ``vectors`` has vec_id and embedding; the rows where ``asks`` holds are the
    queries. Each component x counts as floor(64 * x). Columns: query_id, rank
    from 1, vec_id and score; ties go to the smaller id. Where fewer vectors
    exist, all are returned. Vectors that are null, or hold a null or a component
    that is not finite, take no part, nor do rows without an id. Vectors meet only
    those of the same number of components. Rows that share an id or a vector
    count each for itself. Components and scores beyond the range of a long count
    as its nearest end.

    Every query is held against all vectors, in tiles of bounded size; only what
    its bound rules out is skipped.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    table = vectors.where(F.col("vec_id").isNotNull() & whole).select(
        F.col("vec_id").cast("long"), F.coalesce(asks, F.lit(False)).alias("asks"), scaled.alias("parts"), F.size("embedding").alias("size")
    )
    squares = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x)
    table = numbered(table.withColumn("length", F.sqrt(squares)), "size", F.desc("length"), "vec_id")
    place = F.col("row") * F.greatest("size", F.lit(1))
    table = table.withColumn("bucket", F.floor(place / _BUCKET_CELLS)).withColumn("block", F.floor(place / _BLOCK_CELLS))

    buckets = table.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    first = buckets.groupBy("size").agg(F.min("bucket").alias("bucket"))
    queries = table.where("asks").select("size", "block", "row", "vec_id", "parts", "length")
    unbound = F.lit(float("-inf")).alias("bound")
    start = stored(_met(queries.join(first, "size").select("*", unbound), table, top), "first-products")

    reached = start.groupBy("query").agg(F.when(F.count("*") >= top, F.min("score")).cast("double").alias("least"))
    bounded = queries.join(reached, queries["row"] == reached["query"], "left").drop("query")
    bounded = bounded.withColumn("bound", F.coalesce("least", F.lit(float("-inf")))).drop("least")
    others = buckets.join(first, ["size", "bucket"], "left_anti")
    onward = bounded.join(others, "size").where(F.col("length") * F.col("longest") * (1 + _ROUNDING) >= F.col("bound")).drop("longest")
    found = start.union(_met(onward, table, top))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest products of every twentieth embedding with all others."""
    vectors = spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)
