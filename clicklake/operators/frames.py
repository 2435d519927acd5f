"""Helpers that combine small DataFrames without joins, and a
materialization point for plans that read one input twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.config import fresh_folder


def one_row(*parts: DataFrame) -> DataFrame:
    """Put single-row aggregates with distinct columns side by side in one row.

    The parts are stacked and folded with ``max`` per column (each column is
    set in exactly one part), which avoids joining them.
    """
    columns = [c for p in parts for c in p.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def stacked(parts: list[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from Parquet in the shared scratch folder.

    For operators that read one input in several branches: without it each
    branch would recompute the whole upstream plan (for the enriched view: four
    parses, deduplications and joins). The files outlive a lost executor and cut
    the lineage, and each branch reads only the columns it needs.
    """
    folder = fresh_folder(df.sparkSession, "intermediate")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
