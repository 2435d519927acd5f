"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklake.config import fresh_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once to the cluster's shared scratch folder and read it from there.

    Cuts the lineage: whatever reads the result never repeats the work behind it.
    """
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
