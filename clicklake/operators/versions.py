"""Deduplication and versioning.

Operators on landed messages are grouped aggregations rather than windows: Spark
aggregates each input partition before the shuffle (partial aggregation), so
a key that carries a large share of the rows, such as a crawler's visit,
still reaches the reducer as one pre-reduced row per map task instead of
piling every row into one task. :func:`snapshot` reads typed tables, where a key
has one row a month, and is a window: each row travels once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the newest whole row per key, newest meaning the greatest ``order`` (columns of ``df``).

    Rows that tie in ``order`` are told apart by their other columns, so the
    result is deterministic. Each row travels once, with its order in front: a
    raw message that takes part in the order is not sent a second time.
    Output columns keep the input's order.
    """
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in df.columns])


def snapshot(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_columns: Sequence[str],
    row_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per key holding the newest non-NULL value of each column.

    Each of ``value_columns`` takes the value of the newest row where it is not
    NULL (NULL when it never is); each of ``row_columns`` is taken from the
    newest row as it is. Meant for few rows per key: all of them meet in one task.
    """
    versions = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    whole = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    newest = [F.first(c, ignorenulls=True).over(whole).alias(c) for c in value_columns]
    rows = df.select(key, *newest, *row_columns, F.row_number().over(versions).alias("_version"))
    return rows.where("_version = 1").drop("_version")


def drop_redelivered(stacked: DataFrame) -> DataFrame:
    """Remove repeated deliveries of one broker message.

    ``stacked`` holds landing rows with a ``feed`` column. Direct inserts
    (offset -1, or none) are all kept. Other rows keep one row per (feed, topic,
    partition, offset, broker time): the earliest load, ties broken by the
    smallest raw text. A message resent under a new offset is a different
    message and stays.
    """
    return stacked.filter(is_direct()).unionByName(first_deliveries(stacked.filter(~is_direct()))).select(*stacked.columns)


DELIVERY = ("feed", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_ts")


def is_direct() -> Column:
    """Whether a landing row was inserted directly, without a broker."""
    return F.coalesce(F.col("kafka_offset"), F.lit(-1)) == -1


def first_deliveries(brokered: DataFrame) -> DataFrame:
    """The earliest load of each broker message, ties broken by the smallest raw text."""
    first = brokered.groupBy(*DELIVERY).agg(F.min(F.struct("ingest_ts", "raw")).alias("_first"))
    return first.select(*DELIVERY, "_first.ingest_ts", "_first.raw").select(*brokered.columns)


# --- Reference SQL (DuckDB) -------------------------------------------------

DROP_REDELIVERED_SQL = """
WITH s AS (""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS feed, ingest_ts, kafka_topic, kafka_partition, kafka_offset, kafka_ts, raw FROM {t}"
    for t in ("browser_raw", "location_raw", "device_raw", "geo_raw")) + """)
SELECT * FROM s WHERE kafka_offset = -1
UNION ALL
SELECT feed, m.ingest_ts, kafka_topic, kafka_partition, kafka_offset, kafka_ts, m.raw FROM (
  SELECT feed, kafka_topic, kafka_partition, kafka_offset, kafka_ts, min({'ingest_ts': ingest_ts, 'raw': raw}) AS m
  FROM s WHERE kafka_offset <> -1 GROUP BY ALL)
"""
