"""Feed files of JSON lines: loading them without a broker and publishing them.

A feed file holds one message per line and is never parsed here. Lines are
stripped of surrounding white space and blank lines are skipped, as the
producers do before sending.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.config import timestamp_lit
from clicklake.sources.landing import (
    DIRECT, DIRECT_OFFSET, DIRECT_PARTITION, DIRECT_TOPIC, LANDING_COLUMNS, TOPICS, landed_path,
)
from clicklake.functions.scalars import month_key, utc_date

# Unicode white space at either end of a line.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def read_lines(spark: SparkSession, path: str, limit: int = 0) -> DataFrame:
    """Kept lines of a feed file (or folder of files) as a ``line`` column.

    ``limit`` 0 keeps every line; ``n > 0`` keeps the first ``n`` kept lines
    in file order; a negative limit is an error.
    """
    if limit < 0:
        raise ValueError("limit must be 0 (all lines) or positive")
    lines = (
        spark.read.text(path)
        .select(F.regexp_replace("value", _EDGE_SPACE, "").alias("line"),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"))
        .withColumn("_pos", F.monotonically_increasing_id())
        .filter(F.col("line") != "")
    )
    if limit > 0:
        lines = lines.orderBy("_file", "_block", "_pos").limit(limit)
    return lines.select("line")


def load_raw(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Landing rows for lines inserted directly: no topic, partition -1, offset -1,
    broker time equal to the load time ``as_of``."""
    stamp = timestamp_lit(as_of)
    return lines.select(
        stamp.alias("ingest_ts"),
        F.lit(DIRECT_TOPIC).alias("kafka_topic"),
        F.lit(DIRECT_PARTITION).cast("int").alias("kafka_partition"),
        F.lit(DIRECT_OFFSET).cast("bigint").alias("kafka_offset"),
        stamp.alias("kafka_ts"),
        F.col("line").alias("raw"),
    )


def append_landing(rows: DataFrame, root: str, feed: str) -> None:
    """Append rows to a feed's growing landing table, partitioned by month of load.

    They stand beside the rows that a stream lands there; :func:`~clicklake.sources.landing.read_landed`
    reads both.
    """
    (rows.select(*LANDING_COLUMNS, month_key(utc_date(F.col("ingest_ts"))).alias("ingest_month"))
     .write.mode("append").partitionBy("ingest_month").parquet(landed_path(root, feed, DIRECT)))


def topic_messages(lines: DataFrame, feed: str) -> DataFrame:
    """Keyless messages of one feed's topic: ``topic``, ``key`` (NULL), ``value``."""
    return lines.select(
        F.lit(TOPICS[feed]).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
    )


def with_positions(messages: DataFrame) -> DataFrame:
    """Messages of one topic with the position a broker would give them.

    Adds ``partition`` 0, gapless ``offset`` from 0 and ``timestamp``. Each task
    counts its rows and numbers them from where the tasks before it end, so the
    messages are never sorted or gathered.
    """
    numbered = messages.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    sizes = sorted(numbered.groupBy("_task").count().collect())  # one row per task
    before = [(task, sum(n for _, n in sizes[:i])) for i, (task, _) in enumerate(sizes)]
    starts = messages.sparkSession.createDataFrame(before, "_task int, _start long")
    return numbered.join(F.broadcast(starts), "_task").select(
        *messages.columns, F.lit(0).alias("partition"), (F.col("_start") + F.col("_row")).alias("offset"), F.current_timestamp().alias("timestamp")
    )


def publish(messages: DataFrame, sink: dict[str, str]) -> None:
    """Write messages to a topic sink.

    ``sink`` holds writer options. With ``format='kafka'`` they go to the
    broker (``kafka.bootstrap.servers`` and friends); any other format, such
    as ``parquet`` with a ``path``, stores them as files of a topic with one
    partition, which is what a broker-less deployment and the tests use. Such a
    folder takes one call per topic, as offsets start at 0.
    """
    options = dict(sink)
    fmt = options.pop("format", "kafka")
    rows = messages if fmt == "kafka" else with_positions(messages)
    rows.write.format(fmt).options(**options).save()


def message_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic (``topic``, ``messages``)."""
    return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def require_any(counts: DataFrame, column: str = "messages") -> DataFrame:
    """Fail when the total of ``column`` is zero; otherwise return ``counts``."""
    total = counts.agg(F.coalesce(F.sum(column), F.lit(0)).alias("t")).first()["t"]
    if total == 0:
        raise RuntimeError("no messages were published")
    return counts


def conform(df: DataFrame, target: DataFrame | None = None, schema=None, defaults: dict[str, object] | None = None,
            add_new_columns: bool = False) -> DataFrame:
    """Shape ``df`` to a table's columns by name.

    Columns the table lacks are dropped (or kept at the end with
    ``add_new_columns``); columns ``df`` lacks get ``defaults`` (NULL when no
    default is given), cast to the table's type.
    """
    schema = schema or target.schema
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    if add_new_columns:
        known = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in known]
    return df.select(*cols)


def append_conformed(spark: SparkSession, df: DataFrame, path: str, defaults: dict[str, object] | None = None,
                     add_new_columns: bool = False) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` by column name and return the table.

    New columns, when allowed, are added to the table; older files read them
    as NULL through schema merging.
    """
    current = spark.read.option("mergeSchema", "true").parquet(path)
    conform(df, current, defaults=defaults, add_new_columns=add_new_columns).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
