"""Messages that the topics hold but the landing tables lack, and the gaps they form.

Within a topic partition, a missing message belongs to the gap that is named by
the number of landed messages before it. That number is a running count. It is
taken within short stretches of offsets and added to the counts of the stretches
before, so no task orders a whole topic partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.config import timestamp_lit
from clicklake.operators.versions import DELIVERY, first_deliveries, is_direct
from clicklake.sources.landing import LANDING_COLUMNS

STRETCH = 100_000
_PARTITION = ["feed", "kafka_topic", "kafka_partition"]


def marked_messages(topics: DataFrame, landed: DataFrame) -> DataFrame:
    """Each message of the topics once, with ``missing``: no landed row has its topic, partition, offset and broker time.

    Both sides hold landing rows with a ``feed`` column; direct inserts take no part.
    """
    known = landed.where(~is_direct()).select(*DELIVERY).distinct().withColumn("_landed", F.lit(True))
    messages = first_deliveries(topics.where(~is_direct()).select("feed", *LANDING_COLUMNS))
    return messages.join(known, list(DELIVERY), "left").withColumn("missing", F.col("_landed").isNull()).drop("_landed")


def gaps(marked: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The longest runs of missing messages that follow each other, by (offset, broker time).

    Columns: feed, kafka_topic, kafka_partition, first_offset, first_kafka_ts,
    last_offset, last_kafka_ts, messages.
    """
    at = F.struct("kafka_offset", "kafka_ts")
    placed = marked.select(*_PARTITION, at.alias("at"), "missing", F.floor(F.col("kafka_offset") / stretch).alias("stretch"))
    landed = F.count_if(~F.col("missing"))
    # one row per stretch: few enough to be ordered within their topic partition
    earlier = Window.partitionBy(*_PARTITION).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(*_PARTITION, "stretch").agg(landed.alias("landed"), F.count_if("missing").alias("lost"))
    stretches = stretches.withColumn("before", F.coalesce(F.sum("landed").over(earlier), F.lit(0))).where("lost > 0")
    within = Window.partitionBy(*_PARTITION, "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.join(stretches.select(*_PARTITION, "stretch", "before"), [*_PARTITION, "stretch"])
    counted = counted.withColumn("gap", F.col("before") + landed.over(within)).where("missing")
    runs = counted.groupBy(*_PARTITION, "gap").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("messages"))
    return runs.select(
        *_PARTITION, F.col("first.kafka_offset").alias("first_offset"), F.col("first.kafka_ts").alias("first_kafka_ts"),
        F.col("last.kafka_offset").alias("last_offset"), F.col("last.kafka_ts").alias("last_kafka_ts"), "messages",
    )


def missing_rows(marked: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The missing messages as landing rows with a ``feed`` column, loaded at ``as_of`` and otherwise unchanged."""
    return marked.where("missing").withColumn("ingest_ts", timestamp_lit(as_of)).select("feed", *LANDING_COLUMNS)
