"""The landing layer: one append-only table of raw messages per feed.

Each landing table has the same six columns: the load time of the insert
block, the delivery position (topic, partition, offset), the broker time and
the raw message text, never parsed on load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = ("browser", "location", "device", "geo")

LANDING_TABLES = {
    "browser": "browser_raw",
    "location": "location_raw",
    "device": "device_raw",
    "geo": "geo_raw",
}

TOPICS = {
    "browser": "browser_events",
    "location": "location_events",
    "device": "device_events",
    "geo": "geo_events",
}

LANDING_COLUMNS = ("ingest_ts", "kafka_topic", "kafka_partition", "kafka_offset", "kafka_ts", "raw")

LANDING_SCHEMA = (
    "ingest_ts timestamp, kafka_topic string, kafka_partition int, "
    "kafka_offset bigint, kafka_ts timestamp, raw string"
)

# Direct inserts (no broker) carry these delivery values.
DIRECT_TOPIC = ""
DIRECT_PARTITION = -1
DIRECT_OFFSET = -1


def table_path(root: str, table: str) -> str:
    """Location of a named table under a data folder (``<root>/<table>.parquet``)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, table))


def read_landing(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The landing table of ``feed`` with its six columns in their usual order."""
    return read_table(spark, root, LANDING_TABLES[feed]).select(*LANDING_COLUMNS)


# A landing table that grows has one folder per writer: Spark reads a folder that
# a stream writes through the stream's own log, which knows no other files.
STREAMED, DIRECT = "streamed", "direct"


def landed_path(root: str, feed: str, writer: str) -> str:
    """Folder of one writer's rows in a growing landing table."""
    return f"{root.rstrip('/')}/{LANDING_TABLES[feed]}/{writer}"


def read_landed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """All rows of a growing landing table, streamed and loaded directly."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    parts = [spark.createDataFrame([], LANDING_SCHEMA)]
    for writer in (STREAMED, DIRECT):
        path = landed_path(root, feed, writer)
        if hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop(path)):
            parts.append(spark.read.schema(f"{LANDING_SCHEMA}, ingest_month int").parquet(path).select(*LANDING_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def read_all_landing(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All four landing tables, by feed name."""
    return {feed: read_landing(spark, root, feed) for feed in FEEDS}


def with_feed_name(feeds: dict[str, DataFrame]) -> DataFrame:
    """Stack landing tables into one DataFrame with a leading ``feed`` column.

    ``feed`` is the landing table name (``browser_raw``, ...).
    """
    parts = [
        df.select(F.lit(LANDING_TABLES[feed]).alias("feed"), *LANDING_COLUMNS)
        for feed, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)
