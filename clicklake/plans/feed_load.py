"""The whole load of feed files (publish, count, land, add files that bypass the topics), and its repair after an outage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.config import fresh_folder
from clicklake.operators import landing_gaps
from clicklake.operators.frames import checkpointed
from clicklake.sources import lines as L
from clicklake.sources.landing import FEEDS, LANDING_TABLES, read_landed, with_feed_name
from clicklake.streaming.jobs import land_feeds


def load_feed_files(
    spark: SparkSession, topic_files: Mapping[str, str], direct_files: Mapping[str, str], landing_root: str, as_of: datetime | None = None, limit: int = 0
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load feed files into the landing tables under ``landing_root``.

    ``topic_files`` and ``direct_files`` give a path by feed name; lines of the
    first go through a new topic of one partition, those of the second straight into
    the tables with load time ``as_of``. ``limit`` keeps the first lines of each file, 0
    all. A missing file or a negative limit fails before anything is written, and
    a load that publishes no message fails before anything is landed. Returns the
    messages per topic and the landing tables by feed.
    """
    to_publish, direct = ({feed: L.read_lines(spark, path, limit) for feed, path in files.items()} for files in (topic_files, direct_files))
    topics = fresh_folder(spark, "topics")
    sources = {feed: {"format": "parquet", "path": f"{topics}/{feed}"} for feed in to_publish}
    for feed, lines in to_publish.items():
        L.publish(L.topic_messages(lines, feed), sources[feed])
    published = L.require_any(L.message_counts(spark.read.parquet(*(s["path"] for s in sources.values()))))
    land_feeds(spark, sources, landing_root, fresh_folder(spark, "landing-progress"))
    for feed, lines in direct.items():
        L.append_landing(L.load_raw(lines, as_of), landing_root, feed)
    return published, {feed: read_landed(spark, landing_root, feed) for feed in {**to_publish, **direct}}


def repair_landing(spark: SparkSession, topics: DataFrame, landing_root: str, as_of: datetime | None = None) -> DataFrame:
    """Land the messages that the topics hold but the growing landing tables lack; the gaps they formed.

    ``topics`` has the topics' messages in the shape of landing rows, with a ``feed``
    column. Rows that are there stay as they are. A run that stops half-way is
    repeated: it finds only what is still missing, and a complete one finds nothing.
    """
    landed = with_feed_name({f: read_landed(spark, landing_root, f) for f in FEEDS})
    marked = checkpointed(landing_gaps.marked_messages(topics, landed))
    lost = landing_gaps.missing_rows(marked, as_of)
    for feed in FEEDS:
        L.append_landing(lost.where(F.col("feed") == LANDING_TABLES[feed]).drop("feed"), landing_root, feed)
    return landing_gaps.gaps(marked)
