"""Structured Streaming jobs over the landing layer.

Sources are either a broker topic (``format='kafka'``) or a folder of files
with the same columns, which is what deployments without a broker and the
tests use. Every query has a checkpoint, so a stopped job resumes from its
saved positions. Batch-level work runs in ``foreachBatch`` against the
:class:`~clicklake.sources.tables.TableStore`, where each batch adds only the rows
it changed; one repeated after a failure keeps what its earlier try had
completed. Jobs that refresh shared tables read the four landing streams as one
union (each source keeps its own positions), so one writer owns each table.

There are no stream-stream joins: context for a visit may arrive days after
its events, and a watermarked join would drop it. Late context instead
triggers a rebuild of the keys it touches.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.config import to_utc
from clicklake.functions.scalars import bucket_start, month_key, utc_date
from clicklake.operators import entities, typed
from clicklake.operators.versions import DELIVERY, first_deliveries, is_direct, snapshot
from clicklake.plans.batch import CLICK_TABLE, EVENT_TABLE, read_click, read_event, stored_event
from clicklake.sources.landing import FEEDS, LANDING_COLUMNS, LANDING_SCHEMA, LANDING_TABLES, STREAMED, landed_path
from clicklake.sources.tables import TableStore

KAFKA_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


# -- sources ---------------------------------------------------------------------

def topic_stream(spark: SparkSession, source: Mapping[str, str]) -> DataFrame:
    """Messages of one topic: ``topic, partition, offset, timestamp, value``.

    ``source`` holds reader options; ``format='kafka'`` reads the broker
    (``subscribe``, ``kafka.bootstrap.servers``, ...), any other format reads
    a folder (``path``) of files with those columns.
    """
    options = dict(source)
    fmt = options.pop("format", "kafka")
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(KAFKA_SCHEMA)
    path = options.pop("path", None)
    reader = reader.options(**options)
    stream = reader.load(path) if path else reader.load()
    return stream.select("topic", "partition", "offset", "timestamp", "value")


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table folder (files at any depth) read as a stream, with its six columns.

    The stream's checkpoint remembers the files it has read. Files are new to it
    however late they appear, unless their own time stamp is over a year older
    than that of the newest one.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", "366d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*LANDING_COLUMNS)


def landing_streams(spark: SparkSession, paths: Mapping[str, str], max_files_per_trigger: int | None = None,
                    label_with_table: bool = False) -> DataFrame:
    """The landing streams of several feeds as one stream with a ``feed`` column.

    ``feed`` holds the feed name (``browser``), or the landing table name
    (``browser_raw``) with ``label_with_table``.
    """
    parts = [landing_stream(spark, paths[f], max_files_per_trigger).select(
                 F.lit(LANDING_TABLES[f] if label_with_table else f).alias("feed"), *LANDING_COLUMNS)
             for f in FEEDS if f in paths]
    return reduce(DataFrame.unionByName, parts)


def _run(query, available_now: bool) -> None:
    if available_now:
        query.awaitTermination()


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


# -- landing --------------------------------------------------------------------------

def land_feeds(
    spark: SparkSession,
    sources: Mapping[str, Mapping[str, str]],
    landing_root: str,
    checkpoint_root: str,
    available_now: bool = True,
):
    """Four independent consumers appending each topic to its landing table.

    Each message becomes one landing row stamped with the job's own load
    time; bad payloads are kept verbatim. Landing tables are partitioned by
    month of load. Returns the started queries (already finished with
    ``available_now``).
    """
    queries = []
    for feed, source in sources.items():
        rows = topic_stream(spark, source).select(
            F.current_timestamp().alias("ingest_ts"),
            F.col("topic").alias("kafka_topic"),
            F.col("partition").cast("int").alias("kafka_partition"),
            F.col("offset").cast("bigint").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("value").cast("string").alias("raw"),
        ).withColumn("ingest_month", month_key(utc_date(F.col("ingest_ts"))))
        table = LANDING_TABLES[feed]
        q = (_writer(rows, f"{checkpoint_root}/{table}", available_now)
             .format("parquet").partitionBy("ingest_month").queryName(f"land_{feed}")
             .start(landed_path(landing_root, feed, STREAMED)))
        queries.append(q)
    for q in queries:
        _run(q, available_now)
    return queries


# -- repeated deliveries ------------------------------------------------------------------

DIRECT_TABLE, BROKERED_TABLE = "delivered_direct", "delivered_by_broker"


def _each_batch(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool, work) -> StreamingQuery:
    """Run ``work`` on every micro-batch against the store, which writes each table once per batch."""
    def per_batch(rows: DataFrame, batch_id: int) -> None:
        store.begin(f"{checkpoint} {batch_id}")
        work(rows)

    query = _writer(stream, checkpoint, available_now).foreachBatch(per_batch).start()
    _run(query, available_now)
    return query


def drop_redelivered_stream(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Drop repeated deliveries of one broker message while rows stream in.

    ``stream`` has a ``feed`` column and the landing columns. Direct inserts are
    appended. Other rows are kept once per delivery, the earliest load, however
    late a copy comes: each batch adds its own first deliveries, and
    :func:`read_delivered` takes the first of all batches.
    """
    def work(rows: DataFrame) -> None:
        rows = rows.select("feed", *LANDING_COLUMNS).persist()
        try:
            store.append(rows.filter(is_direct()), DIRECT_TABLE)
            store.append(first_deliveries(rows.filter(~is_direct())), BROKERED_TABLE)
        finally:
            rows.unpersist()

    return _each_batch(stream, store, checkpoint, available_now, work)


def read_delivered(store: TableStore) -> DataFrame:
    """All rows that :func:`drop_redelivered_stream` has kept."""
    return store.read(DIRECT_TABLE).unionByName(first_deliveries(store.read(BROKERED_TABLE)))


# -- typed tables --------------------------------------------------------------------------

def _typed_batch(store: TableStore, rows: DataFrame) -> dict[str, DataFrame]:
    """Type one micro-batch of every feed: error rows appended, typed rows merged.

    Returns the distinct keys each feed touched, persisted; the caller releases them.
    """
    touched = {}
    for feed in FEEDS:
        spec = typed.SPECS[feed]
        parsed = typed.parse_feed(rows.filter(F.col("feed") == feed).select(*LANDING_COLUMNS), spec).persist()
        try:
            store.append(typed.quarantine(parsed), spec.errors_table)
            touched[feed] = _merge_typed(store, parsed, spec)
        finally:
            parsed.unpersist()
    return touched


def _merge_typed(store: TableStore, parsed: DataFrame, spec: typed.FeedSpec) -> DataFrame:
    """Add the batch's typed rows, newest per (key, month); the distinct keys they touch, persisted."""
    fresh = typed.typed_rows(parsed, spec)
    store.upsert(fresh, spec.typed_table, [spec.key, "part_month"], newest_by=typed.LANDING_VERSION)
    keys = typed.typed_rows(parsed, spec, deduplicate=False).select(spec.key).distinct().persist()
    keys.count()  # filled while the parsed rows are at hand
    return keys


def stream_typed_feeds(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type, tag, deduplicate and quarantine each feed's messages as they stream in."""
    def work(rows: DataFrame) -> None:
        for keys in _typed_batch(store, rows).values():
            keys.unpersist()

    return _each_batch(stream, store, checkpoint, available_now, work)


# -- event, visit and enriched tables ---------------------------------------------------------

ENRICHED_TABLE = "v_events_enriched"


def _refresh_entities(store: TableStore, touched: dict[str, DataFrame], as_of: datetime, enriched: bool) -> None:
    """Rebuild touched events and visits from the typed tables and, if asked, refresh their enriched rows."""
    event_keys = touched["browser"].unionByName(touched["location"]).distinct()
    click_keys = touched["device"].unionByName(touched["geo"]).distinct()

    def history(feed: str, keys: DataFrame) -> DataFrame:
        spec = typed.SPECS[feed]
        return store.read(spec.typed_table).select(*spec.typed_columns).join(keys, spec.key, "left_semi")

    events = entities.build_events(history("browser", event_keys), history("location", event_keys), as_of)
    store.upsert(stored_event(events), EVENT_TABLE, ["event_id"])
    clicks = entities.build_clicks(history("device", click_keys), history("geo", click_keys), as_of)
    store.upsert(clicks, CLICK_TABLE, ["click_id"])
    if enriched:
        event = read_event(store)
        affected = (event.join(event_keys, "event_id", "left_semi")
                    .unionByName(event.join(click_keys, "click_id", "left_semi")).dropDuplicates(["event_id"]))
        store.upsert(entities.enrich_events(affected, read_click(store)), ENRICHED_TABLE, ["event_id"])


def _refresh(stream: DataFrame, store: TableStore, checkpoint: str, as_of: datetime | None, available_now: bool,
             enriched: bool) -> StreamingQuery:
    as_of = to_utc(as_of)

    def work(rows: DataFrame) -> None:
        touched = _typed_batch(store, rows)
        try:
            _refresh_entities(store, touched, as_of, enriched)
        finally:
            for keys in touched.values():
                keys.unpersist()

    return _each_batch(stream, store, checkpoint, available_now, work)


def refresh_incremental(stream: DataFrame, store: TableStore, checkpoint: str, as_of: datetime | None = None) -> StreamingQuery:
    """Bring typed, error, event and visit tables up to date with what has landed since the last run, then stop.

    ``stream`` reads the landing folders (:func:`landing_streams`). Its checkpoint
    is the high-water mark of each feed: it names the files that were read, so rows
    that land weeks late are read like any others, and none is read twice. Each
    event or visit with a new row is rebuilt from the full typed history of both
    of its feeds and replaces the old row; all others stay. The result equals a
    full rebuild.
    """
    return _refresh(stream, store, checkpoint, as_of, True, enriched=False)


def late_context_repair(
    stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    as_of: datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the event, visit and enriched tables current as feeds stream in out of order.

    Each batch types its rows, then rebuilds every event and visit whose key
    it touched from the full typed history and refreshes the enriched rows of
    those events and of events pointing at touched visits. An event whose
    context has not arrived keeps its not-found marks (or is an orphan) until
    a later batch brings the context.
    """
    return _refresh(stream, store, checkpoint, as_of, available_now, enriched=True)


# -- five-minute counts ---------------------------------------------------------------------------

COUNTS_TABLE = "events_per_bucket"
EVENT_TIMES_TABLE = "event_bucket"


def events_over_time_stream(stream: DataFrame, store: TableStore, checkpoint: str, grain_seconds: int = 300,
                            available_now: bool = True) -> StreamingQuery:
    """Keep per-bucket event counts current, including late and corrected messages.

    Each batch merges the browser rows into the typed table, recomputes the
    event time of every touched event (newest non-NULL version), moves the
    event between buckets when a correction changed it, and recomputes only
    the buckets it left or entered. No message is dropped for lateness.
    """
    spec = typed.BROWSER

    def work(rows: DataFrame) -> None:
        parsed = typed.parse_feed(rows.filter(F.col("feed") == "browser").select(*LANDING_COLUMNS), spec).persist()
        try:
            keys = _merge_typed(store, parsed, spec)
        finally:
            parsed.unpersist()
        try:
            current = snapshot(store.read(spec.typed_table).join(keys, "event_id", "left_semi"), "event_id",
                               entities.TYPED_VERSION, ["event_ts"])
            current = current.select("event_id", bucket_start(F.col("event_ts"), grain_seconds).alias("bucket_start"))
            times = store.upsert(current, EVENT_TIMES_TABLE, ["event_id"])
            left = times.limit(0)
            if store.exists(EVENT_TIMES_TABLE, before=True):
                left = store.read(EVENT_TIMES_TABLE, before=True)
            moved = left.unionByName(times).join(keys, "event_id", "left_semi")
            buckets = moved.select("bucket_start").filter(F.col("bucket_start").isNotNull()).distinct()
            counts = times.join(buckets, "bucket_start", "left_semi").groupBy("bucket_start").agg(F.count(F.lit(1)).alias("events"))
            # a bucket that all its events left keeps a row with 0
            counts = buckets.join(counts, "bucket_start", "left").select("bucket_start", F.coalesce("events", F.lit(0)).alias("events"))
            store.upsert(counts, COUNTS_TABLE, ["bucket_start"])
        finally:
            keys.unpersist()

    return _each_batch(stream, store, checkpoint, available_now, work)


def read_bucket_counts(store: TableStore, max_buckets: int = 10_000) -> DataFrame:
    """The maintained counts, earliest buckets first, as the traffic chart reads them."""
    return store.read(COUNTS_TABLE).filter(F.col("events") > 0).orderBy("bucket_start").limit(max_buckets)
