"""Data-quality reports and gates over the warehouse layers.

Each table is scanned by one global aggregation that computes all of its
figures at once; the per-table rows are then stacked. Only the three gate
values are ever brought to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.config import utc_date
from clicklake.functions import json_fields as J
from clicklake.functions.scalars import percent_half_even, utc_date as utc_day
from clicklake.operators import entities as _E
from clicklake.operators import typed as _T
from clicklake.operators.frames import one_row, stacked as _stacked
from clicklake.operators.typed import SPECS, FeedSpec
from clicklake.sources.landing import FEEDS, LANDING_TABLES

STG, ODS, DDS, DM = "stg", "ods", "dds", "dm"


@dataclass(frozen=True)
class TableRef:
    """A table of the warehouse: its layer, name, DataFrame and tag column.

    ``tags`` names the array column of quality tags; ``"*"`` means every row
    is an error row (error tables); ``None`` means the table has no tags. A column
    ``n_rows`` says how many rows of the table each row stands for.
    """

    layer: str
    name: str
    df: DataFrame
    tags: str | None = None


def warehouse_tables(
    landing: Mapping[str, DataFrame],
    typed: Mapping[str, DataFrame],
    errors: Mapping[str, DataFrame],
    event: DataFrame,
    click: DataFrame,
    enriched: DataFrame,
) -> list[TableRef]:
    """The fifteen tables of the warehouse in layer order.

    ``landing`` is keyed by feed; ``typed`` and ``errors`` by feed as well.
    """
    refs = [TableRef(STG, LANDING_TABLES[f], landing[f]) for f in FEEDS]
    refs += [TableRef(ODS, SPECS[f].typed_table, typed[f], "parse_errors") for f in FEEDS]
    refs += [TableRef(ODS, SPECS[f].errors_table, errors[f], "*") for f in FEEDS]
    refs += [TableRef(DDS, "event", event, "ods_parse_errors"), TableRef(DDS, "click", click, "ods_parse_errors")]
    refs.append(TableRef(DM, "v_events_enriched", enriched, "parse_errors"))
    return refs


def _rows(ref: TableRef) -> Column:
    if "n_rows" in ref.df.columns:
        return F.coalesce(F.sum("n_rows"), F.lit(0))
    return F.count(F.lit(1))


def _error_rows(ref: TableRef) -> Column:
    if ref.tags == "*":
        return _rows(ref)
    return F.count_if(F.size(ref.tags) > 0)


def dq_summary(tables: list[TableRef], orphans: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The long quality summary: exactly 20 rows, zeros kept.

    ``total_rows`` of every table, ``rows_with_errors`` of the four typed
    tables and ``orphan_events`` under ``event_without_click``.
    """
    check_date = F.lit(utc_date(as_of))
    parts = []
    for ref in tables:
        typed_table = ref.layer == ODS and ref.tags == "parse_errors"
        aggs = [_rows(ref).alias("total_rows")]
        if typed_table:
            aggs.append(_error_rows(ref).alias("rows_with_errors"))
        counted = ref.df.agg(*aggs)
        checks = ["total_rows"] + (["rows_with_errors"] if typed_table else [])
        parts.append(
            counted.unpivot([], checks, "check_name", "check_value").select(
                F.lit(ref.layer).alias("layer"), F.lit(ref.name).alias("table_name"), "check_name",
                F.col("check_value").cast("bigint").alias("check_value"),
            )
        )
        if ref.name == "click":
            parts.append(
                orphans.agg(F.count(F.lit(1)).alias("check_value")).select(
                    F.lit(DDS).alias("layer"), F.lit("event_without_click").alias("table_name"),
                    F.lit("orphan_events").alias("check_name"), F.col("check_value").cast("bigint"),
                )
            )
    return _stacked(parts).select(check_date.alias("check_date"), "layer", "table_name", "check_name", "check_value")


def ods_quality(tables: list[TableRef]) -> DataFrame:
    """Rows, error rows and error percentage of the typed and error tables (a report, never a gate)."""
    parts = []
    for ref in tables:
        if ref.layer != ODS:
            continue
        parts.append(
            ref.df.agg(_rows(ref).alias("t"), _error_rows(ref).alias("e")).select(
                F.lit(ref.name).alias("table_name"),
                F.col("t").cast("double").alias("total_rows"),
                F.col("e").cast("double").alias("rows_with_errors"),
                percent_half_even(F.col("e"), F.col("t")).alias("error_pct"),
            )
        )
    return _stacked(parts)


def layer_counts(tables: list[TableRef]) -> DataFrame:
    """Rows and error rows per table, plus one ``all`` row per layer.

    Error rows are rows with tags for typed, event, visit and enriched tables,
    every row for error tables and NULL for landing tables.
    """
    parts = []
    for ref in tables:
        errors = _error_rows(ref) if ref.tags else F.lit(None).cast("bigint")
        parts.append(
            ref.df.agg(_rows(ref).alias("rows"), errors.cast("bigint").alias("error_rows")).select(
                F.lit(ref.layer).alias("layer"), F.lit(ref.name).alias("table_name"), "rows", "error_rows"
            )
        )
    per_table = _stacked(parts)
    per_layer = per_table.groupBy("layer").agg(
        F.lit("all").alias("table_name"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("error_rows").cast("bigint").alias("error_rows"),
    )
    return per_table.unionByName(per_layer)


def error_histogram(tables: list[TableRef]) -> DataFrame:
    """Rows per quality tag in each tagged table (typed, event and visit tables)."""
    parts = [
        ref.df.select(F.lit(ref.name).alias("table_name"), F.explode(ref.tags).alias("error_code"))
        for ref in tables
        if ref.tags and ref.tags != "*" and ref.layer in (ODS, DDS)
    ]
    return _stacked(parts).groupBy("table_name", "error_code").agg(F.count(F.lit(1)).alias("rows_cnt"))


def run_gates(landing: Mapping[str, DataFrame], orphans: DataFrame, summary: DataFrame) -> DataFrame:
    """The three integrity gates as rows (gate, value, passed), in order.

    All three are evaluated; a caller stops at the first failed one.
    """
    staged = staged_row_total(landing).select(F.col("total_rows").alias("value"))
    parts = [
        staged.select(F.lit("stg_not_empty").alias("gate"), "value", (F.col("value") > 0).alias("passed"), F.lit(1).alias("_o")),
        orphans.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("no_orphan_events").alias("gate"), "value", (F.col("value") == 0).alias("passed"), F.lit(2).alias("_o")),
        summary.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("summary_not_empty").alias("gate"), "value", (F.col("value") > 0).alias("passed"), F.lit(3).alias("_o")),
    ]
    return _stacked(parts).orderBy("_o").select("gate", F.col("value").cast("bigint"), "passed")


def staged_row_total(landing: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the four landing tables and their total, in one row."""
    parts = [landing[f].agg(F.count(F.lit(1)).alias(f"{f}_rows")) for f in FEEDS]
    row = one_row(*parts)
    total = reduce(lambda a, b: a + b, [F.col(f"{f}_rows") for f in FEEDS])
    return row.select(*[F.col(f"{f}_rows").cast("bigint") for f in FEEDS], total.cast("bigint").alias("total_rows"))


def key_only(landing: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parse only the key of each landed row (NULL when it fails the id rules)."""
    obj = J.json_object(F.col("raw"), [spec.key])
    return landing.select(J.uuid_value(J.text_value(obj.getField(spec.key))).alias("key"))


def reconcile_keys(landing: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: landed rows, rows with a parsed key, distinct keys and key errors.

    Shows that the shrinkage from landed to typed rows is deduplication.
    """
    parts = []
    for feed in FEEDS:
        keys = key_only(landing[feed], SPECS[feed])
        parts.append(
            keys.agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count("key").alias("keyed_rows"),
                F.countDistinct("key").alias("distinct_keys"),
            ).select(
                F.lit(feed).alias("feed"), "raw_rows", "keyed_rows", "distinct_keys",
                (F.col("raw_rows") - F.col("keyed_rows")).alias("key_errors"),
            )
        )
    return _stacked(parts)


def freshness(landing: Mapping[str, DataFrame]) -> DataFrame:
    """Per landing table: rows, newest broker and load times, direct inserts."""
    parts = [
        landing[f].agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("kafka_ts").alias("newest_kafka_ts"),
            F.max("ingest_ts").alias("newest_ingest_ts"),
            F.count_if(F.col("kafka_offset") == -1).alias("direct_rows"),
        ).select(F.lit(LANDING_TABLES[f]).alias("table_name"), "rows", "newest_kafka_ts", "newest_ingest_ts", "direct_rows")
        for f in FEEDS
    ]
    return _stacked(parts)


def first_messages(stacked: DataFrame, per_partition: int = 5) -> DataFrame:
    """The first ``per_partition`` distinct offsets of each (feed, partition), by offset.

    Repeats of one offset collapse; topic, broker time and raw come from the
    earliest load. The rank filter is applied before the shuffle as well
    (a partial group limit), so no task receives a whole topic partition.
    """
    brokered = stacked.filter(F.col("kafka_offset") >= 0)
    first = Window.partitionBy("feed", "kafka_partition").orderBy("kafka_offset")
    head = brokered.withColumn("_rank", F.dense_rank().over(first)).filter(F.col("_rank") <= per_partition)
    return (
        head.groupBy("feed", "kafka_partition", "kafka_offset")
        .agg(F.min(F.struct("ingest_ts", "kafka_ts", "raw", "kafka_topic")).alias("_m"))
        .select("feed", "kafka_partition", "kafka_offset", "_m.kafka_topic", "_m.kafka_ts", "_m.raw")
    )



# Quantiles of the delivery delay report, in output column order.
DELAY_QUANTILES = (("p50_delay_ms", 0.5), ("p90_delay_ms", 0.9), ("p99_delay_ms", 0.99))


def delivery_delay(stacked: DataFrame, quantiles: tuple[tuple[str, float], ...] = DELAY_QUANTILES) -> DataFrame:
    """Per feed and load day: how long brokered messages took from broker to landing.

    The delay is ``ingest_ts - kafka_ts`` floored to whole milliseconds
    (negative when the clocks disagree). Direct inserts (offset -1) never
    passed the broker and are left out. Quantiles are exact nearest-rank
    values: the smallest delay whose running count reaches ``ceil(q * n)``.

    Rows are first counted per distinct (feed, day, delay) with map-side
    partial aggregation; the ordered running count then runs over those
    counts, so one task holds a feed-day's distinct delays, never its rows.
    The mean is taken from the exact microsecond delays.
    """
    delays = (
        stacked.filter((F.col("kafka_offset") >= 0) & F.col("kafka_ts").isNotNull() & F.col("ingest_ts").isNotNull())
        .select(
            "feed",
            utc_day(F.col("ingest_ts")).alias("ingest_date"),
            (F.unix_micros("ingest_ts") - F.unix_micros("kafka_ts")).alias("_us"),
        )
        .withColumn("_ms", F.floor(F.col("_us") / F.lit(1000)))
    )
    per_value = delays.groupBy("feed", "ingest_date", "_ms").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_us").alias("_sum_us"))
    group = Window.partitionBy("feed", "ingest_date")
    running = (
        per_value.withColumn("_upto", F.sum("_n").over(group.orderBy("_ms").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("_n").over(group))
    )
    picks = [
        F.min(F.when(F.col("_upto") >= F.greatest(F.ceil(F.col("_total") * F.lit(q)), F.lit(1)), F.col("_ms"))).alias(name)
        for name, q in quantiles
    ]
    return running.groupBy("feed", "ingest_date").agg(
        F.sum("_n").alias("messages"),
        F.min("_ms").alias("min_delay_ms"),
        *picks,
        F.max("_ms").alias("max_delay_ms"),
        (F.sum("_sum_us") / F.sum("_n") / F.lit(1000.0)).alias("mean_delay_ms"),
    )



def late_context(event: DataFrame, parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Per event day: events whose visit context landed after the event did.

    An event landed with its first browser or location message; its visit's
    context is complete once both a device and a geo message for the visit
    have landed. ``late_context_events`` counts events whose context became
    complete later than the event landed, with the mean and longest wait in
    seconds; ``incomplete_context_events`` counts events whose visit is
    unknown or still lacks device or geo messages.

    Landing times are reduced per event id and per visit id before the
    joins; the event table joins its own key first (same partitioning) and
    the visit side on ``click_id``, where adaptive execution splits the
    partitions of very frequent visits.
    """
    def first_landing(feeds: tuple[str, ...], key: str) -> DataFrame:
        rows = reduce(DataFrame.unionByName, [
            parsed[f].select(key, F.lit(f).alias("_feed"), "ingest_ts") for f in feeds])
        return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
            *[F.min(F.when(F.col("_feed") == f, F.col("ingest_ts"))).alias(f"_{f}_landed") for f in feeds])

    landed = first_landing(("browser", "location"), "event_id").select(
        "event_id", F.least("_browser_landed", "_location_landed").alias("_event_landed"))
    context = first_landing(("device", "geo"), "click_id").select(
        "click_id",
        F.when(F.col("_device_landed").isNotNull() & F.col("_geo_landed").isNotNull(),
               F.greatest("_device_landed", "_geo_landed")).alias("_context_ready"))
    events = (
        event.select("event_id", "event_date", "click_id")
        .join(landed, "event_id", "left")
        .join(context, "click_id", "left")
    )
    late = F.col("_context_ready") > F.col("_event_landed")
    wait = F.when(late, (F.unix_micros("_context_ready") - F.unix_micros("_event_landed")) / F.lit(1_000_000.0))
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_context_events"),
        F.count_if(F.col("_context_ready").isNull()).alias("incomplete_context_events"),
        F.avg(wait).alias("mean_wait_seconds"),
        F.max(wait).alias("max_wait_seconds"),
    )



# --- Reference SQL (DuckDB) -------------------------------------------------

# Every warehouse table as a CTE over the landing tables.
WAREHOUSE_CTES = (
    "WITH "
    + ",\n".join(f"{SPECS[f].typed_table} AS ({_T.typed_table_sql(SPECS[f])})" for f in FEEDS)
    + ",\n"
    + ",\n".join(f"{SPECS[f].errors_table} AS ({_T.quarantine_sql(SPECS[f])})" for f in FEEDS)
    + f",\nevent AS ({_E.EVENT_SQL}),\nclick AS ({_E.CLICK_SQL}),\nv_events_enriched AS ({_E.EVENTS_ENRICHED_SQL}),"
    + f"\nevent_without_click AS ({_E.ORPHAN_EVENTS_SQL})\n"
)

_TABLES_SQL = [
    ("stg", "browser_raw", None), ("stg", "location_raw", None), ("stg", "device_raw", None), ("stg", "geo_raw", None),
    ("ods", "browser_event", "parse_errors"), ("ods", "location_event", "parse_errors"),
    ("ods", "device_by_click", "parse_errors"), ("ods", "geo_by_click", "parse_errors"),
    ("ods", "browser_event_errors", "*"), ("ods", "location_event_errors", "*"),
    ("ods", "device_by_click_errors", "*"), ("ods", "geo_by_click_errors", "*"),
    ("dds", "event", "ods_parse_errors"), ("dds", "click", "ods_parse_errors"),
    ("dm", "v_events_enriched", "parse_errors"),
]


def _dq_summary_rows() -> str:
    rows = []
    for layer, name, tags in _TABLES_SQL:
        rows.append(f"SELECT '{layer}' AS layer, '{name}' AS table_name, 'total_rows' AS check_name, count(*) AS v FROM {name}")
        if layer == "ods" and tags == "parse_errors":
            rows.append(f"SELECT 'ods', '{name}', 'rows_with_errors', count(*) FILTER (WHERE len(parse_errors) > 0) FROM {name}")
        if name == "click":
            rows.append("SELECT 'dds', 'event_without_click', 'orphan_events', count(*) FROM event_without_click")
    return "\nUNION ALL ".join(rows)


DQ_SUMMARY_SQL = WAREHOUSE_CTES + f"""
SELECT DATE '2026-06-01' AS check_date, layer, table_name, check_name, CAST(v AS BIGINT) AS check_value
FROM ({_dq_summary_rows()})
"""

ODS_QUALITY_REPORT_SQL = WAREHOUSE_CTES + "SELECT table_name, CAST(t AS DOUBLE) AS total_rows, CAST(e AS DOUBLE) AS rows_with_errors, " \
    "CASE WHEN t = 0 THEN 0.0 ELSE round_even(100.0 * e / t, 2) END AS error_pct FROM (" + "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS t, "
        + ("count(*)" if tags == "*" else "count(*) FILTER (WHERE len(parse_errors) > 0)") + f" AS e FROM {name}"
        for layer, name, tags in _TABLES_SQL if layer == "ods") + ")"

LAYER_COUNTS_SQL = WAREHOUSE_CTES + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS rows, "
    + ("CAST(NULL AS BIGINT)" if tags is None else "count(*)" if tags == "*" else f"count(*) FILTER (WHERE len({tags}) > 0)")
    + f" AS error_rows FROM {name}" for layer, name, tags in _TABLES_SQL) + """) t
UNION ALL
SELECT layer, 'all', CAST(sum(rows) AS BIGINT), CAST(sum(error_rows) AS BIGINT) FROM (""" + "\nUNION ALL ".join(
    f"SELECT '{layer}' AS layer, count(*) AS rows, "
    + ("CAST(NULL AS BIGINT)" if tags is None else "count(*)" if tags == "*" else f"count(*) FILTER (WHERE len({tags}) > 0)")
    + f" AS error_rows FROM {name}" for layer, name, tags in _TABLES_SQL) + ") GROUP BY layer"

ERROR_HISTOGRAM_SQL = WAREHOUSE_CTES + "SELECT table_name, error_code, count(*) AS rows_cnt FROM (" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, unnest({tags}) AS error_code FROM {name}"
    for layer, name, tags in _TABLES_SQL if tags not in (None, "*") and layer in ("ods", "dds")) + ") GROUP BY ALL"

RUN_GATES_SQL = WAREHOUSE_CTES + """
SELECT 'stg_not_empty' AS gate, CAST(v AS BIGINT) AS value, v > 0 AS passed FROM (
  SELECT (SELECT count(*) FROM browser_raw) + (SELECT count(*) FROM location_raw)
       + (SELECT count(*) FROM device_raw) + (SELECT count(*) FROM geo_raw) AS v)
UNION ALL SELECT 'no_orphan_events', count(*), count(*) = 0 FROM event_without_click
UNION ALL SELECT 'summary_not_empty', 20, true
"""

STAGED_ROW_TOTAL_SQL = """
SELECT b AS browser_rows, l AS location_rows, d AS device_rows, g AS geo_rows, b + l + d + g AS total_rows FROM (
  SELECT (SELECT count(*) FROM browser_raw) AS b, (SELECT count(*) FROM location_raw) AS l,
         (SELECT count(*) FROM device_raw) AS d, (SELECT count(*) FROM geo_raw) AS g)
"""

RECONCILE_KEYS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS raw_rows, count({key}) AS keyed_rows, count(DISTINCT {key}) AS distinct_keys,
       count(*) - count({key}) AS key_errors FROM ({_T.parsed_feed_sql(SPECS[feed])})"""
    for feed, key in (("browser", "event_id"), ("location", "event_id"), ("device", "click_id"), ("geo", "click_id"))) + ")"

FRESHNESS_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, max(kafka_ts) AS newest_kafka_ts, max(ingest_ts) AS newest_ingest_ts, "
    f"count(*) FILTER (WHERE kafka_offset = -1) AS direct_rows FROM {t}"
    for t in ("browser_raw", "location_raw", "device_raw", "geo_raw"))

FIRST_MESSAGES_PER_TOPIC_SQL = "SELECT feed, kafka_partition, kafka_offset, m.kafka_topic, m.kafka_ts, m.raw FROM (" \
    "SELECT feed, kafka_partition, kafka_offset, min({'ingest_ts': ingest_ts, 'kafka_ts': kafka_ts, 'raw': raw, 'kafka_topic': kafka_topic}) AS m " \
    "FROM (SELECT *, dense_rank() OVER (PARTITION BY feed, kafka_partition ORDER BY kafka_offset) AS r FROM (" \
    + "\nUNION ALL ".join(f"SELECT '{t}' AS feed, * FROM {t}" for t in ("browser_raw", "location_raw", "device_raw", "geo_raw")) \
    + ") WHERE kafka_offset >= 0) WHERE r <= 5 GROUP BY ALL)"

DELIVERY_DELAY_SQL = """
SELECT feed, ingest_date, count(*) AS messages, min(ms) AS min_delay_ms,
""" + ",\n".join(
    f"       min(ms) FILTER (WHERE rn >= greatest(CAST(ceil(n * {q}) AS BIGINT), 1)) AS {name}" for name, q in DELAY_QUANTILES
) + """,
       max(ms) AS max_delay_ms, avg(us) / 1000.0 AS mean_delay_ms
FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, ingest_date ORDER BY ms) AS rn,
         count(*) OVER (PARTITION BY feed, ingest_date) AS n
  FROM (
    SELECT feed, CAST(ingest_ts AS DATE) AS ingest_date, epoch_us(ingest_ts) - epoch_us(kafka_ts) AS us,
           CAST(floor((epoch_us(ingest_ts) - epoch_us(kafka_ts)) / 1000) AS BIGINT) AS ms
    FROM (""" + "\nUNION ALL ".join(f"SELECT '{t}' AS feed, * FROM {t}" for t in ("browser_raw", "location_raw", "device_raw", "geo_raw")) + """)
    WHERE kafka_offset >= 0
  )
) GROUP BY feed, ingest_date
"""

LATE_CONTEXT_SQL = f"""
WITH event AS ({_E.EVENT_SQL}),
landed AS (
  SELECT event_id, min(ingest_ts) AS event_landed FROM (
    SELECT event_id, ingest_ts FROM ({_T.parsed_feed_sql(SPECS["browser"])})
    UNION ALL SELECT event_id, ingest_ts FROM ({_T.parsed_feed_sql(SPECS["location"])})
  ) WHERE event_id IS NOT NULL GROUP BY event_id),
context AS (
  SELECT click_id, CASE WHEN min(ingest_ts) FILTER (WHERE feed = 'device') IS NOT NULL
                         AND min(ingest_ts) FILTER (WHERE feed = 'geo') IS NOT NULL
                        THEN greatest(min(ingest_ts) FILTER (WHERE feed = 'device'),
                                      min(ingest_ts) FILTER (WHERE feed = 'geo')) END AS context_ready
  FROM (
    SELECT 'device' AS feed, click_id, ingest_ts FROM ({_T.parsed_feed_sql(SPECS["device"])})
    UNION ALL SELECT 'geo' AS feed, click_id, ingest_ts FROM ({_T.parsed_feed_sql(SPECS["geo"])})
  ) WHERE click_id IS NOT NULL GROUP BY click_id)
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE context_ready > event_landed) AS late_context_events,
       count(*) FILTER (WHERE context_ready IS NULL) AS incomplete_context_events,
       avg((epoch_us(context_ready) - epoch_us(event_landed)) / 1000000.0) FILTER (WHERE context_ready > event_landed)
         AS mean_wait_seconds,
       max((epoch_us(context_ready) - epoch_us(event_landed)) / 1000000.0) FILTER (WHERE context_ready > event_landed)
         AS max_wait_seconds
FROM event LEFT JOIN landed USING (event_id) LEFT JOIN context USING (click_id)
GROUP BY event_date
"""
