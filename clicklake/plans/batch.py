"""The batch run: landing tables to typed, error, event and visit tables, gates
and the quality summary, plus compaction and marts.

Every step reads what the previous step wrote, so each write also cuts the
lineage: a lost executor only repeats the step it was working on. Gate
values are the only figures brought to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.config import to_utc
from clicklake.functions.scalars import month_key, readable_quantity, readable_size
from clicklake.operators import entities, marts, quality, typed
from clicklake.operators.frames import stacked
from clicklake.sources.landing import FEEDS, LANDING_TABLES
from clicklake.sources.tables import TableStore

EVENT_TABLE, CLICK_TABLE, SUMMARY_TABLE = "event", "click", "dq_summary"
MART_SOURCE_TABLE = "_mart_source"


class GateFailed(RuntimeError):
    """A batch gate did not pass."""


@dataclass
class BatchRun:
    """Outcome of :func:`run_batch`: status, the first failed gate and the written tables."""

    status: str
    failed_gate: str | None
    written: list[tuple[str, str]] = field(default_factory=list)
    store: TableStore | None = None

    def rows(self) -> DataFrame:
        """One row per table written by the run: layer, table_name, rows."""
        parts = [
            self.store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"
            )
            for layer, name in self.written
        ]
        return stacked(parts)

    def raise_for_status(self) -> None:
        if self.status != "succeeded":
            raise GateFailed(f"gate {self.failed_gate} failed")


def write_typed_layer_feed(store: TableStore, landing: DataFrame, spec: typed.FeedSpec,
                           blank_as_null: bool = False) -> list[tuple[str, str]]:
    """Parse one feed and write its typed table (sorted by month and key) and its error table.

    Each write parses the fields that it needs: the error table only those with a
    tag. That takes less time than keeping all parsed rows for the second write.
    """
    parsed = typed.parse_feed(landing, spec, blank_as_null)
    store.write(typed.typed_rows(parsed, spec), spec.typed_table, ["part_month", spec.key])
    store.write(typed.quarantine(parsed), spec.errors_table)
    return [("ods", spec.typed_table), ("ods", spec.errors_table)]


def write_typed_layer(store: TableStore, landing: Mapping[str, DataFrame], blank_as_null: bool = False) -> list[tuple[str, str]]:
    """Write the typed and error tables of all four feeds."""
    written = []
    for feed in FEEDS:
        written += write_typed_layer_feed(store, landing[feed], typed.SPECS[feed], blank_as_null)
    return written


def stored_event(df: DataFrame) -> DataFrame:
    return df.withColumn("part_month", month_key(F.col("event_date")))


def write_entity_layer(store: TableStore, as_of: datetime | None = None, full_refresh: bool = True) -> list[tuple[str, str]]:
    """Build the event and visit tables from the stored typed tables.

    ``full_refresh=False`` upserts on the key: rows whose key is rebuilt are
    replaced, and rows missing from the new build survive.
    """
    event = entities.build_events(store.read("browser_event"), store.read("location_event"), as_of)
    click = entities.build_clicks(store.read("device_by_click"), store.read("geo_by_click"), as_of)
    if full_refresh:
        store.write(stored_event(event), EVENT_TABLE, ["part_month", "event_id"])
        store.write(click, CLICK_TABLE, ["click_id"])
    else:
        store.upsert(stored_event(event), EVENT_TABLE, ["event_id"])
        store.upsert(click, CLICK_TABLE, ["click_id"])
    return [("dds", EVENT_TABLE), ("dds", CLICK_TABLE)]


def read_event(store: TableStore) -> DataFrame:
    """The stored event table with its published columns."""
    return store.read(EVENT_TABLE).select(*entities.EVENT_COLUMNS)


def read_click(store: TableStore) -> DataFrame:
    """The stored visit table."""
    return store.read(CLICK_TABLE).select(*entities.CLICK_COLUMNS)


def stored_tables(store: TableStore, landing: Mapping[str, DataFrame]) -> list[quality.TableRef]:
    """The warehouse tables as stored, for the quality reports."""
    event, click = read_event(store), read_click(store)
    return quality.warehouse_tables(
        landing,
        {f: store.read(typed.SPECS[f].typed_table) for f in FEEDS},
        {f: store.read(typed.SPECS[f].errors_table) for f in FEEDS},
        event, click, entities.enrich_events(event, click),
    )


def run_batch(
    spark: SparkSession,
    landing: Mapping[str, DataFrame],
    store: TableStore,
    as_of: datetime | None = None,
    full_refresh: bool = True,
) -> BatchRun:
    """The whole batch, in order, stopping at the first failed gate.

    1. stop if all landing tables are empty;
    2. write the eight typed and error tables (always a full refresh);
    3. write the event and visit tables (full refresh or upsert);
    4. orphan gate, after the event write and before the summary;
    5. write the quality summary, then check that it is not empty.

    A failed gate is reported in the result; tables already written stay.
    """
    as_of = to_utc(as_of)
    staged = quality.staged_row_total(landing).first()["total_rows"]
    if staged == 0:
        return BatchRun("failed", "stg_not_empty", [], store)
    written = write_typed_layer(store, landing)
    written += write_entity_layer(store, as_of, full_refresh)
    orphans = entities.orphan_events(read_event(store), read_click(store))
    if orphans.limit(1).count() > 0:
        return BatchRun("failed", "no_orphan_events", written, store)
    summary = quality.dq_summary(stored_tables(store, landing), orphans, as_of)
    store.write(summary, SUMMARY_TABLE)
    written.append(("dm", SUMMARY_TABLE))
    if store.read(SUMMARY_TABLE).limit(1).count() == 0:
        return BatchRun("failed", "summary_not_empty", written, store)
    return BatchRun("succeeded", None, written, store)


def compact_typed_table(store: TableStore, table: str, spec: typed.FeedSpec) -> DataFrame:
    """Rewrite an appended typed table keeping the newest row per (key, month).

    The compacted rows are written as a new version in place of the old one;
    running it again changes nothing.
    """
    compacted = typed.compact(store.read(table).select(*spec.typed_columns), spec)
    return store.write(compacted, table, ["part_month", spec.key]).select(*spec.typed_columns)


# -- marts ----------------------------------------------------------------------

MARTS = {
    "daily_traffic": marts.daily_traffic,
    "top_pages_daily": marts.top_pages_daily,
    "dq_errors_daily": marts.dq_errors_daily,
    "session_overview": marts.session_overview,
    "utm_effectiveness": marts.utm_effectiveness,
}


def materialize_marts(store: TableStore, enriched: DataFrame, days: Sequence[date] = ()) -> DataFrame:
    """Store the five marts partitioned by ``event_date``; with ``days``, replace only those days.

    A requested day without events ends up empty, and a full refresh leaves no
    earlier day behind. The enriched rows are written once and read by every
    mart. Returns one row per mart: its name, stored rows and stored days (a
    NULL date counts as one day).
    """
    source = store.write(enriched.filter(F.col("event_date").isin(*days)) if days else enriched, MART_SOURCE_TABLE)
    for name, build in MARTS.items():
        if days:
            store.replace(build(source), name, "event_date", days)
        else:
            store.write(build(source), name, partition_by="event_date")
    parts = [
        store.read(name).agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.coalesce(F.col("event_date").cast("string"), F.lit("null"))).alias("days"),
        ).select(F.lit(name).alias("mart"), "rows", "days")
        for name in MARTS
    ]
    return stacked(parts)


# -- storage --------------------------------------------------------------------

def storage_profile(layers: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Tables, rows and stored bytes per layer, with readable figures.

    ``layers`` maps a layer name to DataFrames read straight from Parquet;
    bytes are summed over the distinct data files of each scan.
    """
    parts = []
    for layer, frames in layers.items():
        for df in frames:
            files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
            per_file = files.groupBy("p").agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("bytes"))
            parts.append(per_file.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
            ).select(F.lit(layer).alias("layer"), "rows", "bytes"))
    per_layer = stacked(parts).groupBy("layer").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )
    return per_layer.select(
        "layer", "tables", "rows", "bytes",
        readable_quantity(F.col("rows")).alias("rows_readable"),
        readable_size(F.col("bytes")).alias("bytes_readable"),
    )


def landing_layer(spark: SparkSession, root: str) -> list[DataFrame]:
    """The four landing tables as Parquet scans (for the storage profile)."""
    return [spark.read.parquet(f"{root.rstrip('/')}/{LANDING_TABLES[f]}.parquet") for f in FEEDS]


# --- Reference SQL (DuckDB) -------------------------------------------------
# Rows per table written by the batch run: the ods and dds tables, and the
# summary only when no event is an orphan.

BATCH_ETL_RUN_SQL = quality.WAREHOUSE_CTES + "\nUNION ALL ".join(
    [f"SELECT 'ods' AS layer, '{typed.SPECS[f].typed_table}' AS table_name, count(*) AS rows FROM {typed.SPECS[f].typed_table}"
     for f in FEEDS]
    + [f"SELECT 'ods', '{typed.SPECS[f].errors_table}', count(*) FROM {typed.SPECS[f].errors_table}" for f in FEEDS]
    + ["SELECT 'dds', 'event', count(*) FROM event", "SELECT 'dds', 'click', count(*) FROM click",
       "SELECT 'dm', 'dq_summary', 20 WHERE (SELECT count(*) FROM event_without_click) = 0"]
)

_MART_SQL = {
    "daily_traffic": marts.DAILY_TRAFFIC_SQL,
    "top_pages_daily": marts.TOP_PAGES_DAILY_SQL,
    "dq_errors_daily": marts.DQ_ERRORS_DAILY_SQL,
    "session_overview": marts.SESSION_OVERVIEW_SQL,
    "utm_effectiveness": marts.UTM_EFFECTIVENESS_SQL,
}

MATERIALIZE_MARTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS rows, count(DISTINCT coalesce(CAST(event_date AS VARCHAR), 'null')) AS days "
    f"FROM ({sql})" for name, sql in _MART_SQL.items()
)
