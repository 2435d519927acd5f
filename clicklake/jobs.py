"""Ready-to-run jobs: each takes a session and the folder holding the source
tables (``browser_raw.parquet``, ``metric_samples.parquet``, ...) and returns
its result as a DataFrame.

Jobs that write tables write them into a new folder under the session's
checkpoint directory (:func:`clicklake.config.fresh_folder`) and return what
they stored. Everything else is a lazy DataFrame over the source tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicklake.config import fresh_folder
from clicklake.operators import dashboard, distinct_sets, entities, field_profile, incidents, marts, metrics, panels, quality, scheduler, typed, users, versions
from clicklake.operators.frames import checkpointed
from clicklake.plans import batch, catalog, erasure
from clicklake.plans.day_sets import refresh_day_sets
from clicklake.plans.layers import CountedLayers, Layers
from clicklake.sources.landing import FEEDS, LANDING_TABLES, read_all_landing, read_landing, read_table, with_feed_name
from clicklake.sources.tables import TableStore


def _layers(spark: SparkSession, root: str, **kw) -> Layers:
    return Layers.from_folder(spark, root, **kw)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, job))


# -- typed layer ----------------------------------------------------------------

def _typed_job(spark: SparkSession, root: str, feed: str) -> DataFrame:
    spec = typed.SPECS[feed]
    store = _store(spark, f"typed-{feed}")
    batch.write_typed_layer_feed(store, read_landing(spark, root, feed), spec)
    return store.read(spec.typed_table).select(*spec.typed_columns)


def _quarantine_job(spark: SparkSession, root: str, feed: str) -> DataFrame:
    spec = typed.SPECS[feed]
    parsed = typed.parse_feed(read_landing(spark, root, feed), spec)
    return _store(spark, f"errors-{feed}").write(typed.quarantine(parsed), spec.errors_table)


def ods_browser_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed browser table (one row per event and month), written with its error table."""
    return _typed_job(spark, root, "browser")


def ods_location_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed location table (page, referrer and campaign tags)."""
    return _typed_job(spark, root, "location")


def ods_device_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed device table (one row per visit and month)."""
    return _typed_job(spark, root, "device")


def ods_geo_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed geo table with coordinates parsed from text."""
    return _typed_job(spark, root, "geo")


def browser_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Browser messages failing any parse check, with reasons."""
    return _quarantine_job(spark, root, "browser")


def location_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Location messages whose event id fails to parse."""
    return _quarantine_job(spark, root, "location")


def device_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Device messages with a bad visit id or user id."""
    return _quarantine_job(spark, root, "device")


def geo_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Geo messages with a bad visit id or unparsable coordinate."""
    return _quarantine_job(spark, root, "geo")


def reconcile_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: landed rows against parsed and distinct keys."""
    return quality.reconcile_keys(read_all_landing(spark, root))


# -- event and visit tables ---------------------------------------------------------

def dds_event_build(spark: SparkSession, root: str) -> DataFrame:
    """Event table, written sorted by month of event date."""
    layers = _layers(spark, root)
    store = _store(spark, "event-build")
    store.write(batch.stored_event(layers.event), batch.EVENT_TABLE, ["part_month", "event_id"])
    return batch.read_event(store)


def dds_click_build(spark: SparkSession, root: str) -> DataFrame:
    """Visit table from device and geo snapshots."""
    layers = _layers(spark, root)
    store = _store(spark, "click-build")
    store.write(layers.click, batch.CLICK_TABLE, ["click_id"])
    return batch.read_click(store)


def events_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its visit's context and combined quality tags."""
    return _layers(spark, root).enriched


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Events pointing at a visit with no device or geo context."""
    return _layers(spark, root).orphans


def blank_as_null_events(spark: SparkSession, root: str) -> DataFrame:
    """Event table with blank text fields kept as NULL."""
    return _layers(spark, root, blank_as_null=True).event


# -- marts -----------------------------------------------------------------------------

def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic mart."""
    return marts.daily_traffic(_layers(spark, root).enriched)


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily page popularity."""
    return marts.top_pages_daily(_layers(spark, root).enriched)


def dq_errors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of events per quality tag."""
    return marts.dq_errors_daily(_layers(spark, root).enriched)


def session_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per user, visit and day, with a sampled campaign tag."""
    return marts.session_overview(_layers(spark, root).enriched, "sample")


def session_overview_last_touch(spark: SparkSession, root: str) -> DataFrame:
    """Session overview with last-touch campaign attribution."""
    return marts.session_overview(_layers(spark, root).enriched, "last")


def utm_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Daily campaign mart."""
    return marts.utm_effectiveness(_layers(spark, root).enriched)


def sessionize_inactivity(spark: SparkSession, root: str) -> DataFrame:
    """Inactivity sessions (30-minute gap) per known user."""
    return marts.sessionize(_layers(spark, root).enriched)


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive page steps within visits per day, ranked by how often they were taken."""
    return marts.page_transitions(_layers(spark, root).enriched)


def approx_daily_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct users and visits per day."""
    return marts.approx_daily_uniques(_layers(spark, root).enriched)


def trailing_uniques(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visits and users of the last 1, 7 and 28 days, from stored day sets."""
    return distinct_sets.trailing_uniques(refresh_day_sets(_store(spark, "day-sets"), _layers(spark, root).enriched))


def campaign_reach_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visits and users that each campaign reached per week, from stored day sets."""
    return distinct_sets.campaign_reach_weekly(refresh_day_sets(_store(spark, "day-sets"), _layers(spark, root).enriched))


# -- dashboard --------------------------------------------------------------------------

def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline tiles."""
    return dashboard.kpis(_layers(spark, root).enriched)


def events_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Events per five-minute bucket."""
    return dashboard.events_over_time(_layers(spark, root).enriched, 300)


def events_over_time_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour."""
    return dashboard.events_over_time(_layers(spark, root).enriched, 3600)


def traffic_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Events per device type, top 100."""
    return dashboard.traffic_by(_layers(spark, root).enriched, "device_type", 100)


def traffic_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Events per country, top 500."""
    return dashboard.traffic_by(_layers(spark, root).enriched, "geo_country", 500)


def utm_table(spark: SparkSession, root: str) -> DataFrame:
    """Campaign table summed from the daily campaign mart, top 100."""
    return dashboard.utm_table(marts.utm_effectiveness(_layers(spark, root).enriched))


def utm_table_exact(spark: SparkSession, root: str) -> DataFrame:
    """Campaign table with whole-period distinct counts, top 100."""
    return dashboard.utm_table_exact(_layers(spark, root).enriched)


def page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 pages by volume as shares of the first."""
    return dashboard.page_funnel(marts.top_pages_daily(_layers(spark, root).enriched))


def step_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per-day page-to-page visit percentages."""
    return dashboard.step_conversion(marts.top_pages_daily(_layers(spark, root).enriched))


def visit_profile(spark: SparkSession, root: str) -> DataFrame:
    """Visits, bounces, visit conversion and dimension counts."""
    return dashboard.visit_profile(_layers(spark, root).enriched)


def top_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Ten campaigns with the most events."""
    return dashboard.top_campaigns(marts.utm_effectiveness(_layers(spark, root).enriched))


FILTER_START, FILTER_END = date(2026, 3, 9), date(2026, 3, 16)
FILTER_COUNTRIES, FILTER_DEVICES = ("Germany", "Japan"), ("mobile",)


def filtered_marts(spark: SparkSession, root: str) -> DataFrame:
    """The daily traffic mart under the dashboard's native filters."""
    mart = marts.daily_traffic(_layers(spark, root).enriched)
    return dashboard.apply_filters(mart, FILTER_START, FILTER_END, FILTER_COUNTRIES, FILTER_DEVICES, ())


CHART_QUERY_SQL = (
    "WITH events_enriched AS (" + entities.EVENTS_ENRICHED_SQL + ")\n"
    "SELECT to_timestamp(floor(epoch_us(event_ts) / 86400000000) * 86400) AS __time, device_type, "
    "count(*) AS events, count(DISTINCT click_id) AS visits, count(DISTINCT user_domain_id) AS users "
    "FROM events_enriched WHERE event_type = 'pageview' AND event_ts IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY __time ASC NULLS LAST, events DESC NULLS LAST, device_type ASC NULLS LAST LIMIT 10000"
)


def chart_query(spark: SparkSession, root: str) -> DataFrame:
    """A user-defined chart: daily events, visits and users per device type on pageviews."""
    return dashboard.metric_query(
        _layers(spark, root).enriched,
        metrics={"events": "count(*)", "visits": "count(DISTINCT click_id)",
                 "users": "count(DISTINCT user_domain_id)"},
        dimensions=["device_type"],
        filters=["event_type = 'pageview'", "event_ts IS NOT NULL"],
        time_column="event_ts",
        grain_seconds=86_400,
        order_by=[("__time", False), ("events", True)],
        limit=10_000,
    )


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly user cohorts and how many come back."""
    return marts.user_retention(_layers(spark, root).enriched)


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with its buyer's first and last campaign."""
    return marts.purchase_attribution(_layers(spark, root).enriched)


# -- quality ------------------------------------------------------------------------------

def _tables(layers: Layers) -> list[quality.TableRef]:
    return quality.warehouse_tables(
        layers.landing, {f: layers.typed(f) for f in FEEDS}, {f: layers.errors(f) for f in FEEDS},
        layers.event, layers.click, layers.enriched,
    )


def dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """The 20-row quality summary, written as the summary table."""
    layers = CountedLayers.from_folder(spark, root)
    summary = quality.dq_summary(_tables(layers), layers.orphans, layers.as_of)
    store = _store(spark, "dq-summary")
    return store.write(summary, batch.SUMMARY_TABLE)


def ods_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, error rows and error percentage of the typed and error tables."""
    return quality.ods_quality(_tables(CountedLayers.from_folder(spark, root)))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and error rows per table and per layer."""
    return quality.layer_counts(_tables(CountedLayers.from_folder(spark, root)))


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per quality tag in the typed, event and visit tables."""
    return quality.error_histogram(_tables(CountedLayers.from_folder(spark, root)))


def run_gates(spark: SparkSession, root: str) -> DataFrame:
    """The three batch gates with their values."""
    layers = CountedLayers.from_folder(spark, root)
    summary = quality.dq_summary(_tables(layers), layers.orphans, layers.as_of)
    return quality.run_gates(layers.landing, layers.orphans, summary)


def rows_by_layer(spark: SparkSession, root: str) -> DataFrame:
    """Event-grain row lineage through the layers."""
    layers = CountedLayers.from_folder(spark, root)
    return dashboard.rows_by_layer(quality.dq_summary(_tables(layers), layers.orphans, layers.as_of))


def staged_row_total(spark: SparkSession, root: str) -> DataFrame:
    """Landing row counts and their total."""
    return quality.staged_row_total(read_all_landing(spark, root))


def freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and newest delivery and load times per landing table."""
    return quality.freshness(read_all_landing(spark, root))


def first_messages_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """The first five distinct offsets of each feed partition."""
    return quality.first_messages(with_feed_name(read_all_landing(spark, root)))


def drop_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows without repeated deliveries of one broker message."""
    return versions.drop_redelivered(with_feed_name(read_all_landing(spark, root)))


def landing_delay_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Broker-to-landing delay quantiles per feed and load day, to size watermarks and redelivery windows."""
    return quality.delivery_delay(with_feed_name(read_all_landing(spark, root)))


def late_context_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, events whose visit context landed after them, and how long it took."""
    layers = _layers(spark, root)
    return quality.late_context(layers.event, {f: layers.parsed(f) for f in FEEDS})


# -- whole runs ------------------------------------------------------------------------------

def batch_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch; returns one row per table it wrote."""
    store = _store(spark, "batch")
    run = batch.run_batch(spark, read_all_landing(spark, root), store)
    return run.rows()


def materialize_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the five marts by day, then refresh two days in place."""
    enriched = checkpointed(_layers(spark, root).enriched)  # read by both runs
    store = _store(spark, "marts")
    batch.materialize_marts(store, enriched)
    return batch.materialize_marts(store, enriched, [FILTER_START, FILTER_END])


def warehouse_by_name(spark: SparkSession, root: str) -> DataFrame:
    """All tables and mart views created, filled and counted by name."""
    return catalog.build(spark, root, fresh_folder(spark, "warehouse"))


def storage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Tables, rows and bytes per layer of a warehouse written by the batch run."""
    store = _store(spark, "storage")
    batch.run_batch(spark, read_all_landing(spark, root), store)
    ods = [store.read(typed.SPECS[f].typed_table) for f in FEEDS] + [store.read(typed.SPECS[f].errors_table) for f in FEEDS]
    dds = [store.read(batch.EVENT_TABLE), store.read(batch.CLICK_TABLE)]
    layers = {"stg": batch.landing_layer(spark, root), "ods": ods, "dds": dds}
    if store.exists(batch.SUMMARY_TABLE):
        layers["dm"] = [store.read(batch.SUMMARY_TABLE)]
    return batch.storage_profile(layers)


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field the feeds deliver, by JSON type, with how well it is filled."""
    return field_profile.field_profile(read_all_landing(spark, root))


# -- monitoring -------------------------------------------------------------------------------

def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def map_metric_names(spark: SparkSession, root: str) -> DataFrame:
    """Named scheduler series from raw dotted lines."""
    return metrics.map_metric_names(read_table(spark, root, "statsd_lines"))


def scheduler_series(spark: SparkSession, root: str) -> DataFrame:
    """Running totals, gauges and timer series of the scheduler at every scrape."""
    return scheduler.scheduler_series(read_table(spark, root, "statsd_lines"))


def latest_metric_value(spark: SparkSession, root: str) -> DataFrame:
    """Newest sample of every series."""
    return metrics.latest_value(_samples(spark, root))


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute per-second rate of every counter sample."""
    return metrics.counter_rate(_samples(spark, root))


def topic_message_rate(spark: SparkSession, root: str) -> DataFrame:
    """Messages per second per topic each minute."""
    return metrics.topic_message_rate(_samples(spark, root))


def cluster_inventory_counts(spark: SparkSession, root: str) -> DataFrame:
    """Topics, partitions and consumer groups seen."""
    return metrics.cluster_inventory_counts(_samples(spark, root))


def memory_percent(spark: SparkSession, root: str) -> DataFrame:
    """Resident memory percentage per instance each minute."""
    return metrics.memory_percent(_samples(spark, root))


def mean_task_duration(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute mean task duration per scheduler task each minute."""
    return metrics.mean_task_duration(_samples(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hourly broker-to-landing lag per feed partition."""
    return metrics.consumer_lag(with_feed_name(read_all_landing(spark, root)))


def metric_panels(spark: SparkSession, root: str) -> DataFrame:
    """The default monitoring panels at every minute."""
    return panels.metric_panels(_samples(spark, root))


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Firings, first alert and final state per rule and series."""
    return metrics.evaluate_alerts(_samples(spark, root), read_table(spark, root, "alert_rules"))


def alert_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every alert state change per rule and series."""
    return metrics.alert_state_timeline(_samples(spark, root), read_table(spark, root, "alert_rules"))


def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """Messages and landing delay of every feed during each alert incident and just before it."""
    found = incidents.incidents(_samples(spark, root), read_table(spark, root, "alert_rules"))
    landed = versions.drop_redelivered(with_feed_name(read_all_landing(spark, root))).where("kafka_offset >= 0")
    return incidents.incident_impact(found, landed, list(LANDING_TABLES.values()))


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Users erased from landed text to event and visit tables; rows per table before and after."""
    landing = read_all_landing(spark, root)
    return erasure.erase_users(spark, landing, erasure.users_to_erase(landing), fresh_folder(spark, "erased"))


def dds_user_build(spark: SparkSession, root: str) -> DataFrame:
    """User table: ids, activity, purchases and places of every user."""
    layers = _layers(spark, root)
    return _store(spark, "users").write(users.build_users(layers.parsed("device"), layers.enriched), "user", ["user_domain_id"])
