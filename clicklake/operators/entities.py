"""The event and visit tables and the wide enriched view.

Typed rows are first reduced to one snapshot per key (newest non-NULL value
of each column), then joined on that key. The snapshot aggregation and the
join share one hash partitioning, so each build shuffles its inputs once.
Joins are never forced to broadcast: visits grow with events. The enriched
join on ``click_id`` meets a few very frequent visits (crawlers); adaptive
execution splits such oversized partitions of the event side at run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.config import timestamp_lit, utc_date as utc_day
from clicklake.functions.scalars import utc_date
from clicklake.operators.typed import BROWSER, DEVICE, GEO, LOCATION, typed_table_sql
from clicklake.operators.versions import snapshot

# Version order of typed rows: newest load, partition, offset, then month.
TYPED_VERSION = ("src_ingest_ts", "src_partition", "src_offset", "part_month")

BROWSER_VALUES = ("event_ts", "event_type", "click_id", "browser_name", "browser_user_agent", "browser_language")
LOCATION_VALUES = ("page_url", "page_url_path", "referer_url", "referer_medium",
                   "utm_medium", "utm_source", "utm_content", "utm_campaign")
DEVICE_VALUES = ("user_domain_id", "user_custom_id", "device_type", "device_is_mobile", "os_name", "os", "os_timezone")
GEO_VALUES = ("geo_country", "geo_region_name", "geo_timezone", "geo_latitude", "geo_longitude", "ip_address")

EVENT_COLUMNS = (
    "event_id", "event_ts", "event_date", "event_type", "click_id",
    "page_url", "page_url_path", "referer_url", "referer_medium",
    "utm_medium", "utm_source", "utm_content", "utm_campaign",
    "browser_name", "browser_user_agent", "browser_language",
    "dds_update_ts", "ods_parse_errors",
)

CLICK_COLUMNS = (
    "click_id", "user_domain_id", "user_custom_id", "device_type", "device_is_mobile",
    "os_name", "os", "os_timezone", "geo_country", "geo_region_name", "geo_timezone",
    "geo_latitude", "geo_longitude", "ip_address", "dds_update_ts", "ods_parse_errors",
)

ENRICHED_COLUMNS = (
    "event_id", "event_ts", "event_date", "event_type", "click_id",
    "page_url", "page_url_path", "referer_url", "referer_medium",
    "utm_medium", "utm_source", "utm_content", "utm_campaign",
    "browser_name", "browser_language", "browser_user_agent",
    "user_domain_id", "user_custom_id", "device_type", "device_is_mobile", "os_name", "os_timezone",
    "geo_country", "geo_region_name", "geo_timezone", "geo_latitude", "geo_longitude", "ip_address",
    "dds_update_ts", "parse_errors",
)

# Visit context carried into the enriched view (everything but the key and os).
CONTEXT_COLUMNS = tuple(c for c in CLICK_COLUMNS[1:14] if c != "os")

def _no_tags() -> Column:
    return F.array().cast("array<string>")


def _tags_or_empty(tags: Column) -> Column:
    return F.coalesce(tags, _no_tags())


def _tag_if(condition: Column, tag: str) -> Column:
    return F.when(condition, F.array(F.lit(tag))).otherwise(_no_tags())


def build_events(browser_typed: DataFrame, location_typed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Event fact table: one row per event of the typed browser table.

    Each browser and location column takes its newest non-NULL value; browser
    tags come from the newest browser row, followed by ``location_not_found``
    when the event has no location row. Location-only events are dropped.
    ``event_date`` falls back to the date of ``as_of`` when the time is unknown.
    """
    browser = snapshot(browser_typed, "event_id", TYPED_VERSION, BROWSER_VALUES, ["parse_errors"])
    location = snapshot(location_typed, "event_id", TYPED_VERSION, LOCATION_VALUES).withColumn(
        "_has_location", F.lit(True)
    )
    joined = browser.join(location, "event_id", "left")
    return joined.select(
        "event_id",
        "event_ts",
        F.coalesce(utc_date(F.col("event_ts")), F.lit(utc_day(as_of))).alias("event_date"),
        "event_type",
        "click_id",
        *LOCATION_VALUES,
        "browser_name",
        "browser_user_agent",
        "browser_language",
        timestamp_lit(as_of).alias("dds_update_ts"),
        F.concat(
            _tags_or_empty(F.col("parse_errors")),
            _tag_if(F.col("_has_location").isNull(), "location_not_found"),
        ).alias("ods_parse_errors"),
    )


def build_clicks(device_typed: DataFrame, geo_typed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Visit dimension: one row per ``click_id`` seen in the device or geo feed.

    Device and geo snapshots are full-outer joined. Tags are the device tags
    of the newest device row, then ``device_not_found``, ``geo_not_found`` and
    ``geo_country_missing`` (country NULL; an empty country is a value).
    Geo's own tags are not carried.
    """
    device = snapshot(device_typed, "click_id", TYPED_VERSION, DEVICE_VALUES, ["parse_errors"]).withColumn(
        "_has_device", F.lit(True)
    )
    geo = snapshot(geo_typed, "click_id", TYPED_VERSION, GEO_VALUES).withColumn("_has_geo", F.lit(True))
    joined = device.join(geo, "click_id", "full_outer")
    return joined.select(
        "click_id",
        *DEVICE_VALUES,
        *GEO_VALUES,
        timestamp_lit(as_of).alias("dds_update_ts"),
        F.concat(
            _tags_or_empty(F.col("parse_errors")),
            _tag_if(F.col("_has_device").isNull(), "device_not_found"),
            _tag_if(F.col("_has_geo").isNull(), "geo_not_found"),
            _tag_if(F.col("geo_country").isNull(), "geo_country_missing"),
        ).alias("ods_parse_errors"),
    )


def enrich_events(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Wide event view: each event with its visit's device and geo context.

    One row per event. ``parse_errors`` is the event's tags followed by the
    visit's; an event without a visit keeps NULL context and gets no tag.
    """
    context = clicks.select(
        "click_id", *CONTEXT_COLUMNS, F.col("ods_parse_errors").alias("_click_tags")
    )
    joined = events.join(context, "click_id", "left")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c != "parse_errors"],
        F.concat(F.col("ods_parse_errors"), _tags_or_empty(F.col("_click_tags"))).alias("parse_errors"),
    )


def orphan_events(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Events whose non-NULL ``click_id`` matches no visit row."""
    return (
        events.filter(F.col("click_id").isNotNull())
        .join(clicks.select("click_id"), "click_id", "left_anti")
        .select("event_id", "click_id", "event_ts", "event_date")
    )


# --- Reference SQL (DuckDB) -------------------------------------------------
# Plain SQL statements of the same tables over the landing tables, used by the
# tests. Each is a complete query; later ones embed earlier ones as CTEs.

AS_OF_SQL = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"


def _snapshot_sql(source: str, key: str, values, row_values=()) -> str:
    picks = [f"arg_min({c}, rn) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in values]
    picks += [f"arg_min({c}, rn) AS {c}" for c in row_values]
    return f"""
SELECT {key}, {", ".join(picks)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src_ingest_ts DESC, src_partition DESC,
                                src_offset DESC, part_month DESC) AS rn
  FROM {source}) GROUP BY {key}"""


def event_table_sql(blank_as_null: bool = False, as_of: str = AS_OF_SQL) -> str:
    """Reference SQL: the event table."""
    loc = ", ".join(f"l.{c}" for c in LOCATION_VALUES)
    return f"""
WITH browser_event AS ({typed_table_sql(BROWSER, blank_as_null)}),
location_event AS ({typed_table_sql(LOCATION, blank_as_null)}),
b AS ({_snapshot_sql("browser_event", "event_id", BROWSER_VALUES, ["parse_errors"])}),
l AS ({_snapshot_sql("location_event", "event_id", LOCATION_VALUES)})
SELECT b.event_id, b.event_ts,
       COALESCE(CAST(b.event_ts AT TIME ZONE 'UTC' AS DATE), CAST({as_of} AT TIME ZONE 'UTC' AS DATE)) AS event_date,
       b.event_type, b.click_id, {loc}, b.browser_name, b.browser_user_agent, b.browser_language,
       {as_of} AS dds_update_ts,
       list_concat(COALESCE(b.parse_errors, []),
                   CASE WHEN l.event_id IS NULL THEN ['location_not_found'] ELSE [] END) AS ods_parse_errors
FROM b LEFT JOIN l ON b.event_id = l.event_id
"""


def click_table_sql(as_of: str = AS_OF_SQL) -> str:
    """Reference SQL: the visit table."""
    dev = ", ".join(f"d.{c}" for c in DEVICE_VALUES)
    geo = ", ".join(f"g.{c}" for c in GEO_VALUES)
    return f"""
WITH device_by_click AS ({typed_table_sql(DEVICE)}),
geo_by_click AS ({typed_table_sql(GEO)}),
d AS ({_snapshot_sql("device_by_click", "click_id", DEVICE_VALUES, ["parse_errors"])}),
g AS ({_snapshot_sql("geo_by_click", "click_id", GEO_VALUES)})
SELECT COALESCE(d.click_id, g.click_id) AS click_id, {dev}, {geo}, {as_of} AS dds_update_ts,
       list_concat(COALESCE(d.parse_errors, []),
                   CASE WHEN d.click_id IS NULL THEN ['device_not_found'] ELSE [] END,
                   CASE WHEN g.click_id IS NULL THEN ['geo_not_found'] ELSE [] END,
                   CASE WHEN g.geo_country IS NULL THEN ['geo_country_missing'] ELSE [] END) AS ods_parse_errors
FROM d FULL OUTER JOIN g ON d.click_id = g.click_id
"""


def enriched_sql(blank_as_null: bool = False) -> str:
    """Reference SQL: the enriched event view."""
    ev = ", ".join(f"e.{c}" for c in ENRICHED_COLUMNS[:16])
    ctx = ", ".join(f"c.{c}" for c in CONTEXT_COLUMNS)
    return f"""
WITH event AS ({event_table_sql(blank_as_null)}), click AS ({click_table_sql()})
SELECT {ev}, {ctx}, e.dds_update_ts,
       list_concat(e.ods_parse_errors, COALESCE(c.ods_parse_errors, [])) AS parse_errors
FROM event e LEFT JOIN click c ON e.click_id = c.click_id
"""


EVENT_SQL = event_table_sql()
CLICK_SQL = click_table_sql()
EVENTS_ENRICHED_SQL = enriched_sql()
BLANK_AS_NULL_EVENT_SQL = event_table_sql(blank_as_null=True)
ORPHAN_EVENTS_SQL = f"""
WITH event AS ({EVENT_SQL}), click AS ({CLICK_SQL})
SELECT event_id, click_id, event_ts, event_date FROM event
WHERE click_id IS NOT NULL AND click_id NOT IN (SELECT click_id FROM click WHERE click_id IS NOT NULL)
"""
