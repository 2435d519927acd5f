"""The warehouse by name: schemas, tables and mart views that any SQL user can query.

Landing tables stand in ``stg``, typed and error tables in ``ods``, the event
and visit tables in ``dds``, and views in ``dm``. The views are SQL over the
tables' names, so they always show what the tables hold now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicklake.operators.entities import CLICK_COLUMNS, CONTEXT_COLUMNS, ENRICHED_COLUMNS, EVENT_COLUMNS
from clicklake.operators.marts import CAMPAIGN_DIMENSIONS, SAMPLE_SEED, TRAFFIC_DIMENSIONS
from clicklake.plans import batch
from clicklake.sources.landing import LANDING_TABLES, read_all_landing, table_path
from clicklake.sources.tables import TableStore

SCHEMAS = ("stg", "ods", "dds", "dm")
KEY_OBJECTS = ("stg.browser_raw", "ods.browser_event", "dds.event", "dds.click", "dm.v_events_enriched")

_EVENT_PART = ", ".join(f"e.{c}" for c in ENRICHED_COLUMNS if c not in (*CONTEXT_COLUMNS, "parse_errors", "dds_update_ts"))
_SAMPLED = "min_by({0}, CASE WHEN {0} IS NOT NULL THEN md5(concat('" + SAMPLE_SEED + ":', event_id)) END) AS {0}_last"
_MINUTE = "CAST(floor(unix_micros({0}) / 60000000) AS BIGINT)"

VIEWS = {
    "v_events_enriched": f"""
        SELECT {_EVENT_PART}, {", ".join(f"c.{c}" for c in CONTEXT_COLUMNS)}, e.dds_update_ts,
               concat(e.ods_parse_errors, coalesce(c.ods_parse_errors, CAST(array() AS ARRAY<STRING>))) AS parse_errors
        FROM dds.event e LEFT JOIN dds.click c ON e.click_id = c.click_id""",
    "v_daily_traffic": f"""
        SELECT {", ".join(TRAFFIC_DIMENSIONS)}, count(*) AS events, count(DISTINCT click_id) AS uniq_clicks,
               count(DISTINCT user_domain_id) AS uniq_users
        FROM dm.v_events_enriched WHERE event_ts IS NOT NULL GROUP BY {", ".join(TRAFFIC_DIMENSIONS)}""",
    "v_top_pages_daily": """
        SELECT event_date, page_url_path, count(*) AS pageviews, count(DISTINCT click_id) AS uniq_clicks
        FROM dm.v_events_enriched WHERE event_type = 'pageview' GROUP BY event_date, page_url_path""",
    "v_dq_errors_daily": """
        SELECT event_date, error_code, count(*) AS rows_cnt
        FROM dm.v_events_enriched LATERAL VIEW explode(parse_errors) AS error_code GROUP BY event_date, error_code""",
    "v_session_overview": f"""
        SELECT event_date, user_domain_id, click_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
               {_MINUTE.format("max(event_ts)")} - {_MINUTE.format("min(event_ts)")} AS session_duration_min,
               count(*) AS events_count, sort_array(collect_set(page_url_path)) AS pages_visited,
               sort_array(collect_set(geo_country)) AS countries, sort_array(collect_set(device_type)) AS devices,
               {_SAMPLED.format("utm_source")}, {_SAMPLED.format("utm_medium")}
        FROM dm.v_events_enriched WHERE user_domain_id IS NOT NULL GROUP BY event_date, user_domain_id, click_id""",
    "v_utm_effectiveness": f"""
        SELECT {", ".join(CAMPAIGN_DIMENSIONS)}, count(*) AS clicks, count(DISTINCT user_domain_id) AS uniq_users,
               count(DISTINCT click_id) AS uniq_sessions, count_if(event_type = 'pageview') AS pageviews,
               count_if(event_type = 'purchase') AS purchases, count_if(event_type = 'add_to_cart') AS add_to_carts
        FROM dm.v_events_enriched WHERE utm_source IS NOT NULL OR utm_medium IS NOT NULL
        GROUP BY {", ".join(CAMPAIGN_DIMENSIONS)}""",
}


def verify(spark: SparkSession) -> None:
    """Fail when one of the five key objects is missing; changes nothing."""
    missing = [name for name in KEY_OBJECTS if not spark.catalog.tableExists(name)]
    if missing:
        raise RuntimeError(f"missing from the warehouse: {', '.join(missing)}")


def objects(spark: SparkSession) -> DataFrame:
    """One row per table and view, counted through its SQL name: schema_name, object_name, kind, rows, is_key."""
    counts = []
    for schema in SCHEMAS:
        for table in spark.catalog.listTables(schema):
            if not table.isTemporary:
                name = f"{schema}.{table.name}"
                kind = "view" if table.tableType == "VIEW" else "table"
                counts.append(f"SELECT '{schema}' AS schema_name, '{table.name}' AS object_name, '{kind}' AS kind, "
                              f"count(*) AS rows, {str(name in KEY_OBJECTS).lower()} AS is_key FROM {name}")
    return spark.sql("\nUNION ALL ".join(counts))


def _name(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Let a table name stand for the Parquet files under ``path``; readers of an existing name are switched over at once."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet", schema)


def build(spark: SparkSession, source: str, location: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Create what is missing, fill every table from the landing tables in ``source``, and verify the key objects.

    The names in ``stg`` stand for the landing files themselves. The other tables are
    written by the batch steps, each layer from the stored one before it, under
    ``location`` (the session's warehouse folder without one). Running it again gives
    the same rows; a name keeps its former content until the new one is complete.
    Returns :func:`objects`.
    """
    location = (location or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    for schema in SCHEMAS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}/{schema}'")
    landing = read_all_landing(spark, source)
    for feed, table in LANDING_TABLES.items():
        _name(spark, f"stg.{table}", table_path(source, table), landing[feed].schema)
    store = TableStore(spark, f"{location}/tables")
    written = batch.write_typed_layer(store, landing) + batch.write_entity_layer(store, as_of)
    columns = {batch.EVENT_TABLE: EVENT_COLUMNS, batch.CLICK_TABLE: CLICK_COLUMNS}
    for layer, table in written:
        rows = store.read(table)
        _name(spark, f"{layer}.{table}", store.folder(table), rows.select(*columns.get(table, rows.columns)).schema)
    for view, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW dm.{view} AS {text}")
    verify(spark)
    return objects(spark)
