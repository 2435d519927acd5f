"""Dashboard figures: KPI tiles, charts, tables and the user-defined chart.

Each chart is a small aggregation over a mart or the enriched view, then an
ordering with every grouping column as a tie-break and a row limit where the
chart has one. Orderings put NULL last. Windows only run over already
limited or per-day rows, never over a whole table without a partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.scalars import bucket_start, nulls_last, ratio_or_null, ratio_or_zero
from clicklake.operators import marts as _M
from clicklake.operators.entities import EVENTS_ENRICHED_SQL
from clicklake.operators.frames import checkpointed, one_row
from clicklake.operators.quality import DQ_SUMMARY_SQL


def kpis(enriched: DataFrame) -> DataFrame:
    """Headline tiles: events, users, events per visit, page conversion, visits.

    Conversion is rows on ``/confirmation`` over rows on ``/home`` of any event
    type (0 without ``/home``); events per visit counts all rows over distinct
    visits (NULL without visits).
    """
    agg = enriched.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_domain_id").alias("unique_users"),
        F.countDistinct("click_id").alias("unique_visits"),
        F.count_if(F.col("page_url_path") == "/confirmation").alias("_confirmations"),
        F.count_if(F.col("page_url_path") == "/home").alias("_homes"),
    )
    return agg.select(
        "total_events",
        "unique_users",
        ratio_or_null(F.col("total_events"), F.col("unique_visits")).alias("events_per_visit"),
        ratio_or_zero(F.col("_confirmations"), F.col("_homes")).alias("conversion"),
        "unique_visits",
    )


def events_over_time(enriched: DataFrame, grain_seconds: int = 300, max_buckets: int = 10_000) -> DataFrame:
    """Events per aligned UTC bucket of event time; no gap filling; earliest buckets kept."""
    return (
        enriched.filter(F.col("event_ts").isNotNull())
        .groupBy(bucket_start(F.col("event_ts"), grain_seconds).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("bucket_start")
        .limit(max_buckets)
    )


def traffic_by(enriched: DataFrame, column: str, limit: int) -> DataFrame:
    """Events per value of ``column``, largest first, at most ``limit`` rows."""
    return (
        enriched.groupBy(column)
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), *nulls_last(column))
        .limit(limit)
    )


UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def utm_table(utm_mart: DataFrame, limit: int = 100) -> DataFrame:
    """Campaign table summed from the daily campaign mart (daily distinct counts add up)."""
    return (
        utm_mart.filter(F.col("utm_source").isNotNull())
        .groupBy(*UTM_KEYS)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("uniq_users").alias("users"),
            F.sum("uniq_sessions").alias("sessions"),
        )
        .orderBy(F.col("clicks").desc(), *nulls_last(*UTM_KEYS))
        .limit(limit)
    )


def utm_table_exact(enriched: DataFrame, limit: int = 100) -> DataFrame:
    """Campaign table with distinct users and sessions over the whole period."""
    return (
        enriched.filter(F.col("utm_source").isNotNull())
        .groupBy(*UTM_KEYS)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.countDistinct("user_domain_id").alias("users"),
            F.countDistinct("click_id").alias("sessions"),
        )
        .orderBy(F.col("clicks").desc(), *nulls_last(*UTM_KEYS))
        .limit(limit)
    )


def page_funnel(pages_mart: DataFrame, limit: int = 20) -> DataFrame:
    """Total pageviews per path by volume, top ``limit``, each as a share of the first."""
    order = [F.col("pageviews").desc(), *nulls_last("page_url_path")]
    top = (
        pages_mart.groupBy("page_url_path")
        .agg(F.sum("pageviews").alias("pageviews"))
        .orderBy(*order)
        .limit(limit)
    )
    ranked = Window.orderBy(*order)
    return top.select(
        F.row_number().over(ranked).cast("int").alias("step"),
        "page_url_path",
        "pageviews",
        ratio_or_null(F.col("pageviews"), F.first("pageviews").over(ranked)).alias("share_of_first"),
    )


def step_conversion(pages_mart: DataFrame) -> DataFrame:
    """Per day, each page's distinct visits as a percentage of the previous page.

    Pages are ordered by pageviews descending, then path with NULL last; the
    percentage is rounded half to even to two places and NULL on a day's
    first page or after a zero.
    """
    day = Window.partitionBy("event_date").orderBy(F.col("pageviews").desc(), *nulls_last("page_url_path"))
    previous = F.lag("uniq_clicks").over(day)
    return pages_mart.select(
        "event_date", "page_url_path", "pageviews", "uniq_clicks",
        F.bround(ratio_or_null(F.col("uniq_clicks") * 100, previous), 2).alias("step_pct"),
    )


LAYER_LABELS = {
    "browser_raw": "1 · stg",
    "browser_event": "2 · ods",
    "event": "3 · dds",
    "v_events_enriched": "4 · dm",
}


def rows_by_layer(summary: DataFrame) -> DataFrame:
    """Rows of the event grain per layer from the quality summary, in label order."""
    label = reduce(
        lambda acc, kv: acc.when(F.col("table_name") == kv[0], F.lit(kv[1])),
        list(LAYER_LABELS.items())[1:],
        F.when(F.col("table_name") == "browser_raw", F.lit(LAYER_LABELS["browser_raw"])),
    )
    return (
        summary.filter((F.col("check_name") == "total_rows") & F.col("table_name").isin(*LAYER_LABELS))
        .groupBy(label.alias("layer_label"))
        .agg(F.sum("check_value").cast("bigint").alias("rows"))
        .orderBy("layer_label")
    )


def visit_profile(enriched: DataFrame) -> DataFrame:
    """Visits, bounces, visit conversion to ``/confirmation`` and dimension counts."""
    with_visit = checkpointed(enriched.filter(F.col("click_id").isNotNull()).select(
        "click_id", "page_url_path", "geo_country", "device_type", "utm_source", "utm_medium"))
    per_visit = with_visit.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("page_url_path") == "/confirmation").cast("int")).alias("_converted"),
    )
    visits = per_visit.agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("_rows") == 1).alias("bounces"),
        F.count_if(F.col("_converted") == 1).alias("converted_visits"),
    )
    dims = with_visit.agg(
        F.countDistinct("geo_country").alias("countries"),
        F.countDistinct("device_type").alias("device_types"),
        F.countDistinct("utm_source").alias("utm_sources"),
        F.countDistinct("utm_medium").alias("utm_media"),
    )
    both = one_row(visits, dims)
    return both.select(
        "visits", "bounces",
        ratio_or_null(F.col("bounces"), F.col("visits")).alias("bounce_rate"),
        "converted_visits",
        ratio_or_null(F.col("converted_visits"), F.col("visits")).alias("visit_conversion"),
        "countries", "device_types", "utm_sources", "utm_media",
    )


def top_campaigns(utm_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Campaigns with the most events over the whole period, with their purchases."""
    order = [F.col("clicks").desc(), *nulls_last("utm_campaign")]
    top = (
        utm_mart.groupBy("utm_campaign")
        .agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"))
        .orderBy(*order)
        .limit(limit)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "utm_campaign", "clicks", "purchases",
    )


def apply_filters(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    countries: Sequence[str] = (),
    device_types: Sequence[str] = (),
    browsers: Sequence[str] = (),
) -> DataFrame:
    """The dashboard's native filters: ``start <= event_date < end`` and three multi-selects.

    An empty list means no filter; a filter on a column the mart lacks is
    skipped; a NULL value never passes a non-empty list or a date range.
    """
    cols = set(df.columns)
    cond: Column = F.lit(True)
    if "event_date" in cols:
        if start is not None:
            cond = cond & (F.col("event_date") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("event_date") < F.lit(end))
    for column, values in (("geo_country", countries), ("device_type", device_types), ("browser_name", browsers)):
        if values and column in cols:
            cond = cond & F.col(column).isin(*values)
    return df.filter(F.coalesce(cond, F.lit(False)))


def metric_query(
    df: DataFrame,
    metrics: Mapping[str, str],
    dimensions: Sequence[str] = (),
    filters: Sequence[str] = (),
    time_column: str | None = None,
    grain_seconds: int | None = None,
    order_by: Sequence[tuple[str, bool]] = (),
    limit: int | None = None,
) -> DataFrame:
    """Run a user-defined chart over any mart.

    ``metrics`` maps output names to SQL aggregate expressions (for example
    ``{"events": "count(*)", "users": "count(DISTINCT user_domain_id)"}``);
    ``filters`` are SQL predicates; with ``time_column`` and ``grain_seconds``
    the rows are also grouped by the aligned UTC bucket ``__time``;
    ``order_by`` lists (column, descending) pairs, NULL last, and every
    grouping column is appended as a tie-break; ``limit`` caps the rows.
    """
    out = df
    for predicate in filters:
        out = out.filter(F.expr(predicate))
    groups: list[Column] = [F.col(d) for d in dimensions]
    names = list(dimensions)
    if time_column and grain_seconds:
        groups.insert(0, bucket_start(F.col(time_column), grain_seconds).alias("__time"))
        names.insert(0, "__time")
    aggs = [F.expr(expr).alias(name) for name, expr in metrics.items()]
    out = out.groupBy(*groups).agg(*aggs) if groups else out.agg(*aggs)
    keys = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order_by]
    keys += nulls_last(*[n for n in names if n not in {c for c, _ in order_by}])
    if keys:
        out = out.orderBy(*keys)
    if limit is not None:
        out = out.limit(limit)
    return out


# --- Reference SQL (DuckDB) -------------------------------------------------

_ENRICHED = f"WITH events_enriched AS ({EVENTS_ENRICHED_SQL})\n"

DASHBOARD_KPIS_SQL = _ENRICHED + """
SELECT total_events, unique_users,
       CASE WHEN unique_visits = 0 THEN NULL ELSE total_events / unique_visits END AS events_per_visit,
       CASE WHEN homes = 0 THEN 0.0 ELSE confirmations / homes END AS conversion, unique_visits
FROM (SELECT count(*) AS total_events, count(DISTINCT user_domain_id) AS unique_users,
             count(DISTINCT click_id) AS unique_visits,
             count(*) FILTER (WHERE page_url_path = '/confirmation') AS confirmations,
             count(*) FILTER (WHERE page_url_path = '/home') AS homes FROM events_enriched)
"""


def _events_over_time_sql(seconds: int) -> str:
    return _ENRICHED + f"""
SELECT to_timestamp(floor(epoch_us(event_ts) / {seconds * 1_000_000}) * {seconds}) AS bucket_start, count(*) AS events
FROM events_enriched WHERE event_ts IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 10000
"""


EVENTS_OVER_TIME_SQL = _events_over_time_sql(300)
EVENTS_OVER_TIME_HOURLY_SQL = _events_over_time_sql(3600)

TRAFFIC_BY_DEVICE_SQL = _ENRICHED + """
SELECT device_type, count(*) AS events FROM events_enriched GROUP BY 1
ORDER BY events DESC, device_type ASC NULLS LAST LIMIT 100
"""

TRAFFIC_BY_COUNTRY_SQL = _ENRICHED + """
SELECT geo_country, count(*) AS events FROM events_enriched GROUP BY 1
ORDER BY events DESC, geo_country ASC NULLS LAST LIMIT 500
"""

_UTM_MART = f"WITH utm_effectiveness AS ({_M.UTM_EFFECTIVENESS_SQL})\n"

UTM_TABLE_SQL = _UTM_MART + """
SELECT utm_source, utm_medium, utm_campaign, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(uniq_users) AS BIGINT) AS users, CAST(sum(uniq_sessions) AS BIGINT) AS sessions
FROM utm_effectiveness WHERE utm_source IS NOT NULL GROUP BY ALL
ORDER BY clicks DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST LIMIT 100
"""

UTM_TABLE_EXACT_SQL = _ENRICHED + """
SELECT utm_source, utm_medium, utm_campaign, count(*) AS clicks,
       count(DISTINCT user_domain_id) AS users, count(DISTINCT click_id) AS sessions
FROM events_enriched WHERE utm_source IS NOT NULL GROUP BY ALL
ORDER BY clicks DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST LIMIT 100
"""

TOP_CAMPAIGNS_SQL = _UTM_MART + """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, utm_campaign ASC NULLS LAST) AS INTEGER) AS rank,
       utm_campaign, clicks, purchases
FROM (SELECT utm_campaign, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases
      FROM utm_effectiveness GROUP BY 1 ORDER BY clicks DESC, utm_campaign ASC NULLS LAST LIMIT 10)
"""

_PAGES_MART = f"WITH top_pages_daily AS ({_M.TOP_PAGES_DAILY_SQL})\n"

PAGE_FUNNEL_SQL = _PAGES_MART + """
SELECT CAST(row_number() OVER w AS INTEGER) AS step, page_url_path, pageviews,
       pageviews / first_value(pageviews) OVER w AS share_of_first
FROM (SELECT page_url_path, CAST(sum(pageviews) AS BIGINT) AS pageviews FROM top_pages_daily GROUP BY 1
      ORDER BY pageviews DESC, page_url_path ASC NULLS LAST LIMIT 20)
WINDOW w AS (ORDER BY pageviews DESC, page_url_path ASC NULLS LAST)
"""

STEP_CONVERSION_SQL = _PAGES_MART + """
SELECT event_date, page_url_path, pageviews, uniq_clicks,
       CASE WHEN lag(uniq_clicks) OVER w IS NULL OR lag(uniq_clicks) OVER w = 0 THEN NULL
            ELSE round_even(100.0 * uniq_clicks / lag(uniq_clicks) OVER w, 2) END AS step_pct
FROM top_pages_daily
WINDOW w AS (PARTITION BY event_date ORDER BY pageviews DESC, page_url_path ASC NULLS LAST)
"""

ROWS_BY_LAYER_SQL = f"WITH dq_summary AS ({DQ_SUMMARY_SQL})\n" + """
SELECT CASE table_name WHEN 'browser_raw' THEN '1 · stg' WHEN 'browser_event' THEN '2 · ods'
                       WHEN 'event' THEN '3 · dds' ELSE '4 · dm' END AS layer_label,
       CAST(sum(check_value) AS BIGINT) AS rows
FROM dq_summary WHERE check_name = 'total_rows'
  AND table_name IN ('browser_raw', 'browser_event', 'event', 'v_events_enriched')
GROUP BY 1 ORDER BY 1
"""

VISIT_PROFILE_SQL = _ENRICHED + """
SELECT v.visits, v.bounces, CASE WHEN v.visits = 0 THEN NULL ELSE v.bounces / v.visits END AS bounce_rate,
       v.converted_visits, CASE WHEN v.visits = 0 THEN NULL ELSE v.converted_visits / v.visits END AS visit_conversion,
       d.countries, d.device_types, d.utm_sources, d.utm_media
FROM (SELECT count(*) AS visits, count(*) FILTER (WHERE n = 1) AS bounces, count(*) FILTER (WHERE conv) AS converted_visits
      FROM (SELECT click_id, count(*) AS n, bool_or(coalesce(page_url_path = '/confirmation', false)) AS conv
            FROM events_enriched WHERE click_id IS NOT NULL GROUP BY 1)) v,
     (SELECT count(DISTINCT geo_country) AS countries, count(DISTINCT device_type) AS device_types,
             count(DISTINCT utm_source) AS utm_sources, count(DISTINCT utm_medium) AS utm_media
      FROM events_enriched WHERE click_id IS NOT NULL) d
"""

FILTERED_MARTS_SQL = f"WITH daily_traffic AS ({_M.DAILY_TRAFFIC_SQL})\n" + """
SELECT * FROM daily_traffic
WHERE event_date >= DATE '2026-03-09' AND event_date < DATE '2026-03-16'
  AND geo_country IN ('Germany', 'Japan') AND device_type IN ('mobile')
"""
