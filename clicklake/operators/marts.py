"""Data marts computed from the enriched event view.

All marts are grouped aggregations: Spark pre-aggregates each partition
before shuffling, so a very frequent visit or user (a crawler) costs one
partial row per map task, not a hot reducer. Exact distinct counts use
``count(DISTINCT ...)``, which Spark plans as a two-level aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.scalars import floor_micros, minutes_crossed, ratio_or_zero, utc_date
from clicklake.operators.frames import checkpointed

TRAFFIC_DIMENSIONS = ("event_date", "geo_country", "device_type", "browser_name", "utm_source", "utm_medium")
CAMPAIGN_DIMENSIONS = ("event_date", "utm_source", "utm_medium", "utm_campaign")

# Seed of the sampled campaign pick in the session overview: the value from
# the row with the smallest md5('1919:' || event_id).
SAMPLE_SEED = "1919"


def daily_traffic(enriched: DataFrame) -> DataFrame:
    """Events, visits and users per day, country, device type, browser, source and medium.

    Only events with a time count. NULL is a group value of its own.
    """
    return (
        enriched.filter(F.col("event_ts").isNotNull())
        .groupBy(*TRAFFIC_DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("click_id").alias("uniq_clicks"),
            F.countDistinct("user_domain_id").alias("uniq_users"),
        )
    )


def top_pages_daily(enriched: DataFrame) -> DataFrame:
    """Pageviews and distinct visits per day and page path (no limit).

    Only rows whose event type is exactly ``pageview``; a NULL path is a group.
    """
    return (
        enriched.filter(F.col("event_type") == "pageview")
        .groupBy("event_date", "page_url_path")
        .agg(F.count(F.lit(1)).alias("pageviews"), F.countDistinct("click_id").alias("uniq_clicks"))
    )


def dq_errors_daily(enriched: DataFrame) -> DataFrame:
    """Rows per day and quality tag; a row counts once for each of its tags."""
    return (
        enriched.select("event_date", F.explode("parse_errors").alias("error_code"))
        .groupBy("event_date", "error_code")
        .agg(F.count(F.lit(1)).alias("rows_cnt"))
    )


def _sorted_distinct(c: str) -> Column:
    return F.sort_array(F.collect_set(c))


def _sampled(c: str) -> Column:
    ticket = F.md5(F.concat(F.lit(SAMPLE_SEED + ":"), F.col("event_id")))
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ticket))


def _last_touch(c: str) -> Column:
    recency = F.struct(F.col("event_ts").isNotNull(), F.col("event_ts"), F.col("event_id"))
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), recency))


def session_overview(enriched: DataFrame, attribution: str = "sample") -> DataFrame:
    """One row per identified user, visit and day (midnight splits a visit).

    Start and end are the extreme event times; the duration counts minute
    boundaries crossed. Pages, countries and devices are distinct values
    sorted by code point. ``attribution='sample'`` takes the campaign tag of
    the row with the smallest seeded MD5 of its event id; ``'last'`` takes the
    tag of the latest (time, event id) row that has one.
    """
    pick = {"sample": _sampled, "last": _last_touch}[attribution]
    return (
        enriched.filter(F.col("user_domain_id").isNotNull())
        .groupBy("event_date", "user_domain_id", "click_id")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("events_count"),
            _sorted_distinct("page_url_path").alias("pages_visited"),
            _sorted_distinct("geo_country").alias("countries"),
            _sorted_distinct("device_type").alias("devices"),
            pick("utm_source").alias("utm_source_last"),
            pick("utm_medium").alias("utm_medium_last"),
        )
        .select(
            "event_date", "user_domain_id", "click_id", "session_start", "session_end",
            minutes_crossed(F.col("session_start"), F.col("session_end")).alias("session_duration_min"),
            "events_count", "pages_visited", "countries", "devices", "utm_source_last", "utm_medium_last",
        )
    )


def utm_effectiveness(enriched: DataFrame) -> DataFrame:
    """Daily campaign mart: events, users, visits, pageviews, purchases and add-to-carts.

    Rows with a source or a medium (a missing tag is '' and counts); ``clicks``
    counts every event type.
    """
    return (
        enriched.filter(F.col("utm_source").isNotNull() | F.col("utm_medium").isNotNull())
        .groupBy(*CAMPAIGN_DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.countDistinct("user_domain_id").alias("uniq_users"),
            F.countDistinct("click_id").alias("uniq_sessions"),
            F.count_if(F.col("event_type") == "pageview").alias("pageviews"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_carts"),
        )
    )


def sessionize(enriched: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Inactivity sessions per known user, independent of visit ids.

    Events are ordered by (time, event id); an event more than ``gap_seconds``
    after the previous one starts a new session (exactly the gap continues).

    A user's events are cut into time chunks of ``chunk_seconds`` so that no
    window holds all events of one very active user. Each chunk is ordered
    on its own; a per-chunk summary (first and last time, session starts
    inside) then links each chunk to the user's previous non-empty chunk and
    numbers the sessions across chunks. The summary has one row per user and
    chunk, so its per-user window is bounded by the time span, not the volume.
    """
    gap_us = gap_seconds * 1_000_000
    events = (
        enriched.filter(F.col("user_domain_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_domain_id", "event_ts", "event_id", "click_id",
                F.unix_micros("event_ts").alias("_us"),
                floor_micros(F.col("event_ts"), chunk_seconds * 1_000_000).alias("_chunk"))
    )
    events = checkpointed(events)
    in_chunk = Window.partitionBy("user_domain_id", "_chunk").orderBy("_us", "event_id")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_us = F.lag("_us").over(in_chunk)
    gap_start = (prev_us.isNotNull() & (F.col("_us") - prev_us > gap_us)).cast("int")
    marked = events.withColumn("_gap_start", gap_start).withColumn(
        "_starts_so_far", F.sum("_gap_start").over(running)
    )

    chunks = marked.groupBy("user_domain_id", "_chunk").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.sum("_gap_start").alias("_inner_starts"),
    )
    by_user = Window.partitionBy("user_domain_id").orderBy("_chunk")
    prev_last = F.lag("_last_us").over(by_user)
    chunks = chunks.withColumn(
        "_opens", (prev_last.isNull() | (F.col("_first_us") - prev_last > gap_us)).cast("int")
    ).withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner_starts")).over(
                by_user.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    numbered = marked.join(
        chunks.select("user_domain_id", "_chunk", "_opens", "_before"), ["user_domain_id", "_chunk"]
    ).withColumn(
        "session_index", (F.col("_before") + F.col("_opens") + F.col("_starts_so_far")).cast("int")
    )
    return numbered.groupBy("user_domain_id", "session_index").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("click_id").alias("visits"),
    )


def user_retention(enriched: DataFrame) -> DataFrame:
    """Weekly cohorts: of the users first seen in a week, how many are back in each later one.

    Weeks begin on Monday 00:00 UTC. Events without user or time are left out.
    Events are reduced to one row per user and week before anything is joined.
    """
    day = utc_date(F.col("event_ts"))
    known = enriched.filter(F.col("user_domain_id").isNotNull() & F.col("event_ts").isNotNull())
    weeks = checkpointed(known.select("user_domain_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct())
    first = weeks.groupBy("user_domain_id").agg(F.min("week").alias("cohort_week"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = weeks.join(first, "user_domain_id").groupBy("cohort_week", number.alias("week_number")).agg(F.count("*").alias("active_users"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_users", "active_users", ratio_or_zero(F.col("active_users"), F.col("cohort_users")).alias("retention"))


def purchase_attribution(enriched: DataFrame) -> DataFrame:
    """Each purchase with the number of campaign touches of its buyer up to it, the first and the last.

    A touch is an event with a user, a time and a non-empty source. Purchases
    without user, time or touch stay, with 0 touches.

    As in :func:`sessionize`, a user's events are ordered day by day, and one
    summary row per user and day carries over what earlier days hold, so no
    window has all events of one very active user.
    """
    picked = ("source", "medium", "campaign")
    touch = F.struct("event_ts", "event_id", *(F.col(f"utm_{c}").alias(c) for c in picked))
    is_touch = (F.coalesce("utm_source", F.lit("")) != "") & F.col("user_domain_id").isNotNull() & F.col("event_ts").isNotNull()
    bought = F.col("event_type") == "purchase"
    rows = checkpointed(enriched.filter(is_touch | bought).select(
        "event_id", "user_domain_id", "event_ts", F.coalesce(bought, F.lit(False)).alias("_bought"), F.when(is_touch, touch).alias("_touch"),
        utc_date(F.col("event_ts")).alias("_day")))
    keyed = rows.filter(F.col("user_domain_id").isNotNull() & F.col("event_ts").isNotNull())
    so_far = Window.partitionBy("user_domain_id", "_day").orderBy("event_ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    figures = {"n": F.count, "first": F.min, "last": F.max}
    inside = keyed.select("*", *(f("_touch").over(so_far).alias(f"_{k}") for k, f in figures.items())).filter("_bought")
    days = keyed.groupBy("user_domain_id", "_day").agg(*(f("_touch").alias(k) for k, f in figures.items()))
    earlier = Window.partitionBy("user_domain_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_domain_id", "_day", F.sum("n").over(earlier).alias("n"), F.min("first").over(earlier).alias("first"),
                         F.max("last").over(earlier).alias("last"))
    found = inside.join(before, ["user_domain_id", "_day"]).select(
        "event_id", "user_domain_id", "event_ts", (F.col("_n") + F.coalesce("n", F.lit(0))).alias("touches"),
        F.coalesce("first", "_first").alias("first"), F.coalesce("_last", "last").alias("last"))
    unknown = rows.filter(F.col("_bought") & (F.col("user_domain_id").isNull() | F.col("event_ts").isNull())).select(
        "event_id", "user_domain_id", "event_ts", F.lit(0).cast("bigint").alias("touches"), F.col("_touch").alias("first"), F.col("_touch").alias("last"))
    return found.unionByName(unknown).select(
        "event_id", "user_domain_id", "event_ts", "touches", *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("first", "last") for c in picked))


def page_transitions(enriched: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Two-step page transitions within visits, counted per day and ranked.

    A visit's pageviews (with a time and a path) are ordered by (time, event
    id); each pageview after the first forms the step (previous path, path),
    dated by the later pageview. Per day and step: how often it was taken and
    in how many visits; ``rank`` orders a day's steps by count (ties by path),
    so a funnel view can take the head of each day without a limit here.

    As in :func:`sessionize`, a visit's pageviews are cut into time chunks so
    that one very long visit (a crawler) is ordered chunk by chunk; the first
    pageview of a chunk takes its previous path from the last pageview of the
    visit's previous non-empty chunk (one summary row per visit and chunk).
    """
    views = enriched.filter(
        (F.col("event_type") == "pageview") & F.col("click_id").isNotNull()
        & F.col("event_ts").isNotNull() & F.col("page_url_path").isNotNull()
    ).select(
        "click_id", "event_id", "event_date", "page_url_path",
        F.unix_micros("event_ts").alias("_us"),
        floor_micros(F.col("event_ts"), chunk_seconds * 1_000_000).alias("_chunk"),
    )
    views = checkpointed(views)
    in_chunk = Window.partitionBy("click_id", "_chunk").orderBy("_us", "event_id")
    marked = views.withColumn("_prev_in_chunk", F.lag("page_url_path").over(in_chunk)).withColumn(
        "_first_in_chunk", F.row_number().over(in_chunk) == 1)
    chunks = views.groupBy("click_id", "_chunk").agg(
        F.max_by("page_url_path", F.struct("_us", "event_id")).alias("_last_path"))
    by_visit = Window.partitionBy("click_id").orderBy("_chunk")
    chunks = chunks.select("click_id", "_chunk", F.lag("_last_path").over(by_visit).alias("_prev_chunk_path"))
    steps = (
        marked.join(chunks, ["click_id", "_chunk"])
        .select(
            "event_date", "click_id",
            F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_path")).otherwise(F.col("_prev_in_chunk")).alias("from_path"),
            F.col("page_url_path").alias("to_path"),
        )
        .filter(F.col("from_path").isNotNull())
    )
    counted = steps.groupBy("event_date", "from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("click_id").alias("visits"))
    day = Window.partitionBy("event_date").orderBy(F.col("transitions").desc(), "from_path", "to_path")
    return counted.withColumn("rank", F.row_number().over(day).cast("int"))


def approx_daily_uniques(enriched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Events per day with sketched distinct users and visits.

    Uses mergeable HLL sketches (``hll_sketch_agg``), which keep an exact
    list of hashes while a day is small and switch to registers beyond;
    ``lg_config_k=14`` keeps the relative error around 1 %.
    """
    return (
        enriched.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_domain_id", lg_config_k)).cast("double").alias("approx_users"),
            F.hll_sketch_estimate(F.hll_sketch_agg("click_id", lg_config_k)).cast("double").alias("approx_visits"),
        )
    )


# --- Reference SQL (DuckDB) -------------------------------------------------

from clicklake.operators.entities import EVENTS_ENRICHED_SQL

_ENRICHED = f"WITH events_enriched AS ({EVENTS_ENRICHED_SQL})\n"

DAILY_TRAFFIC_SQL = _ENRICHED + """
SELECT event_date, geo_country, device_type, browser_name, utm_source, utm_medium,
       count(*) AS events, count(DISTINCT click_id) AS uniq_clicks, count(DISTINCT user_domain_id) AS uniq_users
FROM events_enriched WHERE event_ts IS NOT NULL
GROUP BY ALL
"""

TOP_PAGES_DAILY_SQL = _ENRICHED + """
SELECT event_date, page_url_path, count(*) AS pageviews, count(DISTINCT click_id) AS uniq_clicks
FROM events_enriched WHERE event_type = 'pageview' GROUP BY ALL
"""

DQ_ERRORS_DAILY_SQL = _ENRICHED + """
SELECT event_date, error_code, count(*) AS rows_cnt
FROM (SELECT event_date, unnest(parse_errors) AS error_code FROM events_enriched) GROUP BY ALL
"""


def _session_overview_sql(pick_source: str, pick_medium: str) -> str:
    return _ENRICHED + f"""
SELECT event_date, user_domain_id, click_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(date_diff('minute', date_trunc('minute', min(event_ts)), date_trunc('minute', max(event_ts))) AS BIGINT)
         AS session_duration_min,
       count(*) AS events_count,
       list_sort(list_distinct(list(page_url_path))) AS pages_visited,
       list_sort(list_distinct(list(geo_country))) AS countries,
       list_sort(list_distinct(list(device_type))) AS devices,
       {pick_source} AS utm_source_last, {pick_medium} AS utm_medium_last
FROM events_enriched WHERE user_domain_id IS NOT NULL
GROUP BY event_date, user_domain_id, click_id
"""


SESSION_OVERVIEW_SQL = _session_overview_sql(
    "arg_min(utm_source, md5('1919:' || event_id)) FILTER (WHERE utm_source IS NOT NULL)",
    "arg_min(utm_medium, md5('1919:' || event_id)) FILTER (WHERE utm_medium IS NOT NULL)",
)
SESSION_OVERVIEW_LAST_TOUCH_SQL = _session_overview_sql(
    "arg_max(utm_source, (event_ts IS NOT NULL, event_ts, event_id)) FILTER (WHERE utm_source IS NOT NULL)",
    "arg_max(utm_medium, (event_ts IS NOT NULL, event_ts, event_id)) FILTER (WHERE utm_medium IS NOT NULL)",
)

UTM_EFFECTIVENESS_SQL = _ENRICHED + """
SELECT event_date, utm_source, utm_medium, utm_campaign, count(*) AS clicks,
       count(DISTINCT user_domain_id) AS uniq_users, count(DISTINCT click_id) AS uniq_sessions,
       count(*) FILTER (WHERE event_type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts
FROM events_enriched WHERE utm_source IS NOT NULL OR utm_medium IS NOT NULL
GROUP BY ALL
"""

SESSIONIZE_INACTIVITY_SQL = _ENRICHED + """
SELECT user_domain_id, CAST(session_index AS INTEGER) AS session_index, min(event_ts) AS session_start,
       max(event_ts) AS session_end, count(*) AS events, count(DISTINCT click_id) AS visits
FROM (
  SELECT *, sum(new_session) OVER (PARTITION BY user_domain_id ORDER BY event_ts, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM (
    SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                     OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM events_enriched WHERE user_domain_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_domain_id ORDER BY event_ts, event_id)
  )
) GROUP BY user_domain_id, session_index
"""

PAGE_TRANSITIONS_SQL = _ENRICHED + """
SELECT event_date, from_path, to_path, transitions, visits,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY transitions DESC, from_path, to_path) AS INTEGER) AS rank
FROM (
  SELECT event_date, from_path, to_path, count(*) AS transitions, count(DISTINCT click_id) AS visits
  FROM (
    SELECT event_date, click_id, page_url_path AS to_path,
           lag(page_url_path) OVER (PARTITION BY click_id ORDER BY event_ts, event_id) AS from_path
    FROM events_enriched
    WHERE event_type = 'pageview' AND click_id IS NOT NULL AND event_ts IS NOT NULL AND page_url_path IS NOT NULL
  ) WHERE from_path IS NOT NULL
  GROUP BY ALL
)
"""
