"""The user dimension: who each user is, when they were active and what they did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions.scalars import utc_date
from clicklake.operators.entities import EVENTS_ENRICHED_SQL
from clicklake.operators.typed import DEVICE, parsed_feed_sql


def _texts(column: str) -> Column:
    """Distinct values of the column, without NULL and ''."""
    return F.collect_set(F.when(F.col(column) != "", F.col(column)))


def _merged(column: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))


def build_users(devices: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per user whose id parses in any device message.

    ``devices`` holds every parsed device row, ``enriched`` the wide event view.
    ``custom_ids`` are the user's texts of all device messages, without blank ones.
    A user without events stays, with zeros, NULL times and empty arrays. Events
    are summed per visit first, so distinct counts need no copies of the rows, and
    a user with a large share of the events spreads over their visits.
    """
    known = devices.where("user_domain_id is not null").groupBy("user_domain_id").agg(
        F.array_sort(F.collect_set(F.when(F.trim("user_custom_id") != "", F.col("user_custom_id")))).alias("custom_ids")
    )
    visits = enriched.where("user_domain_id is not null").groupBy("user_domain_id", "click_id").agg(
        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.collect_set(utc_date(F.col("event_ts"))).alias("days"),
        _texts("geo_country").alias("countries"), _texts("device_type").alias("device_types"),
    )
    active = visits.groupBy("user_domain_id").agg(
        F.min("first_event_ts").alias("first_event_ts"), F.max("last_event_ts").alias("last_event_ts"),
        F.count("click_id").alias("visits"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
        F.size(_merged("days")).cast("bigint").alias("active_days"), _merged("countries").alias("countries"), _merged("device_types").alias("device_types"),
    )
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("visits", "events", "purchases", "active_days")}
    lists = {c: F.coalesce(c, F.array().cast("array<string>")) for c in ("countries", "device_types")}
    users = known.join(active, "user_domain_id", "left").withColumns(counts | lists)
    return users.select("user_domain_id", "custom_ids", "first_event_ts", "last_event_ts", *counts, *lists)



# --- Reference SQL (DuckDB) -------------------------------------------------

USERS_SQL = f"""
WITH known AS (
  SELECT user_domain_id, list_sort(coalesce(list(DISTINCT user_custom_id) FILTER (trim(user_custom_id, ' ') <> ''), [])) AS custom_ids
  FROM ({parsed_feed_sql(DEVICE)}) WHERE user_domain_id IS NOT NULL GROUP BY 1),
active AS (
  SELECT user_domain_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(DISTINCT click_id) AS visits,
    count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS active_days,
    list_sort(list(DISTINCT geo_country) FILTER (geo_country <> '')) AS countries,
    list_sort(list(DISTINCT device_type) FILTER (device_type <> '')) AS device_types
  FROM ({EVENTS_ENRICHED_SQL}) WHERE user_domain_id IS NOT NULL GROUP BY 1)
SELECT user_domain_id, custom_ids, first_event_ts, last_event_ts, coalesce(visits, 0) AS visits, coalesce(events, 0) AS events,
  coalesce(purchases, 0) AS purchases, coalesce(active_days, 0) AS active_days,
  coalesce(countries, []) AS countries, coalesce(device_types, []) AS device_types
FROM known LEFT JOIN active USING (user_domain_id)
"""
