"""Exact distinct counts over any period, from sets kept per day.

Distinct counts of days cannot be added up, but sets can be united. Every visit
and user gets a number once, in the order of first appearance, and a day's set is
a bitmap over these numbers. Those seen on one day have mostly neighbouring
numbers, so a set takes a few bits a member. A week's or a campaign's figure is
the union of its days' bitmaps and never reads the events again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.entities import EVENTS_ENRICHED_SQL
from clicklake.operators.frames import checkpointed, stacked
from clicklake.operators.marts import CAMPAIGN_DIMENSIONS

MEMBERS = {"visits": "click_id", "users": "user_domain_id"}
TRAILING_DAYS = (1, 7, 28)
_PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def new_numbers(events: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """(member, number) for every value of ``key`` that ``known`` lacks, in the order of first appearance.

    Numbers start above all known ones. Tasks number their own rows, so none holds all members.
    """
    seen = events.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("member")).agg(F.min("event_date").alias("first"))
    start = 1
    if known is not None:
        seen = seen.join(known, "member", "left_anti")
        highest = known.agg(F.max("number")).first()[0]
        start += 0 if highest is None else ((highest >> _PART_BITS) + 1) << _PART_BITS
    return checkpointed(seen).orderBy("first", "member").select("member", (F.monotonically_increasing_id() + start).alias("number"))


def day_sets(events: DataFrame, measure: str, numbers: DataFrame) -> DataFrame:
    """Per day and campaign, the numbers of the members seen, as one bitmap for each stretch of numbers.

    Columns: the campaign dimensions, measure, stretch, members. A day without any
    member has one empty bitmap.
    """
    seen = events.select(*CAMPAIGN_DIMENSIONS, F.col(MEMBERS[measure]).alias("member")).distinct()
    numbered = seen.join(numbers, "member", "left")
    return numbered.groupBy(*CAMPAIGN_DIMENSIONS, F.lit(measure).alias("measure"), F.bitmap_bucket_number("number").alias("stretch")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")
    )


def distinct_counts(sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct visits and users of every group of ``by``: the sizes of its united sets."""
    united = sets.groupBy(*by, "measure", "stretch").agg(F.bitmap_or_agg("members").alias("members"))
    size = F.bitmap_count("members")
    return united.groupBy(*by).agg(*(F.sum(F.when(F.col("measure") == m, size).otherwise(0)).alias(m) for m in MEMBERS))


def trailing_uniques(sets: DataFrame, spans: Sequence[int] = TRAILING_DAYS) -> DataFrame:
    """Distinct visits and users of the last 1, 7 and 28 days, for each day up to the last one with events.

    Columns: day, span_days, visits, users. Spans without any event have no row.
    """
    last = sets.agg(F.max("event_date")).first()[0]
    daily = sets.groupBy("event_date", "measure", "stretch").agg(F.bitmap_or_agg("members").alias("members"))
    days = lambda span: F.sequence("event_date", F.least(F.date_add("event_date", span - 1), F.lit(last)))
    covered = stacked([daily.select("*", F.lit(span).alias("span_days"), F.explode(days(span)).alias("day")) for span in spans])
    return distinct_counts(covered, ["day", "span_days"])


def campaign_reach_weekly(sets: DataFrame) -> DataFrame:
    """Distinct visits and users per week (its Monday) and campaign; NULL tags are groups of their own."""
    weekly = sets.withColumn("week", F.next_day(F.date_sub("event_date", 7), "Mon"))
    return distinct_counts(weekly, ["week", *CAMPAIGN_DIMENSIONS[1:]])


# -- Reference SQL --------------------------------------------------------------

_EVENTS = f"WITH events_enriched AS ({EVENTS_ENRICHED_SQL})"

TRAILING_UNIQUES_SQL = _EVENTS + """
, days AS (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM events_enriched)
SELECT day, span_days, count(DISTINCT click_id) AS visits, count(DISTINCT user_domain_id) AS users
FROM days, (VALUES (1), (7), (28)) AS spans(span_days), events_enriched
WHERE event_date <= day AND event_date > day - span_days
GROUP BY ALL"""

CAMPAIGN_REACH_WEEKLY_SQL = _EVENTS + """
SELECT date_trunc('week', event_date)::DATE AS week, utm_source, utm_medium, utm_campaign,
    count(DISTINCT click_id) AS visits, count(DISTINCT user_domain_id) AS users
FROM events_enriched WHERE event_date IS NOT NULL
GROUP BY ALL"""
