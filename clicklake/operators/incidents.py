"""What the feeds went through while an alert was firing.

Messages are never joined with incidents by time range. Each feed's running totals
are taken at the instants where an incident or the stretch before it begins or
ends, and an incident's figures are differences of two totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.scalars import MICROS_PER_SECOND
from clicklake.operators.frames import checkpointed
from clicklake.operators.metrics import ALERTING, alert_state_timeline, sample_bounds

_DAY = 86_400
_FIGURES = ("messages", "timed", "delay_us")


def incidents(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Every stretch of alerting: rule, series, started_at, ended_at and severity.

    It ends with the next change of state or, where there is none, at the rule's last evaluation.
    """
    _, newest = sample_bounds(samples)
    step = F.max("interval_seconds").cast("bigint") * MICROS_PER_SECOND
    ends = rules.groupBy("rule").agg(F.timestamp_micros(F.lit(newest) - F.pmod(F.lit(newest), step)).alias("last_t"))
    following = F.lead("t").over(Window.partitionBy("rule", "series").orderBy("t"))
    changes = alert_state_timeline(samples, rules).withColumn("next_t", following)
    alerting = changes.where(F.col("state") == ALERTING).join(ends, "rule")
    return alerting.select("rule", "series", F.col("t").alias("started_at"), F.coalesce("next_t", "last_t").alias("ended_at"), "severity")


def totals_before(messages: DataFrame, instants: DataFrame) -> DataFrame:
    """Messages, timed messages and summed delay of each feed before every instant of ``instants`` (feed, second).

    Messages are counted per second first. Running totals start anew each day and
    add the days before, so no task orders more than one day of one feed.
    """
    delay = F.unix_micros("ingest_ts") - F.unix_micros("kafka_ts")
    counted = messages.groupBy("feed", F.unix_seconds("kafka_ts").alias("second")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(delay).alias("timed"), F.sum(delay.cast("decimal(20,0)")).alias("delay_us"))
    counted = checkpointed(counted.withColumn("day", F.floor(F.col("second") / _DAY)))
    marks = instants.distinct().withColumns({"day": F.floor(F.col("second") / _DAY), "mark": F.lit(True)})
    rows = counted.unionByName(marks, allowMissingColumns=True)
    today = Window.partitionBy("feed", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    days = rows.groupBy("feed", "day").agg(*(F.sum(f).alias(f) for f in _FIGURES))
    days = days.select("feed", "day", *(zero(F.sum(f).over(earlier)).alias(f"{f}_earlier") for f in _FIGURES))
    marked = rows.select("feed", "day", "second", "mark", *(zero(F.sum(f).over(today)).alias(f) for f in _FIGURES)).where("mark")
    return marked.join(days, ["feed", "day"]).select("feed", "second", *((F.col(f) + F.col(f"{f}_earlier")).alias(f) for f in _FIGURES))


def incident_impact(found: DataFrame, messages: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Per incident and feed, messages and their mean landing delay during it and in the equally long stretch before.

    ``messages`` holds (feed, kafka_ts, ingest_ts), one row for each delivered
    message. Starts are inclusive and ends exclusive. Incidents without messages
    keep their rows, with a NULL delay; a message counts in each incident that it falls into.
    """
    start, end = F.unix_seconds("started_at"), F.unix_seconds("ended_at")
    # weight of the running total at each instant: in the figures during the incident, and before it
    points = F.array(*(F.struct(s.alias("second"), F.lit(d).alias("during"), F.lit(b).alias("before"))
                       for s, d, b in ((end, 1, 0), (start, -1, 1), (start - (end - start), 0, -1))))
    spread = found.withColumn("feed", F.explode(F.array(*map(F.lit, feeds)))).select("*", F.inline(points))
    spread = checkpointed(spread)
    totals = totals_before(messages.where(F.col("kafka_ts").isNotNull()), spread.select("feed", "second"))
    key = ["rule", "series", "started_at", "ended_at", "severity", "feed"]
    sums = spread.join(totals, ["feed", "second"]).groupBy(*key).agg(
        *(F.sum(F.col(w) * F.col(f)).alias(f"{f}_{w}") for w in ("during", "before") for f in _FIGURES))

    def mean(side: str) -> Column:
        return F.try_divide(F.col(f"delay_us_{side}").cast("double"), F.col(f"timed_{side}")) / MICROS_PER_SECOND

    return sums.select(
        *key, F.col("messages_during").alias("messages"), mean("during").alias("mean_delay_s"),
        F.col("messages_before"), mean("before").alias("mean_delay_before_s"),
    )
