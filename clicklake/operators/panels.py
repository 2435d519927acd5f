"""Monitoring panels: series chosen by name and labels, taken as values or rates, and aggregated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.config import epoch_micros
from clicklake.operators.frames import stacked
from clicklake.operators.metrics import RANGE_SECONDS, SERIES, assign_to_instants, sample_bounds, window_rate, window_stats, with_deltas

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "count": F.count}


@dataclass(frozen=True)
class Panel:
    """What one panel shows.

    ``metric`` and the label patterns are regular expressions for the whole
    text; a NULL label matches as ''. ``mode`` is ``value`` (the newest sample)
    or ``rate``; ``keep`` names the labels that tell the panel's lines apart.
    """

    name: str
    metric: str
    mode: str = "value"
    aggregate: str = "sum"
    keep: Sequence[str] = ()
    matching: Mapping[str, str] = field(default_factory=dict)
    not_matching: Mapping[str, str] = field(default_factory=dict)

    def selects(self) -> Column:
        whole = lambda text, pattern: F.coalesce(text, F.lit("")).rlike(rf"\A(?:{pattern})\z")
        parts = [whole(F.col("metric"), self.metric)]
        parts += [whole(F.col(f"labels.{k}"), p) for k, p in self.matching.items()]
        parts += [~whole(F.col(f"labels.{k}"), p) for k, p in self.not_matching.items()]
        return reduce(Column.__and__, parts)

    def labels(self) -> Column:
        return F.concat_ws(",", *[F.concat(F.lit(f"{k}="), F.col(f"labels.{k}")) for k in sorted(self.keep)])


DEFAULT_PANELS = (
    Panel("parts", "db_parts.*", keep=("state",)),
    Panel("queue", "executor_.*_tasks", aggregate="max"),
    Panel("lag", "consumer_group_lag", keep=("consumergroup", "topic"), not_matching={"topic": "__.*"}),
    Panel("failures", "task_failures_total", mode="rate", keep=("dag_id", "task_id")),
)


def metric_panels(samples: DataFrame, panels: Sequence[Panel] = DEFAULT_PANELS, step_seconds: int = 60) -> DataFrame:
    """Every panel at each whole step of time: panel, t, labels, value.

    A series has its newest sample of the last five minutes, or its rate over
    them. Panels share one plan for the windows, which Spark works out once.
    """
    lo, hi = sample_bounds(samples)
    if lo is None:
        return samples.sparkSession.createDataFrame([], "panel string, t timestamp, labels string, value double")
    chosen = samples.filter(reduce(Column.__or__, (p.selects() for p in panels)))
    stats = window_stats(assign_to_instants(with_deltas(chosen), step_seconds, lo, hi), [*SERIES, "t_us"])

    def shown(panel: Panel) -> DataFrame:
        value = window_rate() if panel.mode == "rate" else F.col("last")
        lines = stats.filter(panel.selects()).select("t_us", panel.labels().alias("labels"), value.alias("value")).filter("value is not null")
        values = lines.groupBy("t_us", "labels").agg(_AGGREGATES[panel.aggregate]("value").cast("double").alias("value"))
        return values.select(F.lit(panel.name).alias("panel"), F.timestamp_micros("t_us").alias("t"), "labels", "value")

    return stacked([shown(p) for p in panels])


def cpu_percent(cpu_micros: DataFrame, cores: DataFrame, step_seconds: int = 60,
                between: tuple[datetime, datetime] | None = None) -> DataFrame:
    """CPU use per instance in percent of all its cores: instance, t, cpu_pct.

    ``cpu_micros`` holds samples of CPU time counters in microseconds, ``cores``
    those of one series per core. The rate covers the last minute; a core counts
    with a sample in the last five. Instants lie ``between`` two times, by default
    those of the first and last sample of either table. A NULL instance is one of
    its own.
    """
    bounds = [b for b in (sample_bounds(cpu_micros), sample_bounds(cores)) if b[0] is not None]
    if not bounds:
        return cpu_micros.sparkSession.createDataFrame([], "instance string, t timestamp, cpu_pct double")
    lo, hi = map(epoch_micros, between) if between else (min(b[0] for b in bounds), max(b[1] for b in bounds))
    used = window_stats(assign_to_instants(with_deltas(cpu_micros), step_seconds, lo, hi, 60), [*SERIES, "t_us"])
    seen = assign_to_instants(cores.withColumn("_us", F.unix_micros("ts")), step_seconds, lo, hi, RANGE_SECONDS)
    both = used.select("labels.instance", "t_us", window_rate().alias("rate"), F.lit(0).alias("core")).unionByName(
        seen.select("t_us", *SERIES).distinct().select("labels.instance", "t_us", F.lit(None).cast("double").alias("rate"), F.lit(1).alias("core")))
    totals = both.groupBy("instance", "t_us").agg(F.sum("rate").alias("rate"), F.sum("core").alias("cores"))
    return totals.filter("rate is not null and cores > 0").select(
        "instance", F.timestamp_micros("t_us").alias("t"), (F.lit(100.0) * F.col("rate") / 1_000_000 / F.col("cores")).alias("cpu_pct"))
