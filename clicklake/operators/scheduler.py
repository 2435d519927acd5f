"""Scraped series from raw scheduler metric lines.

Lines are events (increments, gauge readings, timings); dashboards and alerts
read series of totals and readings taken at fixed times. Lines are summed up
per series and scrape before anything is ordered, so the running totals see at
most one row per scrape, however many lines a busy series sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.scalars import MICROS_PER_SECOND
from clicklake.operators.metrics import MAP_METRIC_NAMES_SQL, map_metric_names

SCRAPE_SECONDS = 15
_LINE_SERIES = ("metric", "dag_id", "task_id", "kind")


def scheduler_series(lines: DataFrame) -> DataFrame:
    """Value of every series at each scrape that sees new lines of it.

    Counters (kind ``c``) give running totals, gauges (``g``) their newest
    reading, and timers (``ms``) two series: seconds so far (``_sum``) and lines so
    far (``_count``). Other kinds and lines without a time are left out. A missing
    value adds nothing to a total.
    """
    step = SCRAPE_SECONDS * MICROS_PER_SECOND
    micros = F.unix_micros("ts")
    named = map_metric_names(lines).where(F.col("kind").isin("c", "g", "ms") & F.col("ts").isNotNull())
    scrapes = named.groupBy(*_LINE_SERIES, F.timestamp_micros(micros + F.pmod(-micros, F.lit(step))).alias("t")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("added"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("ts", "value"))["value"].alias("newest"),
    )
    so_far = Window.partitionBy(*_LINE_SERIES).orderBy("t")
    totals = scrapes.withColumns({"total": F.sum("added").over(so_far), "seen": F.sum("lines").over(so_far).cast("double")})

    def series(suffix: str, value: str):
        return F.struct(F.concat("metric", F.lit(suffix)).alias("metric"), F.col(value).alias("value"))

    given = (
        F.when(F.col("kind") == "ms", F.array(series("_sum", "total"), series("_count", "seen")))
        .when(F.col("kind") == "g", F.array(series("", "newest")))
        .otherwise(F.array(series("", "total")))
    )
    return totals.withColumn("given", F.explode(given)).select("given.metric", "dag_id", "task_id", "kind", "t", "given.value")


SCHEDULER_SERIES_SQL = f"""
WITH named AS ({MAP_METRIC_NAMES_SQL}),
seen AS (
  SELECT *, to_timestamp(ceil(epoch_us(ts) / {SCRAPE_SECONDS * MICROS_PER_SECOND}.0) * {SCRAPE_SECONDS}) AS t
  FROM named WHERE kind IN ('c', 'g', 'ms')
),
scrapes AS (
  SELECT metric, dag_id, task_id, kind, t, sum(value) AS added, count(*) AS lines,
         arg_max(value, (ts, value)) AS newest
  FROM seen GROUP BY ALL
),
totals AS (
  SELECT *, sum(added) OVER w AS total, sum(lines) OVER w AS counted
  FROM scrapes WINDOW w AS (PARTITION BY metric, dag_id, task_id, kind ORDER BY t)
)
SELECT metric, dag_id, task_id, kind, t, CASE kind WHEN 'g' THEN newest ELSE total END AS value
FROM totals WHERE kind <> 'ms'
UNION ALL
SELECT metric || '_sum', dag_id, task_id, kind, t, total FROM totals WHERE kind = 'ms'
UNION ALL
SELECT metric || '_count', dag_id, task_id, kind, t, counted::DOUBLE FROM totals WHERE kind = 'ms'
"""
