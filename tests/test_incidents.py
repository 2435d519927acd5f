"""What feeds went through during alert incidents, against plain counting."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clicklake import jobs
from clicklake.operators import incidents
from support import normal

FEEDS = ("browser_raw", "geo_raw")


def _plain(found, messages, feeds):
    want = {}
    for rule, series, start, end, severity in found:
        for feed in feeds:
            figures = []
            for low, high in ((start, end), (start - (end - start), start)):
                inside = [m for m in messages if m[0] == feed and m[1] and low <= m[1] < high]
                delays = [(m[2] - m[1]) / dt.timedelta(seconds=1) for m in inside if m[2]]
                figures += [len(inside), pytest.approx(sum(delays) / len(delays)) if delays else None]
            want[rule, series, start, feed] = (end, severity, *figures)
    return want


def _got(frame):
    rows = [[normal(v) for v in r] for r in frame.collect()]
    return {(rule, series, start, feed): (end, severity, *figures) for rule, series, start, end, severity, feed, *figures in rows}


def test_overlapping_and_empty_incidents(spark):
    chance = random.Random(8)
    midnight = dt.datetime(2024, 3, 2)
    at = lambda low, high: midnight + dt.timedelta(seconds=chance.uniform(low, high))
    # Made-up incidents and messages around midnight; the last incident has no messages, another no length.
    found = [("r", "a=1", midnight - dt.timedelta(minutes=5), midnight + dt.timedelta(minutes=5), "high"),
             ("r", "a=2", midnight - dt.timedelta(minutes=1), midnight + dt.timedelta(minutes=9), "high"),
             ("s", "", midnight + dt.timedelta(minutes=2), midnight + dt.timedelta(minutes=2), None),
             ("s", "", midnight + dt.timedelta(days=3), midnight + dt.timedelta(days=4), None)]
    messages = [("browser_raw", t, t + dt.timedelta(seconds=chance.random() * 9)) for t in (at(-900, 900) for _ in range(300))]
    messages += [("browser_raw", f[i], f[i]) for f in found[:3] for i in (2, 3)] + [("browser_raw", None, midnight), ("browser_raw", midnight, None)]
    frame = spark.createDataFrame([(f, k and k.replace(tzinfo=dt.timezone.utc), i and i.replace(tzinfo=dt.timezone.utc)) for f, k, i in messages],
                                  "feed string, kafka_ts timestamp, ingest_ts timestamp")
    table = spark.createDataFrame([(r, s, a.replace(tzinfo=dt.timezone.utc), b.replace(tzinfo=dt.timezone.utc), v) for r, s, a, b, v in found],
                                  "rule string, series string, started_at timestamp, ended_at timestamp, severity string")
    assert _got(incidents.incident_impact(table, frame, FEEDS)) == _plain(found, messages, FEEDS)
    assert incidents.incident_impact(table.limit(0), frame, FEEDS).count() == 0


def test_incidents_follow_the_alert_timeline(spark, small_dir):
    timeline = sorted(jobs.alert_state_timeline(spark, small_dir).collect(), key=lambda r: (r["rule"], r["series"], r["t"]))
    steps = {r["rule"]: r["interval_seconds"] for r in spark.read.parquet(f"{small_dir}/alert_rules.parquet").collect()}
    newest = spark.read.parquet(f"{small_dir}/metric_samples.parquet").selectExpr("max(unix_seconds(ts))").first()[0]
    found = []
    for row, after in zip(timeline, [*timeline[1:], None]):
        if row["state"] == "alerting":
            last = dt.datetime.fromtimestamp(newest - newest % steps[row["rule"]])
            same = after is not None and (after["rule"], after["series"]) == (row["rule"], row["series"])
            found.append((row["rule"], row["series"], row["t"], after["t"] if same else last, row["severity"]))
    messages = [(r["feed"], r["kafka_ts"], r["ingest_ts"]) for r in jobs.drop_redelivered(spark, small_dir).where("kafka_offset >= 0").collect()]
    want = _plain(found, messages, ("browser_raw", "location_raw", "device_raw", "geo_raw"))
    assert want and _got(jobs.incident_impact(spark, small_dir)) == want
