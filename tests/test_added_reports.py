"""Panels, CPU use, retention, attribution and the warehouse by name, against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicklake.operators import marts, panels
from clicklake.plans import batch, catalog
from clicklake.plans.layers import Layers
from support import rows

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def enriched(spark, odd_dir):
    return Layers.from_folder(spark, odd_dir).enriched.cache()


def test_retention(enriched):
    seen = defaultdict(set)
    for r in enriched.filter("user_domain_id is not null and event_ts is not null").selectExpr("user_domain_id u", "unix_micros(event_ts) us").collect():
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["us"])).date()
        seen[r["u"]].add(day - dt.timedelta(days=day.weekday()))
    want, size = defaultdict(int), defaultdict(int)
    for weeks in seen.values():
        size[min(weeks)] += 1
        for week in weeks:
            want[min(weeks), (week - min(weeks)).days // 7] += 1
    got = {(r["cohort_week"], r["week_number"]): (r["cohort_users"], r["active_users"], r["retention"]) for r in marts.user_retention(enriched).collect()}
    assert got == {k: (size[k[0]], n, n / size[k[0]]) for k, n in want.items()}


def test_attribution(enriched):
    events = enriched.select("event_id", "user_domain_id", "event_ts", "event_type", "utm_source", "utm_medium", "utm_campaign").collect()
    touches = defaultdict(list)
    for r in events:
        if r["user_domain_id"] and r["event_ts"] and r["utm_source"]:
            touches[r["user_domain_id"]].append((r["event_ts"], r["event_id"], r["utm_source"], r["utm_medium"], r["utm_campaign"]))
    want = []
    for r in events:
        if r["event_type"] == "purchase":
            own = sorted((t for t in touches[r["user_domain_id"]] if r["event_ts"] and t[:2] <= (r["event_ts"], r["event_id"])), key=lambda t: t[:2])
            ends = (*own[0][2:], *own[-1][2:]) if own else (None,) * 6
            want.append((r["event_id"], r["user_domain_id"], r["event_ts"], len(own), *ends))
    assert rows(marts.purchase_attribution(enriched).collect()) == rows(want)


def _instants(samples):
    first, last = min(s["ts"] for s in samples), max(s["ts"] for s in samples)
    at = first.replace(second=0, microsecond=0)
    at += MINUTE * (at < first)
    while at <= last:
        yield at
        at += MINUTE


def _rate(samples, series, at, seconds):
    """Counter increase per second over (at - seconds, at]; a drop counts its new value."""
    ordered = sorted({(s["ts"], s["value"]) for s in series})
    inside = [i for i, (ts, _) in enumerate(ordered) if at - dt.timedelta(seconds=seconds) < ts <= at]
    if len(inside) < 2 or ordered[inside[-1]][0] == ordered[inside[0]][0]:
        return None
    gain = sum(ordered[i][1] - ordered[i - 1][1] if ordered[i][1] >= ordered[i - 1][1] else ordered[i][1] for i in inside[1:])
    return gain / (ordered[inside[-1]][0] - ordered[inside[0]][0]).total_seconds()


@pytest.fixture(scope="module")
def samples(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/metric_samples.parquet").filter("ts < timestamp'2026-03-02 00:40:00Z'").cache()


def test_panels(samples):
    plain = samples.collect()
    series = defaultdict(list)
    for s in plain:
        series[s["metric"], tuple(s["labels"])].append(s)
    want = {}
    for at in _instants(plain):
        found = defaultdict(list)
        for (metric, _), own in series.items():
            labels = own[0]["labels"].asDict()
            text = lambda keep: ",".join(f"{k}={labels[k]}" for k in keep if labels[k] is not None)
            recent = [(s["ts"], s["value"]) for s in own if at - 5 * MINUTE < s["ts"] <= at]
            if recent and re.fullmatch("db_parts.*", metric):
                found["parts", text(["state"])].append(max(recent)[1])
            if recent and re.fullmatch("executor_.*_tasks", metric):
                found["queue", ""].append(max(recent)[1])
            if recent and metric == "consumer_group_lag" and not re.fullmatch("__.*", labels["topic"] or ""):
                found["lag", text(["consumergroup", "topic"])].append(max(recent)[1])
            if metric == "task_failures_total" and (rate := _rate(plain, own, at, 300)) is not None:
                found["failures", text(["dag_id", "task_id"])].append(rate)
        want |= {(name, at, labels): max(v) if name == "queue" else sum(v) for (name, labels), v in found.items()}
    got = {(r["panel"], r["t"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["labels"]): r["value"] for r in panels.metric_panels(samples).collect()}
    want = {(n, t.astimezone(dt.timezone.utc).replace(tzinfo=None), labels): v for (n, t, labels), v in want.items()}
    assert want and got == pytest.approx(want)


def test_cpu_percent(samples):
    used, cores = samples.filter("metric = 'scheduler_heartbeat_total'"), samples.filter("metric = 'topic_partition_current_offset'")
    plain, core_rows = used.collect(), cores.collect()
    want = {}
    for at in _instants(plain + core_rows):
        for instance in {s["labels"]["instance"] for s in plain}:
            by = defaultdict(list)
            for s in plain:
                if s["labels"]["instance"] == instance:
                    by[tuple(s["labels"])].append(s)
            rates = [r for own in by.values() if (r := _rate(plain, own, at, 60)) is not None]
            seen = {tuple(s["labels"]) for s in core_rows if s["labels"]["instance"] == instance and at - 5 * MINUTE < s["ts"] <= at}
            if rates and seen:
                want[instance, at] = 100 * sum(rates) / 1e6 / len(seen)
    assert {(r["instance"], r["t"]): r["cpu_pct"] for r in panels.cpu_percent(used, cores).collect()} == pytest.approx(want)


def test_warehouse_by_name(spark, odd_dir, enriched):
    with pytest.raises(RuntimeError, match="missing"):
        catalog.verify(spark)
    folder = tempfile.mkdtemp(prefix="catalog-")
    first = rows(catalog.build(spark, odd_dir, folder).collect())
    assert len(first) == 20 and rows(catalog.build(spark, odd_dir, folder).collect()) == first
    catalog.verify(spark)
    for name in ("daily_traffic", "top_pages_daily", "dq_errors_daily", "session_overview", "utm_effectiveness"):
        by_name = spark.sql(f"SELECT * FROM dm.v_{name}")
        want = getattr(marts, name)(enriched)
        assert by_name.columns == want.columns and rows(by_name.collect()) == rows(want.collect()), name


def test_sketched_uniques_are_exact_on_small_days(enriched):
    found = marts.approx_daily_uniques(enriched)
    exact = enriched.filter("event_date is not null").groupBy("event_date").agg(
        F.count("*"), F.countDistinct("user_domain_id"), F.countDistinct("click_id"))
    assert rows(found.collect()) == rows(exact.collect())


def test_storage_profile_counts_rows_and_bytes_of_files(spark):
    folder = tempfile.mkdtemp(prefix="profile-")
    spark.range(1500).repartition(3).write.parquet(f"{folder}/a")
    spark.range(10).write.parquet(f"{folder}/b")
    size = sum(os.path.getsize(f) for t in "ab" for f in glob.glob(f"{folder}/{t}/*.parquet"))
    profile = batch.storage_profile({"stg": [spark.read.parquet(f"{folder}/{t}") for t in "ab"]}).first()
    assert tuple(profile)[:5] == ("stg", 2, 1510, size, "1.51 thousand")
