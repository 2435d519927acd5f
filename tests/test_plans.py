"""Plan checks: the jobs stay JVM-side and do not pair rows or scan more than they need."""

from __future__ import annotations

import pytest

from clicklake import jobs
from clicklake.operators.versions import latest_version, snapshot
from clicklake.plans.layers import Layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    return Layers.from_folder(spark, small_dir)


@pytest.mark.parametrize("name", ["events_enriched", "daily_traffic", "session_overview", "sessionize_inactivity",
                                  "orphan_events", "visit_profile", "consumer_lag", "evaluate_alerts", "counter_rate"])
def test_no_python_and_no_row_pairing(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


def test_enriched_join_is_not_forced_to_broadcast(layers):
    logical = layers.enriched._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()


def test_dedup_is_an_aggregation_not_a_window(layers):
    plan = _plan(layers.typed("device"))
    assert "SortAggregate" in plan or "HashAggregate" in plan or "ObjectHashAggregate" in plan
    assert "Window" not in plan


def test_json_is_parsed_once_per_message(layers):
    plan = _plan(layers.typed("browser"))
    assert plan.count("from_json") == 1


def test_landing_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.staged_row_total(spark, small_dir))
    assert "raw" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True


def test_newest_row_is_the_same_in_any_order_of_arrival(spark):
    rows = [("k", 1, "x", "first"), ("k", 1, "x", "second"), ("k", 0, "y", "third")]
    for arrived in (rows, rows[::-1]):
        table = spark.createDataFrame(arrived, "id string, version int, raw string, value string").coalesce(1)
        assert [tuple(r) for r in latest_version(table, ["id"], ["version", "raw"]).collect()] == [("k", 1, "x", "second")]


def test_snapshot_sends_each_row_once(spark):
    kind = "id string, version int, a string, b string, tags array<string>"
    table = spark.createDataFrame([("k", 1, "old", "kept", ["t"]), ("k", 2, "new", None, None), ("k", None, "oldest", "x", []), ("n", 1, None, "", [])], kind)
    found = snapshot(table, "id", ["version"], ["a", "b"], ["tags"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_" not in plan
    assert sorted(tuple(r) for r in found.collect()) == [("k", "new", "kept", None), ("n", None, "", [])]
