"""The field profile against a plain count, and scraped scheduler series against SQL."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from clicklake.operators.field_profile import field_profile
from clicklake.operators.scheduler import SCHEDULER_SERIES_SQL, scheduler_series
from clicklake.sources.landing import read_all_landing, read_table
from support import assert_same


def _kind(value) -> str:
    if value is None:
        return "nulls"
    if isinstance(value, bool):
        return "booleans"
    return {str: "texts", dict: "nested", list: "nested"}.get(type(value), "numbers")


def _plain_profile(messages: list[tuple[str, str | None]]) -> dict:
    readable = defaultdict(int)
    found = defaultdict(lambda: defaultdict(int))
    texts = defaultdict(set)
    for feed, raw in messages:
        try:
            message = json.loads(raw or "")
        except ValueError:
            continue
        if not isinstance(message, dict):
            continue
        readable[feed] += 1
        for field, value in message.items():
            row = found[feed, field]
            row["present"] += 1
            row[_kind(value)] += 1
            if isinstance(value, str):
                row["blanks"] += not value.strip(" ")
                texts[feed, field].add(value)
    names = ("present", "nulls", "texts", "numbers", "booleans", "nested", "blanks")
    return {key: (readable[key[0]], *(row[n] for n in names), len(texts[key])) for key, row in found.items()}


def _profile(landing) -> dict:
    rows = field_profile(landing).collect()
    for r in rows:
        assert r.filled_pct == pytest.approx(100 * (r.present - r.nulls - r.blanks) / r.messages)
    return {(r.feed, r.field): tuple(r)[2:-1] for r in rows}


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_profile_of_the_feeds(spark, request, folder):
    landing = read_all_landing(spark, request.getfixturevalue(folder))
    messages = [(feed, r.raw) for feed, table in landing.items() for r in table.select("raw").collect()]
    assert _profile(landing) == _plain_profile(messages)


def test_profile_of_odd_messages(spark):
    """Messages made up for the test: repeated keys, nesting, text around the object."""
    raws = ['{"a": 1, "A": " ", "": null}', '{"a": "x", "b": [1], "c": {"a": true}}', ' {"a": false}\n', "{}", None, "", "[1]", '{"a": 1}]', '{"a": 1} x', '{"a": 1},{"b": 2}', '{"a": 1', '"text"', '{"a": "", "b": 1e400}', '{"b": 12345678901234567890123}']
    landing = {"browser": spark.createDataFrame([(r,) for r in raws], "raw string")}
    assert _profile(landing) == _plain_profile([("browser", r) for r in raws])
    repeated = spark.createDataFrame([('{"a": 1, "a": 2}',)], "raw string")
    assert _profile({"geo": repeated}) == {("geo", "a"): (1, 1, 0, 0, 1, 0, 0, 0, 0)}
    assert _profile({"geo": repeated.limit(0)}) == {}


def test_profile_parses_each_message_once(spark, small_dir):
    landing = read_all_landing(spark, small_dir)
    plan = field_profile(landing)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == len(landing)


def test_scheduler_series(spark, small_dir, small_duck):
    assert_same(scheduler_series(read_table(spark, small_dir, "statsd_lines")), small_duck, SCHEDULER_SERIES_SQL)


def test_scheduler_series_of_odd_lines(spark, odd_dir, odd_duck):
    assert_same(scheduler_series(read_table(spark, odd_dir, "statsd_lines")), odd_duck, SCHEDULER_SERIES_SQL)
