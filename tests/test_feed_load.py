"""Feed files through topics and around them into the same landing tables; all lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from clicklake.plans.feed_load import load_feed_files
from clicklake.sources.landing import FEEDS, TOPICS

AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _files(folder, text: str) -> dict[str, str]:
    folder.mkdir()
    for feed in FEEDS:
        (folder / feed).write_text(text)
    return {feed: str(folder / feed) for feed in FEEDS}


def test_all_lines_are_landed_once(spark, tmp_path):
    topic = _files(tmp_path / "topic", ' {"a": 1}\n\n{"a": 1}\nnot json \n')
    direct = _files(tmp_path / "direct", "x\nx\n  \n")
    published, landed = load_feed_files(spark, topic, direct, str(tmp_path / "landing"), AS_OF)
    assert {r.topic: r.messages for r in published.collect()} == {TOPICS[f]: 3 for f in FEEDS}
    for feed in FEEDS:
        rows = landed[feed].collect()
        brokered = [r for r in rows if r.kafka_offset >= 0]
        assert sorted(r.raw for r in brokered) == ["not json", '{"a": 1}', '{"a": 1}']
        assert sorted(r.kafka_offset for r in brokered) == [0, 1, 2]
        assert all(r.kafka_topic == TOPICS[feed] and r.kafka_partition == 0 and r.kafka_ts <= r.ingest_ts for r in brokered)
        assert [(r.raw, r.kafka_topic, r.kafka_partition, r.kafka_ts == r.ingest_ts) for r in rows if r.kafka_offset < 0] == [("x", "", -1, True)] * 2


def test_faulty_loads_write_nothing(spark, tmp_path):
    empty, full = _files(tmp_path / "empty", "\n"), _files(tmp_path / "full", "x\n")
    landing = tmp_path / "landing"
    with pytest.raises(RuntimeError):
        load_feed_files(spark, empty, full, str(landing))
    with pytest.raises(AnalysisException):
        load_feed_files(spark, full, {"geo": str(tmp_path / "missing")}, str(landing))
    with pytest.raises(ValueError):
        load_feed_files(spark, full, full, str(landing), limit=-1)
    assert not landing.exists()
