"""Typing rules of single JSON fields, on hand-made messages (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from clicklake.functions import json_fields as J
from clicklake.operators import typed

UTC = dt.timezone.utc
GOOD_ID = "0f93eeac-556e-43b4-a25d-1612887f48b3"
GOOD_CLICK = "269f493c-c727-4362-aa1a-13b95ba36514"
LANDED = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=UTC)


def landing(spark, raws):
    rows = [(LANDED, "browser_events", 0, i, LANDED, raw) for i, raw in enumerate(raws)]
    return spark.createDataFrame(rows, "ingest_ts timestamp, kafka_topic string, kafka_partition int, "
                                       "kafka_offset bigint, kafka_ts timestamp, raw string")


def parse(spark, spec, raws):
    return [r.asDict() for r in typed.parse_feed(landing(spark, raws), spec).orderBy("kafka_offset").collect()]


def browser(**fields):
    import json
    return json.dumps(fields)


@pytest.mark.parametrize("text, expected", [
    ("2026-03-05 10:11:12.123456", dt.datetime(2026, 3, 5, 10, 11, 12, 123456)),
    ("2026-03-05T10:11:12Z", dt.datetime(2026, 3, 5, 10, 11, 12)),
    ("2026-03-05T10:11:12.5+03:00", dt.datetime(2026, 3, 5, 7, 11, 12, 500000)),
    ("2026-03-05", dt.datetime(2026, 3, 5)),
    ("05/03/2026", dt.datetime(2026, 3, 5)),
    ("1772705472", dt.datetime(2026, 3, 5, 10, 11, 12)),
    ("10:11:12", None),
    ("2026-02-30 00:00:00", None),
    ("2026-03-05 10:11:12.1234567", None),
    ("yesterday", None),
    ("", None),
])
def test_event_time_shapes(spark, text, expected):
    row = parse(spark, typed.BROWSER, [browser(event_id=GOOD_ID, event_timestamp=text, click_id=GOOD_CLICK)])[0]
    got = row["event_ts"]
    if got is not None:
        got = got.replace(tzinfo=None) if got.tzinfo is None else got.astimezone(UTC).replace(tzinfo=None)
    assert got == expected
    assert ("bad_event_timestamp" in row["parse_errors"]) == (expected is None)


def test_not_one_object_gives_blank_fields(spark):
    raws = [
        browser(event_id=GOOD_ID) + ' {"trailing": 1}',   # text after the object
        "[" + browser(event_id=GOOD_ID) + "]",              # an array
        '{"event_id',                                        # cut short
        "",                                                  # empty
        "not json at all",
        "{'event_id': '" + GOOD_ID + "'}",                   # single quotes are not JSON
    ]
    for row in parse(spark, typed.BROWSER, raws):
        assert row["event_id"] is None and row["event_type"] == "" and row["browser_name"] == ""
        assert row["parse_errors"] == ["bad_event_id", "bad_event_timestamp", "bad_click_id"]


def test_padding_and_unknown_fields_are_accepted(spark):
    raw = "  " + browser(event_id=GOOD_ID.upper(), event_timestamp="2026-03-05 10:00:00", click_id=GOOD_CLICK,
                         event_type="PageView", sdk={"v": "3.2"}) + "\n"
    row = parse(spark, typed.BROWSER, [raw])[0]
    assert row["event_id"] == GOOD_ID          # lower-cased
    assert row["event_type"] == "PageView"     # text kept exactly
    assert row["parse_errors"] == []
    assert row["event_date"] == dt.date(2026, 3, 5) and row["part_month"] == 202603


def test_text_fields_only_from_json_strings(spark):
    raw = browser(event_id=GOOD_ID, event_timestamp="2026-03-05 10:00:00", click_id=GOOD_CLICK,
                  event_type=12, browser_name=None, browser_language=" en-GB")
    row = parse(spark, typed.BROWSER, [raw])[0]
    assert row["event_type"] == "" and row["browser_name"] == "" and row["browser_user_agent"] == ""
    assert row["browser_language"] == " en-GB"


@pytest.mark.parametrize("bad", ["{" + GOOD_ID + "}", GOOD_ID[:-2], "n/a", GOOD_ID.replace("-", "")])
def test_bad_ids(spark, bad):
    row = parse(spark, typed.BROWSER, [browser(event_id=GOOD_ID, click_id=bad, event_timestamp="2026-03-05")])[0]
    assert row["click_id"] is None and "bad_click_id" in row["parse_errors"]


def test_missing_time_falls_back_to_load_date(spark):
    row = parse(spark, typed.BROWSER, [browser(event_id=GOOD_ID, click_id=GOOD_CLICK)])[0]
    assert row["event_ts"] is None and row["event_date"] == LANDED.date()


@pytest.mark.parametrize("value, expected", [
    (0, 0), (1, 1), (255, 255), (300, None), (-1, None), (True, 1), (False, 0),
    ("1", None), ("yes", None), (1.0, None), (None, None),
])
def test_mobile_flag(spark, value, expected):
    import json
    raw = json.dumps({"click_id": GOOD_CLICK, "user_domain_id": GOOD_ID, "device_is_mobile": value})
    row = parse(spark, typed.DEVICE, [raw])[0]
    assert row["device_is_mobile"] == expected
    assert row["parse_errors"] == []


@pytest.mark.parametrize("value, expected", [
    ("55.75123", 55.75123), ("-33.7", -33.7), ("1.2e1", 12.0), ("7", 7.0),
    ("5,5", None), ("1d", None), ("NaN", None), ("north", None), (" 9.9 ", None), ("", None), (55.7, None),
])
def test_coordinates_from_text(spark, value, expected):
    import json
    raw = json.dumps({"click_id": GOOD_CLICK, "geo_latitude": value, "geo_longitude": "37.6"})
    row = parse(spark, typed.GEO, [raw])[0]
    assert row["geo_latitude"] == expected
    assert ("bad_geo_latitude" in row["parse_errors"]) == (expected is None)


def test_blank_as_null(spark):
    raw = browser(event_id=GOOD_ID, click_id=GOOD_CLICK, event_type="", browser_name="Chrome")
    row = typed.parse_feed(landing(spark, [raw]), typed.BROWSER, blank_as_null=True).first()
    assert row["event_type"] is None and row["browser_user_agent"] is None and row["browser_name"] == "Chrome"


def test_only_exactly_one_object_counts(spark):
    # Made-up messages around the edges of what is one JSON object.
    good = ['{"a":"1"}', ' {"a":"1"}\n', "{}", '{"a":[1,{"b":2}]}', '{"a":null}']
    bad = ['{"a":"1"}]', '{"a":"1"}] junk', '{"a":"1"}][', '{"a":"1"},{"a":"2"}', '{"a":"1"} x', '[{"a":"1"}]', '{"a":"1"', "", "1", "null", None]
    frame = spark.createDataFrame([(m, m in good) for m in good + bad], "raw string, good boolean")
    parsed = frame.select("raw", "good", J.json_object(F.col("raw"), ["a"]).isNotNull().alias("found")).collect()
    assert [r["raw"] for r in parsed if r["found"] != r["good"]] == []
