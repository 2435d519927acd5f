"""Typed, event, visit and enriched tables against their reference SQL, plus
hand-made version and context cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clicklake.operators import entities, typed
from clicklake.plans.layers import Layers
from clicklake.sources.landing import FEEDS, read_all_landing
from support import assert_same

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd_layers(spark, odd_dir):
    return Layers.from_folder(spark, odd_dir)


@pytest.mark.parametrize("feed", FEEDS)
def test_typed_tables_match_sql(odd_layers, odd_duck, feed):
    spec = typed.SPECS[feed]
    assert_same(odd_layers.typed(feed), odd_duck, typed.typed_table_sql(spec))
    assert_same(odd_layers.errors(feed), odd_duck, typed.quarantine_sql(spec))


@pytest.mark.parametrize("feed", FEEDS)
def test_every_landed_row_is_typed_or_quarantined(odd_layers, feed):
    spec = typed.SPECS[feed]
    parsed = odd_layers.parsed(feed)
    lost = parsed.filter(f"{spec.key} IS NULL AND size(parse_errors) = 0").count()
    assert lost == 0
    assert parsed.count() == odd_layers.landing[feed].count()


def test_entity_tables_match_sql(odd_layers, odd_duck):
    assert_same(odd_layers.event, odd_duck, entities.EVENT_SQL)
    assert_same(odd_layers.click, odd_duck, entities.CLICK_SQL)
    assert_same(odd_layers.enriched, odd_duck, entities.EVENTS_ENRICHED_SQL)
    assert_same(odd_layers.orphans, odd_duck, entities.ORPHAN_EVENTS_SQL)


def test_blank_as_null_matches_sql(spark, odd_dir, odd_duck):
    assert_same(Layers.from_folder(spark, odd_dir, blank_as_null=True).event, odd_duck, entities.BLANK_AS_NULL_EVENT_SQL)


def test_enriched_has_one_row_per_event(odd_layers):
    assert odd_layers.enriched.count() == odd_layers.event.count()


def test_input_order_does_not_matter(spark, odd_dir, odd_layers):
    shuffled = {f: df.orderBy("raw").repartition(7) for f, df in read_all_landing(spark, odd_dir).items()}
    again = Layers(shuffled)
    assert sorted(again.event.collect()) == sorted(odd_layers.event.collect())


# -- hand-made versions (made up for the tests) ----------------------------------

EVENT = "11111111-2222-4333-8444-555555555555"
VISIT = "aaaaaaaa-bbbb-4ccc-8ddd-eeeeeeeeeeee"
USER = "99999999-8888-4777-8666-555555555555"


def _landing(spark, rows):
    return spark.createDataFrame(
        rows, "ingest_ts timestamp, kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, raw string")


def _at(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def test_newest_row_wins_within_a_month_and_snapshot_skips_nulls(spark):
    # Three versions of one visit: the newest of March has no country; April's is newer still.
    rows = [
        (_at(5), "geo_events", 0, 1, _at(5), json.dumps({"click_id": VISIT, "geo_country": "Germany", "geo_latitude": "1", "geo_longitude": "2"})),
        (_at(6), "geo_events", 0, 2, _at(6), json.dumps({"click_id": VISIT, "geo_latitude": "1", "geo_longitude": "2", "geo_country": None})),
    ]
    geo = typed.typed_load(_landing(spark, rows), typed.GEO)
    assert geo.count() == 1 and geo.first()["geo_country"] == ""   # '' is a value: newest wins
    geo_null = typed.typed_load(_landing(spark, rows), typed.GEO, blank_as_null=True)
    assert geo_null.first()["geo_country"] is None                  # NULL wins the ODS row
    device = typed.typed_load(_landing(spark, [
        (_at(5), "device_events", 0, 1, _at(5), json.dumps({"click_id": VISIT, "user_domain_id": USER, "os": "Linux"}))]), typed.DEVICE)
    clicks = entities.build_clicks(device, geo_null)
    assert clicks.first()["geo_country"] is None                    # no older value in the same month
    april = rows + [(dt.datetime(2026, 4, 2, tzinfo=UTC), "geo_events", 0, 3, dt.datetime(2026, 4, 2, tzinfo=UTC),
                     json.dumps({"click_id": VISIT, "geo_latitude": "1", "geo_longitude": "2"}))]
    geo_two_months = typed.typed_load(_landing(spark, april), typed.GEO, blank_as_null=True)
    assert geo_two_months.count() == 2
    march_value = typed.typed_load(_landing(spark, rows[:1]), typed.GEO, blank_as_null=True)
    snap = entities.build_clicks(device, march_value.unionByName(geo_two_months.filter("part_month = 202604")))
    assert snap.first()["geo_country"] == "Germany"                 # newest non-NULL value across months


def test_equal_load_time_is_broken_by_offset(spark):
    same = _at(5)
    rows = [
        (same, "browser_events", 0, 10, same, json.dumps({"event_id": EVENT, "event_type": "old", "click_id": VISIT})),
        (same, "browser_events", 0, 11, same, json.dumps({"event_id": EVENT, "event_type": "new", "click_id": VISIT})),
    ]
    assert typed.typed_load(_landing(spark, rows), typed.BROWSER).first()["event_type"] == "new"


def test_missing_context_marks(spark):
    other = "bbbbbbbb-cccc-4ddd-8eee-ffffffffffff"
    device = typed.typed_load(_landing(spark, [
        (_at(5), "device_events", 0, 1, _at(5), json.dumps({"click_id": VISIT, "user_domain_id": USER}))]), typed.DEVICE)
    geo = typed.typed_load(_landing(spark, [
        (_at(5), "geo_events", 0, 1, _at(5), json.dumps({"click_id": other, "geo_latitude": "1", "geo_longitude": "2", "geo_country": "Japan"}))]), typed.GEO)
    tags = {r["click_id"]: r["ods_parse_errors"] for r in entities.build_clicks(device, geo).collect()}
    assert tags[VISIT] == ["geo_not_found", "geo_country_missing"]
    assert tags[other] == ["device_not_found"]

    browser = typed.typed_load(_landing(spark, [
        (_at(5), "browser_events", 0, 1, _at(5), json.dumps({"event_id": EVENT, "click_id": VISIT, "event_timestamp": "bad"}))]), typed.BROWSER)
    location = typed.typed_load(_landing(spark, [
        (_at(5), "location_events", 0, 1, _at(5), json.dumps({"event_id": "cccccccc-dddd-4eee-8fff-000000000000"}))]), typed.LOCATION)
    events = entities.build_events(browser, location, dt.datetime(2026, 6, 1, tzinfo=UTC))
    row = events.first()
    assert events.count() == 1                                        # location-only events are dropped
    assert row["ods_parse_errors"] == ["bad_event_timestamp", "location_not_found"]
    assert row["event_date"] == dt.date(2026, 6, 1)                   # unknown time takes the load date

    orphan_click = entities.build_clicks(device.limit(0), geo)
    enriched = entities.enrich_events(events, orphan_click).first()
    assert enriched["user_domain_id"] is None
    assert enriched["parse_errors"] == ["bad_event_timestamp", "location_not_found"]   # an orphan keeps its own tags
    assert entities.orphan_events(events, orphan_click).count() == 1
