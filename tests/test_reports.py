"""Marts, dashboard figures and quality reports against their reference SQL,
plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from clicklake.operators import dashboard as D
from clicklake.operators import marts as M
from clicklake.operators import quality as Q
from clicklake.plans.layers import CountedLayers, Layers
from clicklake.sources.landing import FEEDS, LANDING_SCHEMA, with_feed_name
from clicklake.operators.versions import DROP_REDELIVERED_SQL, drop_redelivered
from support import assert_same

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    return Layers.from_folder(spark, small_dir)


def _tables(layers):
    return Q.warehouse_tables(layers.landing, {f: layers.typed(f) for f in FEEDS}, {f: layers.errors(f) for f in FEEDS},
                              layers.event, layers.click, layers.enriched)


MARTS = [
    (M.daily_traffic, M.DAILY_TRAFFIC_SQL),
    (M.top_pages_daily, M.TOP_PAGES_DAILY_SQL),
    (M.dq_errors_daily, M.DQ_ERRORS_DAILY_SQL),
    (M.session_overview, M.SESSION_OVERVIEW_SQL),
    (lambda e: M.session_overview(e, "last"), M.SESSION_OVERVIEW_LAST_TOUCH_SQL),
    (M.utm_effectiveness, M.UTM_EFFECTIVENESS_SQL),
    (M.sessionize, M.SESSIONIZE_INACTIVITY_SQL),
    (lambda e: M.sessionize(e, chunk_seconds=300), M.SESSIONIZE_INACTIVITY_SQL),
    (M.page_transitions, M.PAGE_TRANSITIONS_SQL),
    (lambda e: M.page_transitions(e, chunk_seconds=60), M.PAGE_TRANSITIONS_SQL),
    (D.kpis, D.DASHBOARD_KPIS_SQL),
    (D.events_over_time, D.EVENTS_OVER_TIME_SQL),
    (lambda e: D.events_over_time(e, 3600), D.EVENTS_OVER_TIME_HOURLY_SQL),
    (lambda e: D.traffic_by(e, "device_type", 100), D.TRAFFIC_BY_DEVICE_SQL),
    (lambda e: D.traffic_by(e, "geo_country", 500), D.TRAFFIC_BY_COUNTRY_SQL),
    (lambda e: D.utm_table(M.utm_effectiveness(e)), D.UTM_TABLE_SQL),
    (D.utm_table_exact, D.UTM_TABLE_EXACT_SQL),
    (lambda e: D.top_campaigns(M.utm_effectiveness(e)), D.TOP_CAMPAIGNS_SQL),
    (lambda e: D.page_funnel(M.top_pages_daily(e)), D.PAGE_FUNNEL_SQL),
    (lambda e: D.step_conversion(M.top_pages_daily(e)), D.STEP_CONVERSION_SQL),
    (D.visit_profile, D.VISIT_PROFILE_SQL),
    (lambda e: D.apply_filters(M.daily_traffic(e), dt.date(2026, 3, 9), dt.date(2026, 3, 16),
                               ["Germany", "Japan"], ["mobile"], []), D.FILTERED_MARTS_SQL),
]


@pytest.mark.parametrize("build, sql", MARTS)
def test_marts_and_charts_match_sql(layers, small_duck, build, sql):
    assert_same(build(layers.enriched), small_duck, sql)


QUALITY = [
    (lambda l: Q.dq_summary(_tables(l), l.orphans, l.as_of), Q.DQ_SUMMARY_SQL),
    (lambda l: Q.ods_quality(_tables(l)), Q.ODS_QUALITY_REPORT_SQL),
    (lambda l: Q.layer_counts(_tables(l)), Q.LAYER_COUNTS_SQL),
    (lambda l: Q.error_histogram(_tables(l)), Q.ERROR_HISTOGRAM_SQL),
    (lambda l: Q.run_gates(l.landing, l.orphans, Q.dq_summary(_tables(l), l.orphans, l.as_of)), Q.RUN_GATES_SQL),
    (lambda l: D.rows_by_layer(Q.dq_summary(_tables(l), l.orphans, l.as_of)), D.ROWS_BY_LAYER_SQL),
    (lambda l: Q.staged_row_total(l.landing), Q.STAGED_ROW_TOTAL_SQL),
    (lambda l: Q.reconcile_keys(l.landing), Q.RECONCILE_KEYS_SQL),
    (lambda l: Q.freshness(l.landing), Q.FRESHNESS_REPORT_SQL),
    (lambda l: Q.first_messages(with_feed_name(l.landing)), Q.FIRST_MESSAGES_PER_TOPIC_SQL),
    (lambda l: drop_redelivered(with_feed_name(l.landing)), DROP_REDELIVERED_SQL),
    (lambda l: Q.delivery_delay(with_feed_name(l.landing)), Q.DELIVERY_DELAY_SQL),
    (lambda l: Q.late_context(l.event, {f: l.parsed(f) for f in FEEDS}), Q.LATE_CONTEXT_SQL),
]


@pytest.mark.parametrize("build, sql", QUALITY)
def test_quality_reports_match_sql(layers, small_duck, build, sql):
    assert_same(build(layers), small_duck, sql)


def test_empty_warehouse_gives_twenty_zero_rows(spark):
    empty = {f: spark.createDataFrame([], LANDING_SCHEMA) for f in FEEDS}
    layers = Layers(empty)
    summary = Q.dq_summary(_tables(layers), layers.orphans, layers.as_of).collect()
    assert len(summary) == 20 and all(r["check_value"] == 0 for r in summary)
    report = Q.ods_quality(_tables(layers)).collect()
    assert len(report) == 8 and all(r["error_pct"] == 0.0 for r in report)
    gates = {r["gate"]: r["passed"] for r in Q.run_gates(empty, layers.orphans, Q.dq_summary(_tables(layers), layers.orphans)).collect()}
    assert gates == {"stg_not_empty": False, "no_orphan_events": True, "summary_not_empty": True}
    kpi = D.kpis(layers.enriched).first()
    assert kpi["events_per_visit"] is None and kpi["conversion"] == 0.0


# -- hand-made enriched rows (made up for the tests) ------------------------------------

ENRICHED_SCHEMA = ("event_id string, event_ts timestamp, event_date date, event_type string, click_id string, "
                   "page_url_path string, user_domain_id string, geo_country string, device_type string, "
                   "utm_source string, utm_medium string, utm_campaign string, parse_errors array<string>")


def _enriched(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)


def _ts(h, m, s, day=5):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


def test_duration_counts_minute_boundaries_and_midnight_splits(spark):
    rows = [
        ("e1", _ts(20, 51, 59), dt.date(2026, 3, 5), "pageview", "v1", "/home", "u1", "DE", "desktop", "s", "m", "c", []),
        ("e2", _ts(20, 52, 1), dt.date(2026, 3, 5), "pageview", "v1", "/cart", "u1", "DE", "desktop", None, None, None, []),
        ("e3", _ts(23, 59, 50), dt.date(2026, 3, 5), "pageview", "v2", "/home", "u1", "DE", "desktop", "s", "m", "c", []),
        ("e4", _ts(0, 0, 10, day=6), dt.date(2026, 3, 6), "pageview", "v2", "/home", "u1", "DE", "desktop", "s", "m", "c", []),
    ]
    out = {(r["click_id"], r["event_date"]): r for r in M.session_overview(_enriched(spark, rows)).collect()}
    assert out[("v1", dt.date(2026, 3, 5))]["session_duration_min"] == 1
    assert out[("v1", dt.date(2026, 3, 5))]["pages_visited"] == ["/cart", "/home"]
    assert len([k for k in out if k[0] == "v2"]) == 2


def test_page_conversion_without_home_is_zero(spark):
    rows = [("e1", _ts(10, 0, 0), dt.date(2026, 3, 5), "pageview", "v1", "/confirmation", "u1", "DE", "mobile", "", "", "", [])]
    assert D.kpis(_enriched(spark, rows)).first()["conversion"] == 0.0


def test_sessions_split_on_gaps_longer_than_thirty_minutes(spark):
    times = [_ts(10, 0, 0), _ts(10, 30, 0), _ts(11, 0, 1), _ts(11, 10, 0)]   # gaps: exactly 30 min, then 30 min 1 s
    rows = [(f"e{i}", t, t.date(), "pageview", "v1", "/home", "u1", "DE", "mobile", "", "", "", []) for i, t in enumerate(times)]
    got = sorted((r["session_index"], r["events"]) for r in M.sessionize(_enriched(spark, rows), chunk_seconds=600).collect())
    assert got == [(1, 2), (2, 2)]


def test_metric_query_runs_a_user_chart(spark):
    rows = [("e1", _ts(10, 0, 0), dt.date(2026, 3, 5), "pageview", "v1", "/home", "u1", "DE", "mobile", "", "", "", []),
            ("e2", _ts(11, 0, 0), dt.date(2026, 3, 5), "click", "v1", "/home", "u1", "DE", None, "", "", "", []),
            ("e3", _ts(12, 0, 0), dt.date(2026, 3, 6), "pageview", "v2", "/cart", "u2", "JP", "desktop", "", "", "", [])]
    out = D.metric_query(_enriched(spark, rows), {"events": "count(*)", "users": "count(DISTINCT user_domain_id)"},
                         dimensions=["device_type"], filters=["page_url_path = '/home'"], time_column="event_ts",
                         grain_seconds=86400, order_by=[("events", True)], limit=5).collect()
    assert [(r["device_type"], r["events"]) for r in out] == [("mobile", 1), (None, 1)]


def test_page_steps_link_across_empty_chunks_and_skip_unknown_pages(spark):
    # one visit over three hours with an empty hour, a pageview without a path and a click in between
    rows = [
        ("e1", _ts(10, 5, 0), dt.date(2026, 3, 5), "pageview", "v1", "/home", "u1", "DE", "mobile", "", "", "", []),
        ("e2", _ts(10, 6, 0), dt.date(2026, 3, 5), "click", "v1", "/promo", "u1", "DE", "mobile", "", "", "", []),
        ("e3", _ts(10, 7, 0), dt.date(2026, 3, 5), "pageview", "v1", None, "u1", "DE", "mobile", "", "", "", []),
        ("e4", _ts(12, 1, 0), dt.date(2026, 3, 5), "pageview", "v1", "/cart", "u1", "DE", "mobile", "", "", "", []),
        ("e5", _ts(12, 1, 0), dt.date(2026, 3, 5), "pageview", "v1", "/home", "u1", "DE", "mobile", "", "", "", []),
        ("e6", _ts(23, 59, 0), dt.date(2026, 3, 5), "pageview", "v1", "/cart", "u1", "DE", "mobile", "", "", "", []),
        ("e7", _ts(0, 1, 0, day=6), dt.date(2026, 3, 6), "pageview", "v1", "/confirmation", "u1", "DE", "mobile", "", "", "", []),
        ("e8", _ts(0, 2, 0, day=6), dt.date(2026, 3, 6), "pageview", None, "/home", "u1", "DE", "mobile", "", "", "", []),
        ("e9", _ts(9, 0, 0), dt.date(2026, 3, 5), "pageview", "v2", "/home", "u2", "JP", "desktop", "", "", "", []),
        ("e10", _ts(9, 1, 0), dt.date(2026, 3, 5), "pageview", "v2", "/cart", "u2", "JP", "desktop", "", "", "", []),
    ]
    got = {(r["event_date"], r["from_path"], r["to_path"]): (r["transitions"], r["visits"], r["rank"])
           for r in M.page_transitions(_enriched(spark, rows)).collect()}
    day5, day6 = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    assert got == {
        (day5, "/home", "/cart"): (3, 2, 1),
        (day5, "/cart", "/home"): (1, 1, 2),
        (day6, "/cart", "/confirmation"): (1, 1, 1),
    }


def _landing_row(ingest, offset, kafka, raw="{}"):
    return (ingest, "t", 0, offset, kafka, raw)


def test_delivery_delay_quantiles_are_nearest_rank(spark):
    base = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=UTC)
    delays_ms = [5, 1, 3, 2, 4, 4, 1000, -20, 7, 9]   # -20: broker clock ahead of the loader
    rows = [_landing_row(base + dt.timedelta(milliseconds=d, microseconds=700), i, base) for i, d in enumerate(delays_ms)]
    rows.append(_landing_row(base + dt.timedelta(hours=5), -1, base))   # direct insert, not brokered
    frame = spark.createDataFrame(rows, LANDING_SCHEMA)
    out = Q.delivery_delay(with_feed_name({f: frame.limit(0) if f != "geo" else frame for f in FEEDS})).collect()
    assert len(out) == 1
    r = out[0]
    ordered = sorted(delays_ms)
    assert r["feed"] == "geo_raw" and r["messages"] == 10
    assert (r["min_delay_ms"], r["max_delay_ms"]) == (-20, 1000)
    assert r["p50_delay_ms"] == ordered[4] and r["p90_delay_ms"] == ordered[8] and r["p99_delay_ms"] == ordered[9]
    assert r["mean_delay_ms"] == pytest.approx(sum(delays_ms) / 10 + 0.7)


def test_counted_layers_give_the_same_quality_counts(spark, odd_dir, small_dir, odd_duck, small_duck):
    for folder, duck in ((odd_dir, odd_duck), (small_dir, small_duck)):
        counted = CountedLayers.from_folder(spark, folder)
        assert_same(Q.layer_counts(_tables(counted)), duck, Q.LAYER_COUNTS_SQL)
        assert_same(Q.error_histogram(_tables(counted)), duck, Q.ERROR_HISTOGRAM_SQL)
    assert "raw" not in {c for feed in FEEDS for c in counted._summed[feed].columns}   # no message is stored


def test_late_context(spark, small_dir, small_duck):
    layers = Layers.from_folder(spark, small_dir)
    assert_same(Q.late_context(layers.event, {f: layers.parsed(f) for f in FEEDS}), small_duck, Q.LATE_CONTEXT_SQL)
