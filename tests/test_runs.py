"""Whole runs: the batch with its gates, reruns, incremental refresh, compaction,
mart materialization, feed files and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklake.operators import entities, marts, typed
from clicklake.plans import batch
from clicklake.plans.layers import Layers
from clicklake.sources import lines as L
from clicklake.sources.landing import FEEDS, LANDING_COLUMNS, read_all_landing, read_landed
from clicklake.sources.tables import TableStore
from clicklake.streaming import jobs as S
from support import assert_same, rows

UTC = dt.timezone.utc
SPLIT = dt.datetime(2026, 3, 16, tzinfo=UTC)


def _folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    return read_all_landing(spark, small_dir)


def test_batch_stops_at_orphan_gate_and_keeps_tables(spark, landing, small_duck):
    store = TableStore(spark, _folder("batch"))
    run = batch.run_batch(spark, landing, store)
    assert run.status == "failed" and run.failed_gate == "no_orphan_events"
    assert_same(run.rows(), small_duck, batch.BATCH_ETL_RUN_SQL)
    assert not store.exists(batch.SUMMARY_TABLE)
    assert_same(batch.read_event(store), small_duck, entities.EVENT_SQL)


def test_batch_without_orphans_writes_summary_and_reruns_cleanly(spark, landing):
    layers = Layers(landing)
    orphan_visits = layers.orphans.select("click_id").distinct()
    browser = landing["browser"]
    # Leave out the browser rows of orphan events, so that every event has a visit.
    keyed = typed.parse_feed(browser, typed.BROWSER).join(orphan_visits, "click_id", "left_anti").select(*LANDING_COLUMNS)
    clean = dict(landing, browser=keyed)
    store = TableStore(spark, _folder("batch-clean"))
    first = batch.run_batch(spark, clean, store)
    assert first.status == "succeeded"
    summary = store.read(batch.SUMMARY_TABLE)
    assert summary.count() == 20
    rows_before = rows(first.rows().collect())
    second = batch.run_batch(spark, clean, store)
    assert rows(second.rows().collect()) == rows_before          # a rerun adds no duplicates


def test_empty_landing_stops_first(spark):
    from clicklake.sources.landing import LANDING_SCHEMA
    empty = {f: spark.createDataFrame([], LANDING_SCHEMA) for f in FEEDS}
    run = batch.run_batch(spark, empty, TableStore(spark, _folder("empty")))
    assert run.failed_gate == "stg_not_empty" and run.written == []


def _land(landed, folder, name):
    for feed in FEEDS:
        landed[feed].write.parquet(f"{folder}/{feed}/{name}")


def _refresh(spark, source, store, checkpoint):
    S.refresh_incremental(S.landing_streams(spark, {f: f"{source}/{f}" for f in FEEDS}), store, checkpoint)


def test_incremental_refresh_equals_full_build(spark, landing, small_duck):
    store, source, ck = TableStore(spark, _folder("incremental")), _folder("incremental-source"), _folder("incremental-ck")
    _land({f: df.filter(F.col("ingest_ts") < F.lit(SPLIT)) for f, df in landing.items()}, source, "early")
    _refresh(spark, source, store, ck)
    _land({f: df.filter(F.col("ingest_ts") >= F.lit(SPLIT)) for f, df in landing.items()}, source, "late")
    _refresh(spark, source, store, ck)
    assert_same(batch.read_event(store), small_duck, entities.EVENT_SQL)
    assert_same(batch.read_click(store), small_duck, entities.CLICK_SQL)
    state = {t: store._state(t) for t in (batch.EVENT_TABLE, batch.CLICK_TABLE, "browser_event")}
    _refresh(spark, source, store, ck)
    assert {t: store._state(t) for t in state} == state               # nothing new, nothing written


def test_compaction_of_appended_loads(spark, landing, small_duck):
    spec = typed.BROWSER
    first = typed.typed_rows(typed.parse_feed(landing["browser"].filter(F.col("ingest_ts") < F.lit(SPLIT)), spec), spec, False)
    again = typed.typed_rows(typed.parse_feed(landing["browser"], spec), spec, False)
    store = TableStore(spark, _folder("compaction"))
    store.write(first.unionByName(again), spec.typed_table)
    once = batch.compact_typed_table(store, spec.typed_table, spec)
    assert_same(once, small_duck, typed.BROWSER_EVENT_SQL)
    twice = batch.compact_typed_table(store, spec.typed_table, spec)
    assert rows(twice.collect()) == rows(once.collect())


def test_materialize_replaces_only_requested_days(spark, landing, small_duck):
    enriched = Layers(landing).enriched
    store = TableStore(spark, _folder("marts"))
    full = rows(batch.materialize_marts(store, enriched).collect())
    assert_same(batch.materialize_marts(store, enriched, [dt.date(2026, 3, 9)]), small_duck, batch.MATERIALIZE_MARTS_SQL)
    assert rows(batch.materialize_marts(store, enriched, [dt.date(2026, 3, 9)]).collect()) == full
    stored = store.read("daily_traffic").select(*marts.daily_traffic(enriched).columns)
    assert rows(stored.collect()) == rows(marts.daily_traffic(enriched).collect())


def test_partitioned_table_is_computed_once(spark):
    store, computed = TableStore(spark, _folder("parts")), spark.sparkContext.accumulator(0)

    def seen(n):
        computed.add(1)
        return n

    numbers = spark.range(10, numPartitions=2).select(F.udf(seen, "bigint")("id").alias("n"))
    days = numbers.groupBy((F.col("n") % 3).alias("day")).agg(F.count("*").alias("rows"))
    assert sorted(tuple(r) for r in store.write(days, "days", partition_by="day").collect()) == [(0, 4), (1, 3), (2, 3)]
    assert computed.value == 10
    none = store.write(days.limit(0), "none", partition_by="day")
    assert none.columns == ["day", "rows"] and none.count() == 0


def test_feed_lines_round_trip(spark, landing):
    folder = _folder("lines")
    raw = landing["geo"]
    raw.select("raw").write.text(os.path.join(folder, "geo"))
    loaded = L.load_raw(L.read_lines(spark, os.path.join(folder, "geo")))
    want = raw.select(F.trim(F.regexp_replace("raw", r"^\s+|\s+$", "")).alias("raw")).filter("raw <> ''")
    assert rows(r["raw"] for r in loaded.collect()) == rows(r["raw"] for r in want.collect())
    assert {(r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]) for r in loaded.collect()} == {("", -1, -1)}
    first = L.read_lines(spark, os.path.join(folder, "geo"), limit=3).collect()
    assert len(first) == 3
    with pytest.raises(ValueError):
        L.read_lines(spark, folder, limit=-1)
    counts = L.message_counts(L.topic_messages(L.read_lines(spark, os.path.join(folder, "geo")), "geo")).collect()
    assert counts[0]["topic"] == "geo_events" and counts[0]["messages"] == loaded.count()
    empty = spark.createDataFrame([], "topic string, messages bigint")
    with pytest.raises(RuntimeError):
        L.require_any(empty)


def test_conform_by_name(spark):
    folder = os.path.join(_folder("conform"), "t")
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(folder)
    incoming = spark.createDataFrame([("b", 2, "x")], "name string, id bigint, extra string")
    kept = L.append_conformed(spark, incoming, folder, defaults={})
    assert sorted(kept.columns) == ["id", "name"]
    grown = L.append_conformed(spark, incoming.drop("name"), folder, add_new_columns=True)
    assert set(grown.columns) == {"id", "name", "extra"}
    assert rows((r["id"], r["name"], r["extra"]) for r in grown.collect()) == rows([(1, "a", None), (2, None, "x"), (2, "b", None)])


def _write_pieces(landing, folder, pieces):
    for i, part in enumerate(pieces):
        for feed in FEEDS:
            part[feed].coalesce(1).write.parquet(f"{folder}/{feed}/piece={i:03d}")


def test_streaming_jobs_equal_batch_after_restart(spark, landing, small_duck):
    halves = [{f: df.filter(F.col("ingest_ts") < F.lit(SPLIT)) for f, df in landing.items()},
              {f: df.filter(F.col("ingest_ts") >= F.lit(SPLIT)) for f, df in landing.items()}]
    source = _folder("stream-source")
    store = TableStore(spark, _folder("stream-store"))
    counts = TableStore(spark, _folder("stream-counts"))
    delivered = TableStore(spark, _folder("stream-dedup"))
    ck = _folder("stream-checkpoints")

    def run():
        stream = S.landing_streams(spark, {f: f"{source}/{f}" for f in FEEDS}, 1)
        S.late_context_repair(stream, store, f"{ck}/late")
        S.events_over_time_stream(S.landing_streams(spark, {f: f"{source}/{f}" for f in FEEDS}, 1), counts, f"{ck}/counts")
        S.drop_redelivered_stream(S.landing_streams(spark, {f: f"{source}/{f}" for f in FEEDS}, 1, True), delivered, f"{ck}/dedup")

    _write_pieces(landing, source, halves[:1])
    run()
    for feed in FEEDS:
        halves[1][feed].coalesce(1).write.parquet(f"{source}/{feed}/piece=001")
    run()
    run()                                                            # a restart with nothing new adds nothing
    assert_same(store.read(S.ENRICHED_TABLE).select(*entities.ENRICHED_COLUMNS), small_duck, entities.EVENTS_ENRICHED_SQL)
    assert_same(store.read("browser_event").select(*typed.BROWSER.typed_columns), small_duck, typed.BROWSER_EVENT_SQL)
    from clicklake.operators.dashboard import EVENTS_OVER_TIME_SQL
    assert_same(S.read_bucket_counts(counts), small_duck, EVENTS_OVER_TIME_SQL)
    from clicklake.operators.versions import DROP_REDELIVERED_SQL
    assert_same(S.read_delivered(delivered), small_duck, DROP_REDELIVERED_SQL)
    errors = store.read(typed.BROWSER.errors_table)
    assert_same(errors.select(*LANDING_COLUMNS, "error_reason"), small_duck, typed.BROWSER_EVENT_ERRORS_SQL)


def test_landing_consumers_keep_every_message(spark, landing):
    source = _folder("topics")
    for feed in FEEDS:
        landing[feed].select(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
                             F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"),
                             F.col("raw").cast("binary").alias("value")).write.parquet(f"{source}/{feed}")
    root, ck = _folder("landed"), _folder("land-ck")
    sources = {f: {"format": "parquet", "path": f"{source}/{f}", "recursiveFileLookup": "true"} for f in FEEDS}
    S.land_feeds(spark, sources, root, ck)
    S.land_feeds(spark, sources, root, ck)                           # restart: nothing new
    for feed in FEEDS:
        landed = read_landed(spark, root, feed)
        cols = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_ts", "raw"]
        assert rows(landed.select(*cols).collect()) == rows(landing[feed].select(*cols).collect())
        assert landed.filter(F.col("ingest_ts") < F.col("kafka_ts")).count() == 0


def test_changes_are_merged_when_read(spark):
    store = TableStore(spark, _folder("merged"))
    table = lambda *rows: spark.createDataFrame(list(rows), "id int, month int")
    read = lambda: rows(store.read("t").collect())
    assert store.write(table(), "none", partition_by="month").count() == 0 and store.read("none").columns == ["id", "month"]
    store.write(table((1, 1), (2, 2), (4, None)), "t", partition_by="month")
    before = set(store.read("t").inputFiles())
    store.upsert(table((1, 1), (3, 1)), "t", ["id", "month"])
    assert read() == rows([(1, 1), (2, 2), (3, 1), (4, None)])
    assert before <= set(store.read("t").inputFiles())                # the older rows stay where they are
    assert rows(store.upsert(table((2, 1)), "u", ["id"]).collect()) == rows([(2, 1)])
    assert rows(store.upsert(table((2, 5), (3, 5)), "u", ["id"]).collect()) == rows([(2, 5), (3, 5)])
    assert rows(store.upsert(table((2, 4), (3, 6)), "newest", ["id"], newest_by=["month"]).collect()) == rows([(2, 4), (3, 6)])
    assert rows(store.upsert(table((2, 9), (3, 1)), "newest", ["id"], newest_by=["month"]).collect()) == rows([(2, 9), (3, 6)])


def test_replaced_values_without_rows_end_up_empty(spark):
    store = TableStore(spark, _folder("replaced"))
    table = lambda *rows: spark.createDataFrame(list(rows), "id int, month int")
    store.write(table((1, 1), (2, 2), (3, None)), "t", partition_by="month")
    assert rows(store.replace(table((7, 1), (8, 1)), "t", "month", [1, 2]).collect()) == rows([(7, 1), (8, 1), (3, None)])
    assert rows(store.replace(table(), "t", "month", [1]).collect()) == rows([(3, None)])
    assert rows(store.fold("t").collect()) == rows([(3, None)]) and len(store.outdated("t")) == 3


def test_changes_are_folded_in_and_unfinished_ones_ignored(spark):
    store = TableStore(spark, _folder("folded"), fold_after=3)
    for i in range(8):
        store.upsert(spark.createDataFrame([(i % 3, i)], "id int, n int"), "t", ["id"])
        assert len(store._state("t")) <= 3
    # a made-up write that stopped half-way: rows, but no mark of completion
    folder = f"{store.location('t')}/000000099-change--stopped"
    store.read("t").write.parquet(folder)
    os.remove(f"{folder}/_SUCCESS")
    assert rows(TableStore(spark, store.root).read("t").collect()) == rows([(0, 6), (1, 7), (2, 5)])


def test_repeated_batch_changes_nothing(spark):
    store = TableStore(spark, _folder("repeated"))
    one = spark.createDataFrame([(1,)], "id int")
    store.begin("stream/a 1")
    store.append(one, "t")
    store.begin("stream/a 2")
    store.append(one, "t")
    again = TableStore(spark, store.root)
    again.begin("stream/a 2")
    assert again.read("t", before=True).count() == 1 and not again.exists("made", before=True)
    assert again.append(one, "t").count() == 2
    again.begin("stream/b 2")
    assert again.append(one, "t").count() == 3


def test_counts_survive_a_failure_inside_a_batch(spark, monkeypatch):
    # Made-up messages: an event whose time is corrected into another bucket.
    from clicklake.sources.landing import LANDING_SCHEMA
    event = "7c0ffee0-0000-4000-8000-000000000001"

    def message(minute: int, offset: int):
        at = dt.datetime(2026, 3, 2, 10, minute, tzinfo=UTC)
        raw = f'{{"event_id":"{event}","event_timestamp":"2026-03-02 10:{minute:02d}:00"}}'
        return spark.createDataFrame([(at, "browser_events", 0, offset, at, raw)], LANDING_SCHEMA)

    source, ck = _folder("crash-source"), _folder("crash-checkpoint")
    store = TableStore(spark, _folder("crash-store"))
    stream = lambda: S.landing_streams(spark, {"browser": f"{source}/browser"})
    message(1, 1).write.parquet(f"{source}/browser/piece=0")
    S.events_over_time_stream(stream(), store, ck)
    message(31, 2).write.parquet(f"{source}/browser/piece=1")
    upsert = TableStore.upsert

    def broken(self, changed, table, *args, **kwargs):
        if table == S.COUNTS_TABLE:
            raise RuntimeError("stopped between two tables")
        return upsert(self, changed, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "upsert", broken)
    with pytest.raises(Exception, match="stopped between two tables"):
        S.events_over_time_stream(stream(), store, ck)
    monkeypatch.setattr(TableStore, "upsert", upsert)
    S.events_over_time_stream(stream(), store, ck)
    assert [(r["bucket_start"].minute, r["events"]) for r in S.read_bucket_counts(store).collect()] == [(30, 1)]


def test_context_before_events_and_empty_feeds(spark, landing):
    none = landing["browser"].limit(0)
    run = batch.run_batch(spark, dict(landing, location=none), TableStore(spark, _folder("one-empty")))
    assert ("ods", "location_event") in run.written
    source = _folder("context-first")
    landing["device"].limit(20).write.parquet(f"{source}/device")
    store = TableStore(spark, _folder("context-store"))
    S.late_context_repair(S.landing_streams(spark, {"device": f"{source}/device"}), store, _folder("context-checkpoint"))
    assert store.read("event").count() == 0 and store.read("click").count() > 0


def test_rows_that_land_weeks_late_are_read(spark, landing):
    late = landing["browser"].filter(F.col("ingest_ts") < F.lit(SPLIT)).filter("kafka_offset % 2 = 0")
    source, ck, store = _folder("late-source"), _folder("late-ck"), TableStore(spark, _folder("late-rows"))
    _land(dict(landing, browser=landing["browser"].exceptAll(late)), source, "first")
    _refresh(spark, source, store, ck)
    late.write.parquet(f"{source}/browser/weeks-later")
    _refresh(spark, source, store, ck)
    full = Layers(landing)
    assert rows(batch.read_event(store).drop("dds_update_ts").collect()) == rows(full.event.drop("dds_update_ts").collect())
    assert rows(store.read("browser_event_errors").collect()) == rows(full.errors("browser").collect())


def test_published_lines_land_beside_direct_rows(spark):
    folder = _folder("publish")
    spark.createDataFrame([(f"{{\"n\":{i}}}",) for i in range(50)], "value string").repartition(4).write.text(f"{folder}/files")
    lines = L.read_lines(spark, f"{folder}/files")
    L.publish(L.topic_messages(lines, "geo"), {"format": "parquet", "path": f"{folder}/topic"})
    S.land_feeds(spark, {"geo": {"format": "parquet", "path": f"{folder}/topic"}}, f"{folder}/landing", f"{folder}/ck")
    L.append_landing(L.load_raw(lines), f"{folder}/landing", "geo")
    landed = read_landed(spark, f"{folder}/landing", "geo")
    assert landed.count() == 100 and landed.filter("kafka_ts is null or kafka_partition is null").count() == 0
    assert sorted(r["kafka_offset"] for r in landed.filter("kafka_offset >= 0").collect()) == list(range(50))
