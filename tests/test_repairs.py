"""Erasing users, repairing landing gaps, comparing builds and the user dimension."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clicklake.operators import builds, entities, landing_gaps, quality, typed, users
from clicklake.plans import batch, erasure, feed_load
from clicklake.plans.layers import Layers
from clicklake.sources import lines as L
from clicklake.sources.landing import FEEDS, LANDING_SCHEMA, read_all_landing, read_landed, with_feed_name
from clicklake.sources.tables import TableStore
from support import assert_same, duck_views, rows

UTC = dt.timezone.utc


def _folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def _without_users(source: str, target: str, prefix: str) -> None:
    """Landing tables without the users' rows, row by row in plain Python."""
    con = duck_views(source)
    ids = lambda feed, columns: con.execute(f"SELECT {columns} FROM ({typed.parsed_feed_sql(typed.SPECS[feed])})").fetchall()
    owners, visited = ids("device", "user_domain_id, click_id"), ids("browser", "click_id, event_id")
    known = {user for user, _ in owners} - {None}
    gone = {u for u in known if u.startswith(prefix)} | {min(known)}
    visits = {visit for user, visit in owners if user in gone} - {None}
    events = {event for visit, event in visited if visit in visits} - {None}
    pattern = re.compile("|".join(gone | visits | events))
    for feed in FEEDS:
        table = pq.read_table(os.path.join(source, f"{feed}_raw.parquet"))
        pq.write_table(table.filter(pa.array([not pattern.search(raw.lower()) for raw in table["raw"].to_pylist()])), os.path.join(target, f"{feed}_raw.parquet"))


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_erased_warehouse_equals_a_build_without_the_users(spark, request, which):
    source, want, target = request.getfixturevalue(which), _folder("wanted"), _folder("erased") + "/new"
    _without_users(source, want, "0")
    landing = read_all_landing(spark, source)
    gone = erasure.users_to_erase(landing)
    counts = {(r["layer"], r["table_name"]): (r["rows_before"], r["rows_after"]) for r in erasure.erase_users(spark, landing, gone, target).collect()}
    before = duck_views(source)
    after = duckdb.connect()
    after.execute("SET TimeZone='UTC'")
    for feed in FEEDS:
        after.execute(f"CREATE VIEW {feed}_raw AS SELECT * FROM read_parquet('{want}/{feed}_raw.parquet')")
    expected = [{(layer, name): n for layer, name, n, _ in con.execute(quality.LAYER_COUNTS_SQL).fetchall() if name != "all" and layer != "dm"}
                for con in (before, after)]
    assert counts == {key: (n, expected[1][key]) for key, n in expected[0].items()} and len(counts) == 14
    store, kept = TableStore(spark, target), read_all_landing(spark, target)
    assert_same(batch.read_event(store), after, entities.EVENT_SQL)
    assert_same(batch.read_click(store), after, entities.CLICK_SQL)
    for feed in FEEDS:                                                # a second run removes nothing more
        assert erasure.remaining(kept[feed], erasure.erased_ids(kept, gone)).count() == kept[feed].count()


def test_ids_are_found_anywhere_in_a_message(spark):
    user, other = "0a0a0a0a-1111-4111-8111-aaaaaaaaaaaa", "ffffffff-1111-4111-8111-aaaaaaaaaaaa"
    # Made-up messages: cut off, in capitals, inside other text, and overlapping another id.
    texts = [f'{{"x":"{user}', user.upper(), f"ab{user}cd", f"{other[:28]}{user}", f"{user} {other}", other, "", "no id"]
    landing = spark.createDataFrame([(None, "", -1, -1, None, t) for t in texts], LANDING_SCHEMA)
    left = erasure.remaining(landing, spark.createDataFrame([(user,)], "id string"))
    assert sorted(r["raw"] for r in left.collect()) == ["", other, "no id"]


def test_messages_without_text_remain(spark):
    landing = spark.createDataFrame([(None, "", -1, n, None, None) for n in range(2)], LANDING_SCHEMA)
    left = erasure.remaining(landing, spark.createDataFrame([("0a0a0a0a-1111-4111-8111-aaaaaaaaaaaa",)], "id string"))
    assert left.count() == 2


def test_remaining_messages_are_read_once(spark, small_dir):
    browser = read_all_landing(spark, small_dir)["browser"]
    left = erasure.remaining(browser, spark.createDataFrame([("",)], "id string"))
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("kafka_topic") and plan.count("Relation [") == 2     # the messages, and the ids they hold


def test_users(spark, odd_dir, odd_duck, small_dir, small_duck):
    for folder, duck in ((odd_dir, odd_duck), (small_dir, small_duck)):
        layers = Layers.from_folder(spark, folder)
        assert_same(users.build_users(layers.parsed("device"), layers.enriched), duck, users.USERS_SQL)


def test_landing_gaps_are_found_and_closed(spark):
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    # Made-up messages 0 to 29 of one topic partition, one offset twice; some never landed.
    offsets = [*range(30), 12]
    sent = [(at, "geo_events", 0, n, at + dt.timedelta(seconds=i), f"m{i}") for i, n in enumerate(offsets)]
    lost = {0, 1, 7, 12, 13, 14, 15, 16, 29}
    root = _folder("gaps")
    L.append_landing(spark.createDataFrame([r for r in sent if r[3] not in lost] * 2, LANDING_SCHEMA), root, "geo")
    L.append_landing(spark.createDataFrame([(at, "", -1, -1, at, "direct")], LANDING_SCHEMA), root, "geo")
    topics = with_feed_name({"geo": spark.createDataFrame(sent, LANDING_SCHEMA)})
    landed = with_feed_name({"geo": read_landed(spark, root, "geo")})
    want = [(0, 1, 2), (7, 7, 1), (12, 16, 6), (29, 29, 1)]
    for stretch in (1, 4, 100_000):
        found = landing_gaps.gaps(landing_gaps.marked_messages(topics, landed), stretch).orderBy("first_offset").collect()
        assert [(r["first_offset"], r["last_offset"], r["messages"]) for r in found] == want
    before = read_landed(spark, root, "geo").count()
    assert feed_load.repair_landing(spark, topics, root).count() == 4
    assert read_landed(spark, root, "geo").count() == before + 10
    assert feed_load.repair_landing(spark, topics, root).count() == 0
    assert read_landed(spark, root, "geo").count() == before + 10


def test_builds_are_compared_by_key_and_column(spark):
    kind = "id string, month int, a string, tags array<string>"
    old = spark.createDataFrame([("1", 1, "x", []), ("2", 1, "x", ["t"]), ("3", 1, None, None), ("4", 1, "gone", [])], kind)
    new = spark.createDataFrame([("1", 1, "x", []), ("2", 1, None, ["t", "u"]), ("3", 1, "", None), ("5", 1, "new", []), ("6", 2, "new", [])], kind)
    store = TableStore(spark, _folder("differences"))
    compare = lambda a, b: builds.compare_builds({"t": a}, {"t": b}, {"t": ["id", "month"]}, store)
    assert rows(compare(old, new).collect()) == rows([("t", "a", 1, 2, 3, 2, 1, 1, "2"), ("t", "tags", 1, 2, 3, 1, 0, 0, "2")])
    assert store.read(builds.DIFFERENCES_TABLE).count() == 3
    assert rows(compare(new, old).collect()) == rows([("t", "a", 2, 1, 3, 2, 1, 1, "2"), ("t", "tags", 2, 1, 3, 1, 0, 0, "2")])
    stored = builds.compared(old, new, ["id", "month"])
    assert stored.count() == 6 and [r["id"] for r in stored.where("id is not null or old is not null or new is not null").orderBy("id").collect()] == ["2", "3"]
    same = compare(old, old)
    assert builds.are_equal(same) and not builds.are_equal(compare(old, new))
    assert store.read(builds.DIFFERENCES_TABLE).count() == 3
