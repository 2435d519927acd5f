"""Exact distinct counts from day sets, against reference SQL and plain sets."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clicklake import jobs
from clicklake.operators import distinct_sets
from clicklake.config import fresh_folder
from clicklake.plans.day_sets import refresh_day_sets
from clicklake.sources.tables import TableStore
from support import assert_same

COLUMNS = "event_date date, utm_source string, utm_medium string, utm_campaign string, click_id string, user_domain_id string"
FIRST = dt.date(2024, 2, 27)


@pytest.mark.parametrize("job, sql", [
    (jobs.trailing_uniques, distinct_sets.TRAILING_UNIQUES_SQL), (jobs.campaign_reach_weekly, distinct_sets.CAMPAIGN_REACH_WEEKLY_SQL),
])
def test_reports_equal_sql(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


def _plain(events, span):
    last = max(e[0] for e in events if e[0])
    found = {}
    for day in (FIRST + dt.timedelta(i) for i in range((last - FIRST).days + 1)):
        near = [e for e in events if e[0] and day - dt.timedelta(span) < e[0] <= day]
        if near:
            found[day, span] = tuple(len({e[i] for e in near} - {None}) for i in (4, 5))
    return found


def test_later_days_and_repaired_days_join_the_stored_sets(spark):
    chance = random.Random(3)
    # Made-up events; day 5 has none, and some have no date, visit or user.
    event = lambda day: (FIRST + dt.timedelta(day), chance.choice(["a", "", None]), "m", None, f"v{day * 7 + chance.randrange(20)}", chance.choice(["u1", "u2", f"u{day}", None]))
    early = [event(d) for d in (0, 1, 2, 3, 4) for _ in range(40)] + [(None, "a", "m", None, "v", "u"), (FIRST, None, None, None, None, None)]
    late = [event(d) for d in (4, 6, 7, 8) for _ in range(40)]
    store = TableStore(spark, fresh_folder(spark, "sets-test"))
    refresh_day_sets(store, spark.createDataFrame(early, COLUMNS))
    numbers = set(map(tuple, store.read("visits_numbers").collect()))

    changed = sorted({e[0] for e in late})
    for _ in range(2):  # a batch that is repeated changes nothing
        store.begin("late")
        sets = refresh_day_sets(store, spark.createDataFrame(early + late, COLUMNS), changed)
    after = [tuple(r) for r in store.read("visits_numbers").collect()]
    assert numbers <= set(after) and len({n for _, n in after}) == len({m for m, _ in after}) == len(after)
    got = {(r["day"], r["span_days"]): (r["visits"], r["users"]) for r in distinct_sets.trailing_uniques(sets, (1, 3)).collect()}
    assert got == _plain(early + late, 1) | _plain(early + late, 3)


def test_no_events(spark):
    store = TableStore(spark, fresh_folder(spark, "sets-test"))
    assert distinct_sets.trailing_uniques(refresh_day_sets(store, spark.createDataFrame([], COLUMNS))).count() == 0
