"""Stored day sets of visits and users, kept current as events land."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.distinct_sets import MEMBERS, day_sets, new_numbers
from clicklake.operators.frames import checkpointed, stacked
from clicklake.operators.marts import CAMPAIGN_DIMENSIONS
from clicklake.sources.tables import TableStore

DAY_SETS_TABLE = "day_sets"


def refresh_day_sets(store: TableStore, enriched: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
    """Build the sets of ``days`` (all days where None) anew and return the stored table.

    Members keep the number they once got, so sets of other days stay valid and
    only new members are added to the number tables. Events without a date do not count.
    """
    events = enriched.where(F.col("event_date").isNotNull())
    if days is not None:
        events = events.where(F.col("event_date").isin(list(days)))
    events = checkpointed(events.select(*CAMPAIGN_DIMENSIONS, *MEMBERS.values()).distinct())
    sets = []
    for measure, key in MEMBERS.items():
        table = f"{measure}_numbers"
        known = store.read(table, before=True) if store.exists(table, before=True) else None
        sets.append(day_sets(events, measure, store.append(new_numbers(events, key, known), table)))
    if days is None:
        return store.write(stacked(sets), DAY_SETS_TABLE, ["event_date"])
    return store.replace(stacked(sets), DAY_SETS_TABLE, "event_date", days)
