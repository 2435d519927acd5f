"""Row numbers over a whole table, in a given order."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.stored import stored

_PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def numbered(table: DataFrame, *order: str | Column) -> DataFrame:
    """The rows with a column ``row``: their place in this order, from 0.

    A range sort spreads the rows over all tasks, and only the row count of each
    partition comes to the Spark driver, so no task holds the whole table. Rows
    that tie in every ordering column are numbered in any order. The table must
    not have a column ``row`` of its own.
    """
    placed = stored(table.orderBy(*order).withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", _PART_BITS)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = accumulate((count for _, count in counts), initial=0)
    shifts = json.dumps([{"_part": p, "_shift": start - (p << _PART_BITS)} for (p, _), start in zip(counts, before)])
    starts = table.sparkSession.range(1).select(F.inline(F.from_json(F.lit(shifts), "array<struct<_part: long, _shift: long>>")))
    shifted = placed.join(F.broadcast(starts), part == F.col("_part"))
    return shifted.withColumn("row", F.col("row") + F.col("_shift")).drop("_part", "_shift")
