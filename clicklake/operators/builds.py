"""Comparison of two builds of a table, key by key and column by column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.frames import checkpointed, stacked
from clicklake.sources.tables import TableStore

DIFFERENCES_TABLE = "build_differences"


def compared(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key of either build: whether it is ``in_old`` and ``in_new``, and what changed.

    The key and its ``old`` and ``new`` row are kept only where the two rows differ, NULL
    elsewhere, so what is written grows with the changes. Written once, because
    the summary and the differences both read it. Keys must be unique and not
    null; both builds have the same columns.
    """
    values = [c for c in old.columns if c not in key]
    left, right = (df.select(*key, F.struct(*values).alias(name)) for df, name in ((old, "old"), (new, "new")))
    changed = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    return checkpointed(left.join(right, list(key), "full_outer").select(
        *[F.when(changed, F.col(c)).alias(c) for c in (*key, "old", "new")],
        F.col("old").isNotNull().alias("in_old"), F.col("new").isNotNull().alias("in_new"),
    ))


def summary(pairs: DataFrame, table: str) -> DataFrame:
    """One row per column: keys in one build only or in both, and changed, emptied and filled values.

    NULL equals only NULL, text is compared exactly and arrays element by
    element. ``example`` is the smallest first key column among the changed keys.
    All columns are counted in one pass.
    """
    first = pairs.columns[0]
    counts = [
        F.count_if(~F.col("in_new")).alias("only_old"), F.count_if(~F.col("in_old")).alias("only_new"),
        F.count_if(F.col("in_old") & F.col("in_new")).alias("in_both"),
    ]
    columns = pairs.schema["old"].dataType.names
    for i, name in enumerate(columns):
        was, now = F.col("old")[name], F.col("new")[name]
        changed = ~was.eqNullSafe(now)
        counts.append(F.struct(
            F.lit(name).alias("column_name"), F.count_if(changed).alias("changed"), F.count_if(changed & now.isNull()).alias("emptied"),
            F.count_if(changed & was.isNull()).alias("filled"), F.min(F.when(changed, F.col(first))).alias("example"),
        ).alias(f"_{i}"))
    rows = pairs.agg(*counts).select("only_old", "only_new", "in_both", F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))
    return rows.select(F.lit(table).alias("table_name"), "column_name", "only_old", "only_new", "in_both", "changed", "emptied", "filled", "example")


def differences(pairs: DataFrame, table: str) -> DataFrame:
    """Every changed value: table_name, the key as JSON, column_name, old_value and new_value as text."""
    key = [c for c in pairs.columns if c not in ("old", "new", "in_old", "in_new")]
    shown = lambda side, name: F.to_json(F.struct(F.col(side)[name].alias("value"))).alias(f"{side}_value")
    changed = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), F.struct(F.lit(name).alias("column_name"), shown("old", name), shown("new", name)))
        for name in pairs.schema["old"].dataType.names
    ]
    rows = pairs.where("old is not null")
    return rows.select(F.lit(table).alias("table_name"), F.to_json(F.struct(*key)).alias("key"), F.inline(F.array_compact(F.array(*changed))))


def compare_builds(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], store: TableStore
) -> DataFrame:
    """Summary of all tables of two builds; every changed value goes to the stored table ``build_differences``."""
    pairs = {table: compared(old[table], new[table], key) for table, key in keys.items()}
    store.write(stacked([differences(p, table) for table, p in pairs.items()]), DIFFERENCES_TABLE)
    return stacked([summary(p, table) for table, p in pairs.items()])


def are_equal(report: DataFrame) -> bool:
    """Whether a summary, of one table or of many, shows no difference at all."""
    return report.where("only_old + only_new + changed > 0").isEmpty()
