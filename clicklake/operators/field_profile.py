"""What fields the feeds really deliver, and how well they are filled.

Each message is parsed once into a map of its fields. Equal (field, type, text)
are counted before the report is made, so distinct values cost no second pass
and a field that every message repeats never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.json_fields import JSON_OPTIONS
from clicklake.operators.frames import stacked

_END = "\u0001end"


def message_fields(raw: Column) -> Column:
    """All top-level fields of one JSON object as an array of (key, value), each key once; NULL for any other text.

    As in :mod:`clicklake.functions.json_fields`, the text is parsed in front of a
    known last element, which tells a lone object from one with text behind it.
    """
    parsed = F.from_json(F.concat(F.lit("["), raw, F.lit(',{"\\u0001end":1}]')), "array<map<string, variant>>", JSON_OPTIONS)

    def fields_of(both: Column) -> Column:
        first, last = F.map_keys(F.get(both, 0)), F.map_keys(F.get(both, 1))
        whole = (F.size(both) == 2) & ~F.array_contains(first, _END) & F.array_contains(last, _END)
        fields = F.map_entries(F.get(both, 0))
        return F.when(whole, F.filter(fields, lambda field, i: F.array_position(first, field["key"]) == i + 1))

    # as the argument of a function the parsed text is computed once, not at every use
    return F.get(F.transform(F.array(parsed), fields_of), 0)


def _json_type(name: Column) -> Column:
    """The kind of a value from its type name, which is NULL for a missing value."""
    return (
        F.when(name.isNull() | (name == "VOID"), "null")
        .when(name == "STRING", "text")
        .when(name == "BOOLEAN", "boolean")
        .when(name.startswith("OBJECT") | name.startswith("ARRAY"), "nested")
        .otherwise("number")
    )


def field_profile(landing: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed and field found in its readable messages, repeats included.

    ``landing`` holds the landing tables by feed name. ``present`` counts the
    messages with the field and is the sum of the five counts by JSON type.
    """
    rows = stacked([table.select(F.lit(feed).alias("feed"), message_fields(F.col("raw")).alias("fields")) for feed, table in landing.items()])
    # One more entry without a key stands for the message itself.
    message = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    # The outer form keeps filters behind it, so no message is parsed a second time for them.
    entries = rows.select("feed", F.explode_outer(F.concat(message, "fields")).alias("entry")).where("entry is not null")
    values = entries.select("feed", F.col("entry.key").alias("field"), F.col("entry.value").alias("value"), F.schema_of_variant("entry.value").alias("type"))
    kinds = values.select("feed", "field", "value", _json_type(F.col("type")).alias("kind"))
    text = F.when(F.col("kind") == "text", F.try_variant_get("value", "$", "string"))
    counted = kinds.select("feed", "field", "kind", text.alias("text")).groupBy("feed", "field", "kind", "text").count()

    def number(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    kinds = {"nulls": "null", "texts": "text", "numbers": "number", "booleans": "boolean", "nested": "nested"}
    fields = counted.groupBy("feed", "field").agg(
        F.sum("count").alias("present"),
        *(number(F.col("kind") == k).alias(name) for name, k in kinds.items()),
        number(F.trim("text") == "").alias("blanks"),
        F.count("text").alias("distinct_texts"),
    )
    messages = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("feed"))
    filled = 100.0 * (F.col("present") - F.col("nulls") - F.col("blanks")) / F.col("messages")
    return fields.withColumn("messages", messages).where("field is not null").select(
        "feed", "field", "messages", "present", *kinds, "blanks", "distinct_texts", filled.alias("filled_pct")
    )
