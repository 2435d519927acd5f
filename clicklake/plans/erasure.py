"""Erasure of users on request, from landed text to the event and visit tables.

Every id that a message holds anywhere, also in text that does not parse, is
compared with the ids to erase: those of the users, of their visits and of the
events of these visits. What remains is written as a warehouse of its own, with no
older versions, so nothing in it remembers an erased row. The old
warehouse is the caller's to delete; nothing here removes data.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.functions import json_fields as J
from clicklake.operators import quality, typed
from clicklake.plans import batch
from clicklake.sources.landing import FEEDS, LANDING_COLUMNS, LANDING_TABLES, read_all_landing, table_path
from clicklake.sources.tables import TableStore

# An id at every place of a text where one starts, also where ids overlap. Each is
# found by its first dash, so the other characters of the text are only skipped.
_ID_ANYWHERE = r"-(?<=(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})).{9})"


def _fields(landing: DataFrame, *names: str) -> DataFrame:
    """Id fields of each message, by the rules of the typed tables."""
    message = J.json_object(F.col("raw"), list(names))
    return landing.select(*[J.uuid_value(J.text_value(message.getField(n))).alias(n) for n in names])


def erased_ids(landing: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """Distinct ids (column ``id``) of the users (user_domain_id), their visits and the events of these."""
    users = users.select(J.uuid_value(F.col("user_domain_id")).alias("user_domain_id")).where("user_domain_id is not null").distinct()
    visits = _fields(landing["device"], "click_id", "user_domain_id").join(users, "user_domain_id", "left_semi")
    visits = visits.select("click_id").where("click_id is not null").distinct()
    events = _fields(landing["browser"], "event_id", "click_id").join(visits, "click_id", "left_semi")
    return users.toDF("id").union(visits).union(events.select("event_id").where("event_id is not null")).distinct()


def _ids_in(raw: Column) -> Column:
    return F.sort_array(F.array_distinct(F.regexp_extract_all(F.lower(raw), F.lit(_ID_ANYWHERE), F.lit(1))))


def remaining(landing: DataFrame, ids: DataFrame) -> DataFrame:
    """Landing rows whose text holds none of the ids, in any letter case; all columns unchanged.

    Rows are judged by the set of ids they hold, so the join carries ids, not
    messages, on the erased side. A message without any id gets a key of its own, so
    such messages do not gather in one task.
    """
    found = landing.select(*LANDING_COLUMNS, _ids_in(F.col("raw")).alias("ids"))
    sets = found.select("ids").distinct().select("ids", F.explode_outer("ids").alias("id"))
    erased = sets.join(ids, "id", "left_semi").select("ids").distinct()
    rows = found.select(*LANDING_COLUMNS, F.when(F.size("ids") > 0, F.col("ids")).otherwise(F.array(F.md5("raw"))).alias("ids"))
    return rows.join(erased, "ids", "left_anti").select(*LANDING_COLUMNS)


def _rows_before(landing: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every table that a build from ``landing`` has: layer, table_name, rows_before. Nothing is stored."""
    parts = []
    for feed in FEEDS:
        spec = typed.SPECS[feed]
        month = F.coalesce("part_month", F.lit(0))
        counted = typed.parse_feed(landing[feed], spec).agg(
            F.count("*").alias(LANDING_TABLES[feed]), F.count_distinct(spec.key, month).alias(spec.typed_table),
            F.count_if(F.size("parse_errors") > 0).alias(spec.errors_table),
        )
        parts.append(counted.unpivot([], counted.columns, "table_name", "rows_before"))
    events = _fields(landing["browser"], "event_id").agg(F.count_distinct("event_id"))
    visits = _fields(landing["device"], "click_id").union(_fields(landing["geo"], "click_id")).agg(F.count_distinct("click_id"))
    parts += [events.select(F.lit(batch.EVENT_TABLE), "*"), visits.select(F.lit(batch.CLICK_TABLE), "*")]
    layer = F.when(F.col("table_name").isin(*LANDING_TABLES.values()), quality.STG)
    layer = layer.when(F.col("table_name").isin(batch.EVENT_TABLE, batch.CLICK_TABLE), quality.DDS).otherwise(quality.ODS)
    return reduce(DataFrame.union, parts).select(layer.alias("layer"), "table_name", "rows_before")


def erase_users(spark: SparkSession, landing: Mapping[str, DataFrame], users: DataFrame, target: str, as_of: datetime | None = None) -> DataFrame:
    """Write the warehouse without these users (user_domain_id) under ``target``, a new folder.

    It gets the four landing tables (readable with ``read_all_landing``), and the
    typed, error, event and visit tables built from them (a ``TableStore``).
    Returns one row per table: layer, table_name, rows_before and rows_after.
    Erasing the same users again removes nothing more.
    """
    users = users.distinct().persist()  # neither is written: a stored list would remember the users
    ids = erased_ids(landing, users).persist()
    for feed in FEEDS:
        remaining(landing[feed], ids).write.parquet(table_path(target, LANDING_TABLES[feed]))
    ids.unpersist()
    users.unpersist()
    kept = read_all_landing(spark, target)
    store = TableStore(spark, target)
    written = batch.write_typed_layer(store, kept) + batch.write_entity_layer(store, as_of)
    after = batch.BatchRun("succeeded", None, written, store).rows()
    for feed in FEEDS:
        counted = kept[feed].agg(F.count(F.lit(1)).alias("rows"))
        after = after.union(counted.select(F.lit(quality.STG), F.lit(LANDING_TABLES[feed]), "rows"))
    return _rows_before(landing).join(after.withColumnRenamed("rows", "rows_after"), ["layer", "table_name"])


def users_to_erase(landing: Mapping[str, DataFrame], prefix: str = "0") -> DataFrame:
    """The users whose id begins with ``prefix``, and the one with the smallest id."""
    users = _fields(landing["device"], "user_domain_id").where("user_domain_id is not null")
    least = users.agg(F.min("user_domain_id").alias("user_domain_id"))
    return users.where(F.col("user_domain_id").startswith(prefix)).union(least).distinct()
