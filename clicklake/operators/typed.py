"""The typed layer: parse, tag, deduplicate and quarantine each feed.

A declarative :class:`FeedSpec` lists a feed's JSON fields, how each is typed
and which error tag a failed field gives. One parser serves all four feeds,
in batch and in streaming alike.

Rules shared by every feed:

* a message that is not exactly one JSON object (apart from surrounding
  white space) gives ``''`` for every field;
* a text field is the JSON string unchanged; missing, null or non-string
  values give ``''`` (or NULL with ``blank_as_null``);
* an id is 8-4-4-4-12 hex text, lower-cased, else NULL;
* a row is typed when its key parsed, and quarantined when any check failed;
  a row with a good key and a bad other field is in both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions import json_fields as J
from clicklake.functions.scalars import month_key, utc_date
from clicklake.operators.versions import latest_version
from clicklake.sources.landing import LANDING_COLUMNS

TEXT, ID, TIME, FLAG, DECIMAL_TEXT = "text", "id", "time", "flag", "decimal_text"


@dataclass(frozen=True)
class Field:
    """One JSON field: its key, how it is typed, its output name and error tag."""

    key: str
    kind: str = TEXT
    column: str | None = None
    tag: str | None = None

    @property
    def name(self) -> str:
        return self.column or self.key


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's messages become typed rows."""

    feed: str
    typed_table: str
    errors_table: str
    key: str
    fields: tuple[Field, ...]
    # True: the partition month comes from the event date (browser);
    # False: from the load time.
    month_from_event: bool = False

    @property
    def data_columns(self) -> list[str]:
        names = [f.name for f in self.fields]
        if self.month_from_event:
            names.insert(names.index("event_ts") + 1, "event_date")
        return names

    @property
    def typed_columns(self) -> list[str]:
        return self.data_columns + [
            "src_ingest_ts", "src_partition", "src_offset", "src_raw", "parse_errors", "part_month",
        ]

    @property
    def tags(self) -> list[str]:
        return [f.tag for f in self.fields if f.tag]


BROWSER = FeedSpec(
    feed="browser",
    typed_table="browser_event",
    errors_table="browser_event_errors",
    key="event_id",
    fields=(
        Field("event_id", ID, tag="bad_event_id"),
        Field("event_timestamp", TIME, column="event_ts", tag="bad_event_timestamp"),
        Field("event_type"),
        Field("click_id", ID, tag="bad_click_id"),
        Field("browser_name"),
        Field("browser_user_agent"),
        Field("browser_language"),
    ),
    month_from_event=True,
)

LOCATION = FeedSpec(
    feed="location",
    typed_table="location_event",
    errors_table="location_event_errors",
    key="event_id",
    fields=(
        Field("event_id", ID, tag="bad_event_id"),
        Field("page_url"),
        Field("page_url_path"),
        Field("referer_url"),
        Field("referer_medium"),
        Field("utm_medium"),
        Field("utm_source"),
        Field("utm_content"),
        Field("utm_campaign"),
    ),
)

DEVICE = FeedSpec(
    feed="device",
    typed_table="device_by_click",
    errors_table="device_by_click_errors",
    key="click_id",
    fields=(
        Field("click_id", ID, tag="bad_click_id"),
        Field("user_domain_id", ID, tag="bad_user_domain_id"),
        Field("device_is_mobile", FLAG),
        Field("os"),
        Field("os_name"),
        Field("os_timezone"),
        Field("device_type"),
        Field("user_custom_id"),
    ),
)

GEO = FeedSpec(
    feed="geo",
    typed_table="geo_by_click",
    errors_table="geo_by_click_errors",
    key="click_id",
    fields=(
        Field("click_id", ID, tag="bad_click_id"),
        Field("geo_latitude", DECIMAL_TEXT, tag="bad_geo_latitude"),
        Field("geo_longitude", DECIMAL_TEXT, tag="bad_geo_longitude"),
        Field("geo_country"),
        Field("geo_timezone"),
        Field("geo_region_name"),
        Field("ip_address"),
    ),
)

SPECS = {spec.feed: spec for spec in (BROWSER, LOCATION, DEVICE, GEO)}

# Version order of landed rows within one key: newest load, then partition,
# offset and raw text, so that ties are broken the same way every run.
LANDING_VERSION = ("src_ingest_ts", "src_partition", "src_offset", "src_raw")


def _text_of(field: Field, value: Column, blank_as_null: bool) -> Column:
    """First stage: the field's text (flags keep their JSON value)."""
    if field.kind == FLAG:
        return value
    return J.text_value(value, blank_as_null and field.kind == TEXT)


def _typed_of(field: Field, text: Column) -> Column:
    """Second stage: the typed value from the field's text."""
    if field.kind == FLAG:
        return J.flag_value(text)
    if field.kind == TEXT:
        return text
    if field.kind == ID:
        return J.uuid_value(text)
    if field.kind == TIME:
        return J.timestamp_value(text)
    if field.kind == DECIMAL_TEXT:
        return J.decimal_text_value(text)
    raise ValueError(f"unknown field kind {field.kind!r}")


_STAGE_CACHE: dict[tuple, tuple[list[Column], ...]] = {}


def _stages(spec: FeedSpec, blank_as_null: bool) -> tuple[list[Column], ...]:
    """The three projections of :func:`parse_feed` for one feed.

    The expressions only name columns, so they are built once per Spark
    context and reused by every parse of the feed instead of being rebuilt
    through the JVM gateway for each query.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), spec.feed, blank_as_null)
    if key not in _STAGE_CACHE:
        keys = [f.key for f in spec.fields]
        wrapped = [*LANDING_COLUMNS, J.wrapped_object(F.col("raw"), keys).alias("_wrapped")]
        parsed = [*LANDING_COLUMNS, J.object_fields(F.col("_wrapped")).alias(*[f"_json_{i}" for i in range(len(keys))], "_json_end")]
        texts = [*LANDING_COLUMNS, *[
            _text_of(f, F.col(f"_json_{i}"), blank_as_null).alias(f"_text_{i}") for i, f in enumerate(spec.fields)
        ]]
        typed_values = [*LANDING_COLUMNS, *[_typed_of(f, F.col(f"_text_{i}")).alias(f.name) for i, f in enumerate(spec.fields)]]
        if spec.month_from_event:
            event_date = F.coalesce(utc_date(F.col("event_ts")), utc_date(F.col("ingest_ts")))
            outputs = {name: F.col(name) for name in spec.data_columns}
            outputs["event_date"] = event_date
            month = month_key(event_date)
        else:
            outputs = {name: F.col(name) for name in spec.data_columns}
            month = month_key(utc_date(F.col("ingest_ts")))
        tags = J.error_tags([(f.tag, F.col(f.name).isNull()) for f in spec.fields if f.tag])
        final = [*LANDING_COLUMNS, *[c.alias(n) for n, c in outputs.items()], tags.alias("parse_errors"),
                 month.alias("part_month")]
        _STAGE_CACHE[key] = (wrapped, parsed, texts, typed_values, final)
    return _STAGE_CACHE[key]


def parse_feed(landing: DataFrame, spec: FeedSpec, blank_as_null: bool = False) -> DataFrame:
    """Type and tag every landed row of one feed, before any deduplication.

    Output: the six landing columns, the typed data columns,
    ``parse_errors`` (tags in field order) and ``part_month``.

    The work is staged: the JSON parse, then a generator over its fields (a
    plan boundary that filters on typed fields are not pushed below, so each
    message is parsed once), then each field's text, then typed values, then
    tags and the partition month. A typed value tests its text in several ``CASE``
    branches; as a column of the previous projection the text is computed
    once per row, not once per branch.
    """
    out = landing
    for stage in _stages(spec, blank_as_null):
        out = out.select(*stage)
    return out


def typed_rows(parsed: DataFrame, spec: FeedSpec, deduplicate: bool = True) -> DataFrame:
    """Rows whose key parsed, as typed-table rows; newest per (key, month) when deduplicating."""
    rows = parsed.filter(F.col(spec.key).isNotNull()).select(
        *spec.data_columns,
        F.col("ingest_ts").alias("src_ingest_ts"),
        F.col("kafka_partition").alias("src_partition"),
        F.col("kafka_offset").alias("src_offset"),
        F.col("raw").alias("src_raw"),
        "parse_errors",
        "part_month",
    )
    if not deduplicate:
        return rows
    return compact(rows, spec)


def compact(typed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keep the newest typed row per (key, month); exact repeats collapse."""
    return latest_version(typed, [spec.key, "part_month"], LANDING_VERSION).select(*spec.typed_columns)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every parsed row with at least one tag, with its landing columns and the joined reasons.

    Repeats stay repeated: the error table is not deduplicated.
    """
    return parsed.filter(F.size("parse_errors") > 0).select(
        *LANDING_COLUMNS, F.array_join("parse_errors", ",").alias("error_reason")
    )


def typed_load(landing: DataFrame, spec: FeedSpec, blank_as_null: bool = False) -> DataFrame:
    """Landing rows of one feed to its deduplicated typed table."""
    return typed_rows(parse_feed(landing, spec, blank_as_null), spec)


def quarantine_load(landing: DataFrame, spec: FeedSpec) -> DataFrame:
    """Landing rows of one feed to its error table."""
    return quarantine(parse_feed(landing, spec))


# --- Reference SQL (DuckDB) -------------------------------------------------
# The same typing rules written as plain SQL over the landing tables, used by
# the tests to check the DataFrame code on real data.

_SQL_UUID = r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
_SQL_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _sql_text(key: str, blank_as_null: bool = False) -> str:
    text = f"CASE WHEN json_type(j, '$.\"{key}\"') = 'VARCHAR' THEN json_extract_string(j, '$.\"{key}\"') END"
    return f"NULLIF({text}, '')" if blank_as_null else f"COALESCE({text}, '')"


def _sql_field(field: Field, blank_as_null: bool) -> str:
    t = _sql_text(field.key, blank_as_null and field.kind == TEXT)
    if field.kind == TEXT:
        return t
    if field.kind == ID:
        return f"CASE WHEN regexp_full_match({t}, '{_SQL_UUID}') THEN lower({t}) END"
    if field.kind == DECIMAL_TEXT:
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({t} AS DOUBLE) END")
    if field.kind == FLAG:
        jt = f"json_type(j, '$.\"{field.key}\"')"
        v = f"json_extract_string(j, '$.\"{field.key}\"')"
        return (f"CASE WHEN {jt} = 'BOOLEAN' THEN CAST(CASE WHEN {v} = 'true' THEN 1 ELSE 0 END AS SMALLINT) "
                f"WHEN {jt} IN ('UBIGINT', 'BIGINT') AND TRY_CAST({v} AS BIGINT) BETWEEN 0 AND 255 "
                f"THEN CAST({v} AS SMALLINT) END")
    if field.kind == TIME:
        return (
            f"CASE WHEN regexp_full_match({t}, '{_SQL_DATETIME}') THEN TRY_CAST(CASE WHEN "
            f"regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} || ' 00:00:00Z' AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST(substr({t}, 7, 4) || '-' || "
            f"substr({t}, 4, 2) || '-' || substr({t}, 1, 2) || ' 00:00:00Z' AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({t}, '[0-9]{{10}}') THEN to_timestamp(CAST({t} AS BIGINT)) END"
        )
    raise ValueError(field.kind)


def parsed_feed_sql(spec: FeedSpec, blank_as_null: bool = False) -> str:
    """Reference SQL: every landed row of a feed, typed and tagged (before dedup)."""
    landing = f"{spec.feed}_raw"
    fields = ",\n    ".join(f"{_sql_field(f, blank_as_null)} AS {f.name}" for f in spec.fields)
    tags = ", ".join(f"CASE WHEN {f.name} IS NULL THEN '{f.tag}' END" for f in spec.fields if f.tag)
    if spec.month_from_event:
        date_col = ("COALESCE(CAST(event_ts AT TIME ZONE 'UTC' AS DATE), "
                    "CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE))")
        extra = f", {date_col} AS event_date"
        month = "CAST(strftime(event_date, '%Y%m') AS INTEGER)"
    else:
        extra = ""
        month = "CAST(strftime(ingest_ts AT TIME ZONE 'UTC', '%Y%m') AS INTEGER)"
    data = ", ".join(spec.data_columns)
    return f"""
SELECT ingest_ts, kafka_topic, kafka_partition, kafka_offset, kafka_ts, raw, {data},
       list_filter([{tags}], lambda x: x IS NOT NULL) AS parse_errors, {month} AS part_month
FROM (
  SELECT *{extra} FROM (
    SELECT l.*,
    {fields}
    FROM (
      SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN CAST(s AS JSON) END AS j
      FROM (SELECT *, trim(raw, ' ' || chr(9) || chr(10) || chr(13)) AS s FROM {landing})
    ) l
  )
)
"""


def typed_table_sql(spec: FeedSpec, blank_as_null: bool = False) -> str:
    """Reference SQL: the deduplicated typed table of a feed."""
    cols = ", ".join(spec.typed_columns)
    return f"""
SELECT {cols} FROM (
  SELECT {", ".join(spec.data_columns)}, ingest_ts AS src_ingest_ts, kafka_partition AS src_partition,
         kafka_offset AS src_offset, raw AS src_raw, parse_errors, part_month,
         row_number() OVER (PARTITION BY {spec.key}, part_month
                            ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC, raw DESC) AS rn
  FROM ({parsed_feed_sql(spec, blank_as_null)}) WHERE {spec.key} IS NOT NULL
) WHERE rn = 1
"""


def quarantine_sql(spec: FeedSpec) -> str:
    """Reference SQL: the error table of a feed."""
    return f"""
SELECT ingest_ts, kafka_topic, kafka_partition, kafka_offset, kafka_ts, raw,
       array_to_string(parse_errors, ',') AS error_reason
FROM ({parsed_feed_sql(spec)}) WHERE len(parse_errors) > 0
"""


BROWSER_EVENT_SQL = typed_table_sql(BROWSER)
LOCATION_EVENT_SQL = typed_table_sql(LOCATION)
DEVICE_BY_CLICK_SQL = typed_table_sql(DEVICE)
GEO_BY_CLICK_SQL = typed_table_sql(GEO)
BROWSER_EVENT_ERRORS_SQL = quarantine_sql(BROWSER)
LOCATION_EVENT_ERRORS_SQL = quarantine_sql(LOCATION)
DEVICE_BY_CLICK_ERRORS_SQL = quarantine_sql(DEVICE)
GEO_BY_CLICK_ERRORS_SQL = quarantine_sql(GEO)
