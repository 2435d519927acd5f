"""Typing of JSON feed messages with native column expressions.

A message is accepted only when it is exactly one JSON object, apart from
surrounding white space. The raw text is put into an array before a known last
element and parsed once by ``from_json`` as structs whose fields are VARIANT. An
object followed by anything else, an array, a scalar or broken text then fails
to parse, or the array does not consist of one element and the known last one. Variant fields keep the JSON
type of each value, so a string can be told from a number without a second
parse.

Every function here returns a ``Column``; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no bare NaN or Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

# 8-4-4-4-12 hexadecimal digits, nothing around them.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Date and time with a space or T, up to six fraction digits, optional Z or +-HH:MM.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"

_INTEGER_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# Name of the field that only the added last element has.
_END = "\u0001end"


def wrapped_object(raw: Column, fields: Sequence[str]) -> Column:
    """``raw`` parsed in front of a known last element, as an array of structs of VARIANT fields.

    :func:`is_one_object` tells whether ``raw`` is one JSON object.
    """
    schema = "array<struct<" + ", ".join(f"`{name}`: variant" for name in (*fields, _END)) + ">>"
    return F.from_json(F.concat(F.lit("["), raw, F.lit(',{"\\u0001end":1}]')), schema, JSON_OPTIONS)


def is_one_object(wrapped: Column) -> Column:
    """Whether a :func:`wrapped_object` column holds one object and the added last element.

    A bracket inside the message that closes the array early leaves the last
    element out, as the parser ignores what follows the array.
    """
    first, last = F.get(wrapped, 0), F.get(wrapped, 1)
    return (F.size(wrapped) == 2) & first.isNotNull() & first[_END].isNull() & last[_END].isNotNull()


def json_object(raw: Column, fields: Sequence[str]) -> Column:
    """Parse ``raw`` as one JSON object; a struct of VARIANT fields, or NULL.

    Fields missing from the object are NULL; unknown fields are ignored.
    """
    wrapped = wrapped_object(raw, fields)
    return F.when(is_one_object(wrapped), F.get(wrapped, 0))


def object_fields(wrapped: Column) -> Column:
    """Generator over a :func:`wrapped_object` column: one output row per input
    row whose columns are the VARIANT fields (all NULL when the message is not
    one object) and, last, the field of the added element, which is always NULL.

    As a generator it is a plan boundary, so a later filter on a typed field
    is not pushed below it into the parse.
    """
    return F.inline_outer(F.when(is_one_object(wrapped), F.slice(wrapped, 1, 1)))


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, BOOLEAN, VOID (null), ..."""
    return F.schema_of_variant(value)


def text_value(value: Column, blank_as_null: bool = False) -> Column:
    """The JSON string value unchanged; missing, null or non-string values give ''.

    With ``blank_as_null`` those cases, and the empty string, give NULL.
    """
    text = F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))
    if blank_as_null:
        return F.when(text != "", text)
    return F.coalesce(text, F.lit(""))


def uuid_value(text: Column) -> Column:
    """Lower-cased UUID when ``text`` is exactly 8-4-4-4-12 hex digits, else NULL."""
    return F.when(text.rlike(UUID_PATTERN), F.lower(text))


def timestamp_value(text: Column) -> Column:
    """Lenient event time parse; NULL for anything outside the accepted shapes.

    Accepted: ``yyyy-MM-dd HH:mm:ss`` or with ``T``, up to six fraction digits,
    optional ``Z`` or ``+-HH:MM`` (no zone means UTC); ``yyyy-MM-dd`` and
    ``dd/MM/yyyy`` at midnight UTC; exactly ten digits of epoch seconds.
    Impossible dates and times give NULL. Every shape is checked by a pattern
    first, because a bare cast also accepts a time of day or a year alone.
    """
    with_zone = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    day_month_year = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
        F.substring(text, 1, 2), F.lit("T00:00:00Z"),
    )
    return (
        F.when(text.rlike(DATETIME_PATTERN), with_zone.try_cast("timestamp"))
        .when(text.rlike(ISO_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(text.rlike(DAY_MONTH_YEAR_PATTERN), day_month_year.try_cast("timestamp"))
        .when(text.rlike(EPOCH_SECONDS_PATTERN), F.timestamp_seconds(text.cast("bigint")))
    )


def decimal_text_value(text: Column) -> Column:
    """A double from plain or exponent decimal text; NULL for anything else."""
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def flag_value(value: Column) -> Column:
    """A 0-255 flag: JSON integers in range give themselves, true 1, false 0, else NULL."""
    kind = json_type(value)
    number = F.try_variant_get(value, "$", "bigint")
    return (
        F.when(kind == "BOOLEAN", F.variant_get(value, "$", "boolean").cast("smallint"))
        .when(kind.isin(*_INTEGER_VARIANTS) & number.between(0, 255), number.cast("smallint"))
    )


def error_tags(checks: Sequence[tuple[str, Column]]) -> Column:
    """Ordered array of the tags whose condition holds; empty for a clean row."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(tag)) for tag, cond in checks]))


def strip_json_space(raw: Column) -> Column:
    """Remove JSON white space (space, tab, CR, LF) around a message."""
    return F.regexp_replace(raw, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
