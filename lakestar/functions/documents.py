"""Extract typed values from JSON strings without failing the job on malformed input."""

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestar.functions.reuse import built_once

# The column that holds a row's parsed JSON object.
DOCUMENT_COLUMN = "document"
# Schema for objects whose fields are not known in advance.
VARIANT_MAP_SCHEMA = "map<string, variant>"

_SENTINEL_KEY = "_lakestar_end_of_text"
# Generated randomly per process so that input cannot contain it. It never appears in the output.
_SENTINEL_VALUE = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Maps Spark type names to JSON types. Any unlisted type is numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}

# A JSON number, or a JSON string of digits with an optional minus sign.
_JSON_COUNT_PATTERN = r'^(?:-?\d|"-?\d+"\z)'
# ISO-8601 dates and timestamps with optional fractional seconds, in UTC or with a UTC offset.
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_TIMESTAMP_PATTERN = rf"{_DATE}(?:{_CLOCK}Z?)?\z"
_OFFSET_TIMESTAMP_PATTERN = rf"({_DATE}{_CLOCK})([+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


@built_once
def parse_enveloped(text: str, parsed_type: str) -> Column:
    """Parse the column ``text`` as ``parsed_type`` inside an envelope; use ``sole_object`` to unwrap it.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the text is
    wrapped in an array that ends with a sentinel. The sentinel is the second element only if the text is
    exactly one value.
    """
    wrapped_json = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}]}}'),
    )
    return F.from_json(
        wrapped_json,
        f"items array<{parsed_type}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )


@built_once
def sole_object(envelope: str) -> Column:
    """Unwrap the object in the column ``envelope``; null unless the input was exactly one valid JSON object."""
    items = F.col(envelope)["items"]
    corrupt_record = F.col(envelope)["damaged"]
    return F.when(
        corrupt_record.isNull()
        & (F.get(items, 1)[_SENTINEL_KEY].cast("string") == _SENTINEL_VALUE),
        F.get(items, 0),
    )


def to_count(value: Column) -> Column:
    """Cast a JSON number (truncated toward zero) or digit string to bigint; null otherwise or on overflow."""
    json = F.to_json(value)
    # Spark's range check rounds the maximum bigint up to 2**63 as a double, so it would miss this overflow.
    overflows = json.contains("E") & (
        F.try_variant_get(value, "$", "double") >= 2.0**63
    )
    is_valid = (F.schema_of_variant(value) == "BIGINT") | (
        json.rlike(_JSON_COUNT_PATTERN) & ~overflows
    )
    return F.when(is_valid, F.try_variant_get(value, "$", "bigint"))


def to_time(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp string as a UTC timestamp; null if invalid."""
    utc_ts = F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")
    local_time, offset = (
        F.regexp_extract(text, _OFFSET_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    adjusted_ts = local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), utc_ts).when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), adjusted_ts
    )


def to_text_list(value: Column) -> Column:
    """Cast a JSON array to ``array<string>``, preserving order, duplicates and nulls; null for non-arrays."""
    return F.try_variant_get(value, "$", "array<string>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    spark_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(type_map[spark_type], F.lit("number"))


@dataclass(frozen=True)
class FieldType:
    """The intermediate type of a parsed JSON value and its conversion to a typed column.

    Values are parsed as strings or variants, which accept every JSON value. A parse error therefore always means
    malformed JSON, never a type mismatch.
    """

    held_as: str
    convert: Callable[[Column], Column]
    fallback: int | None = None


TEXT = FieldType("string", lambda text: text)
TIME = FieldType("string", to_time)
COUNT = FieldType("variant", to_count, fallback=0)
TEXT_LIST = FieldType("variant", to_text_list)


@dataclass(frozen=True)
class Field:
    """Mapping from a top-level JSON field (``name``, case-sensitive) to an output column."""

    column: str
    name: str
    kind: FieldType

    def is_missing(self) -> Column:
        """Return whether the field is absent from the row's document or is JSON null."""
        return F.col(DOCUMENT_COLUMN)[self.name].cast("string").isNull()

    def converted(self) -> Column:
        """Return the typed value from the row's document; null if it is missing or invalid."""
        return self.kind.convert(F.col(DOCUMENT_COLUMN)[self.name])


@built_once
def output_column(field: Field) -> Column:
    """Return the field's typed value, or its type's fallback if null, aliased to the output column name."""
    value = field.converted()
    if field.kind.fallback is not None:
        value = F.coalesce(value, F.lit(field.kind.fallback))
    return value.alias(field.column)


def build_object_schema(*fields: Field) -> str:
    """Build a struct schema for ``fields`` and the sentinel; the parser skips all other fields."""
    field_ddls = [f"`{field.name}`: {field.kind.held_as}" for field in fields]
    return f"struct<{', '.join([*field_ddls, f'{_SENTINEL_KEY}: string'])}>"
