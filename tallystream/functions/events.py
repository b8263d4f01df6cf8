"""Column expressions for topic payloads and edit events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def decode_utf8(value: Column) -> Column:
    """Payload bytes as UTF-8 text; null stays null."""
    return value.cast("string")


# Strict JSON, and a value that does not fit its field is null without spoiling the others.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A string field would take any JSON value as its text, so fields that hold strings are read as variants first.
_VARIANT_TYPES = {"string": ["STRING"], "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"]}


def json_object(text: Column, schema: StructType) -> Column:
    """The fields of a text that is exactly one JSON object; null for anything else.

    A parser stops after the first value of a text and would not see what follows it.  The text
    is therefore read as the first of two values in brackets, the second of which holds the
    text's own hash; only then was all of it one value.  Fields need ``typed_field``.
    """
    mark = F.xxhash64(text)
    fields = ", ".join(f"`{f.name}` {_read_as(f)}" for f in schema.fields)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")),
                         f"array<struct<{fields}, _mark long>>", _JSON_OPTIONS)
    return F.when((F.size(values) == 2) & (values[1]["_mark"] == mark), values[0])


def _read_as(field: StructField) -> str:
    kind = field.dataType.simpleString()
    return "variant" if kind in _VARIANT_TYPES else kind


def typed_field(parsed: Column, field: StructField) -> Column:
    """A field of ``json_object``; null if it is missing or has another JSON type."""
    kind, value = field.dataType.simpleString(), parsed[field.name]
    if kind in _VARIANT_TYPES:
        value = F.when(F.schema_of_variant(value).isin(_VARIANT_TYPES[kind]), F.try_variant_get(value, "$", kind))
    return value.alias(field.name)


# The years 1 to 9999, which a timestamp can hold.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def event_time(epoch_millis: Column) -> Column:
    """Instant that lies the given milliseconds after 1970-01-01 00:00:00 UTC; null outside the years 1 to 9999."""
    return F.when(epoch_millis.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(epoch_millis))


def to_json_object(*cols: Column | str) -> Column:
    """One JSON object per row, keyed by the column names."""
    return F.to_json(F.struct(*cols))
