"""Readings as UTF-8 JSON message values, both ways.

Decoding follows one rule per field: an absent field, JSON null, a NaN token
or a value of the wrong JSON type gives NULL for that field alone, and a value
that is not a JSON object gives NULL in all nine. Everything is done by
``from_json`` and ``to_json`` in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.time import parse_timestamp_text
from fleetlens.functions.values import nan_to_null
from fleetlens.schema import DOUBLE_FIELDS, READING_FIELDS, READING_TYPES

# The text fields are parsed as VARIANT so that a number or an object given
# where text is due can be told apart from text and turned into NULL.
_TEXT_FIELDS = ("timestamp", "vehicle_id")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(f, T.VariantType() if f in _TEXT_FIELDS else READING_TYPES[f])
        for f in READING_FIELDS
    ]
)

_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_message(value: Column) -> Column:
    """The value parsed as exactly one JSON object, else NULL; fields of the wrong JSON type come out NULL.

    The parser stops after the first complete value. Read as the elements of
    an array, anything that follows an object is seen as well.
    """
    elements = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(MESSAGE_SCHEMA), _OPTIONS)
    # The condition picks the element instead of guarding the parse: Spark shares a parse between columns only
    # where every row needs it.
    return F.get(elements, F.when((F.size(elements) == 1) & value.rlike(r"(?s)^\s*\{.*\}\s*$"), 0))


def is_json_object(value: Column) -> Column:
    """True when the value is one JSON object (NaN tokens allowed) and nothing else, else false."""
    return parse_message(value).isNotNull()


def _text_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def timestamp_text(parsed: Column) -> Column:
    """The ``timestamp`` field's text when it is a JSON string, else NULL."""
    return _text_field(parsed["timestamp"])


def decoded_fields(parsed: Column) -> list[Column]:
    """The nine typed reading columns from a :func:`parse_message` struct.

    NaN and infinity never appear in the result; timestamps are read as UTC.
    """
    out = []
    for f in READING_FIELDS:
        if f == "timestamp":
            c = parse_timestamp_text(timestamp_text(parsed))
        elif f in _TEXT_FIELDS:
            c = _text_field(parsed[f])
        elif f in DOUBLE_FIELDS:
            c = F.when(F.abs(parsed[f]) < float("inf"), nan_to_null(parsed[f]))
        else:
            c = parsed[f]
        out.append(c.alias(f))
    return out


def encode_reading(*, timestamp: str = "timestamp") -> Column:
    """Render the nine reading columns of a row as one JSON object value.

    The timestamp becomes ISO-8601 text ``YYYY-MM-DDTHH:MM:SS.ffffff`` in
    UTC without a zone; NaN is written as null and NULL fields are left out.
    """
    fields = []
    for f in READING_FIELDS:
        if f == "timestamp":
            fields.append(utc_iso_text(F.col(timestamp)).alias(f))
        elif f in DOUBLE_FIELDS:
            fields.append(nan_to_null(F.col(f)).alias(f))
        else:
            fields.append(F.col(f).alias(f))
    return F.to_json(F.struct(*fields))


def utc_iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` of a timestamp in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    day_micros = F.lit(86_400_000_000)
    in_day = F.pmod(micros, day_micros)
    day = ((micros - in_day) / day_micros).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    seconds = (in_day / 1_000_000).cast("long")
    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.lit("T"),
        two((seconds / 3600).cast("long")),
        F.lit(":"),
        two((F.pmod(seconds, F.lit(3600)) / 60).cast("long")),
        F.lit(":"),
        two(F.pmod(seconds, F.lit(60))),
        F.lit("."),
        F.lpad(F.pmod(in_day, F.lit(1_000_000)).cast("string"), 6, "0"),
    )
