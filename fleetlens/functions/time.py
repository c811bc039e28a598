"""Timestamp parsing and fixed-width time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, a blank or 'T', time, optional fraction of up to six digits.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def bucket_micros(unit: str) -> int:
    """Width of a bucket unit in microseconds."""
    try:
        return _MICROS[unit]
    except KeyError:
        raise ValueError(f"unknown time bucket unit {unit!r}; use one of {sorted(_MICROS)}") from None


def time_bucket(ts: Column, unit: str) -> Column:
    """Floor a timestamp to the start of its UTC ``unit`` (second, minute, hour or day).

    Works on epoch microseconds, so the result does not depend on
    ``spark.sql.session.timeZone`` and stays inside generated code.
    """
    width = bucket_micros(unit)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def is_timestamp_text(text: Column) -> Column:
    """True when the text has the accepted timestamp layout (NULL stays NULL)."""
    return text.rlike(TIMESTAMP_TEXT_PATTERN)


def parse_timestamp_text(text: Column) -> Column:
    """Read timestamp text as UTC wall-clock time; NULL when it is not a valid timestamp.

    Only ``YYYY-MM-DD HH:MM:SS[.ffffff]`` with a blank or ``T`` is accepted;
    nothing is guessed from other layouts. Impossible dates give NULL.
    """
    normalized = F.concat(F.regexp_replace(text, "T", " "), F.lit("Z"))
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))
    return F.when(is_timestamp_text(text), parsed)
