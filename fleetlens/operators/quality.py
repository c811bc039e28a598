"""Data-quality reports on readings: vehicle id spellings and impossible GPS hops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.pairing import CARRIED, DEFAULT_BLOCK, DEFAULT_ORDER, PREV, hop_km, with_previous

# Full-width forms of ASCII digits and letters (U+FF10.., U+FF21.., U+FF41..) and their ASCII twins.
FULL_WIDTH_CHARACTERS = "".join(chr(0xFF10 + i) for i in range(10)) + "".join(chr(0xFF21 + i) for i in range(26)) + "".join(
    chr(0xFF41 + i) for i in range(26)
)
ASCII_CHARACTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def canonical_vehicle_id(vehicle_id: Column) -> Column:
    """Vehicle id folded for comparison: full-width digits and letters as ASCII, blanks trimmed, upper case."""
    return F.upper(F.trim(F.translate(vehicle_id, FULL_WIDTH_CHARACTERS, ASCII_CHARACTERS)))


def vehicle_id_variants(readings: DataFrame) -> DataFrame:
    """Spellings of the same vehicle id that differ only in case, blanks or character width.

    The rollups compare vehicle ids exactly, so each spelling is its own
    vehicle there; this report lists, for every folded id with more than one
    spelling, each spelling and its number of readings. Readings are counted
    per spelling with a map-side combine, so only one row per spelling is
    shuffled.
    """
    per_spelling = readings.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings")
    )
    keyed = per_spelling.withColumn("canonical_id", canonical_vehicle_id(F.col("vehicle_id")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical_id"))
    with_counts = keyed.withColumn("spellings", spellings)
    return with_counts.where(F.col("spellings") > 1).select("canonical_id", "vehicle_id", "readings", "spellings")


# A hop faster than this cannot be driven: one of its two position fixes is wrong.
JUMP_SPEED_KMH = 400.0


def gps_jumps(
    valid: DataFrame,
    order=DEFAULT_ORDER,
    block: str = DEFAULT_BLOCK,
    limit_kmh: float = JUMP_SPEED_KMH,
) -> DataFrame:
    """Valid readings whose hop from the vehicle's previous reading implies an impossible speed.

    The implied speed is the hop distance over the time since the previous
    reading; a hop of any length at the same timestamp counts too. Such hops
    (GPS fixes at (0, 0), for example) inflate ``total_distance_km``; the
    report shows where. Pairing is the rollups' own, split per (vehicle,
    block), so no vehicle's history is sorted in one task.
    """
    paired = with_previous(valid, order, block, carried=tuple(CARRIED) + ("timestamp",))
    prev = F.col(PREV)
    distance = hop_km(prev, F.col("latitude"), F.col("longitude"))
    seconds = (F.unix_micros("timestamp") - F.unix_micros(prev["v_timestamp"])) / 1_000_000
    implied = F.when(seconds > 0, distance / (seconds / 3600.0))
    flagged = (implied > limit_kmh) | ((seconds == 0) & (distance > 0))
    out = paired.select(
        "seq",
        "vehicle_id",
        "timestamp",
        distance.alias("distance_km"),
        seconds.alias("seconds_since_previous"),
        implied.alias("implied_speed_kmh"),
        flagged.alias("_jump"),
    )
    return out.where(F.col("_jump")).drop("_jump")
