"""Validity rules for readings.

A reading is valid when it has a vehicle and a timestamp, a speed within
[0, 200] km/h and a steering angle within [-45, 45] degrees, bounds included.
A NULL or NaN speed or steering angle is invalid. Nothing else is checked.

The range tests are written with ``between`` so that they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.values import nan_to_null

# Validity bounds, inclusive.
SPEED_MIN_KMH = 0.0
SPEED_MAX_KMH = 200.0
STEERING_MAX_DEG = 45.0

# Reasons a reading is rejected, in the order the rules are checked.
REJECT_REASONS = ("missing_vehicle", "missing_timestamp", "speed_out_of_range", "steering_out_of_range")


def speed_in_range(speed: Column | None = None) -> Column:
    """Speed within [0, 200]; false (not NULL) when missing or NaN."""
    speed = F.col("speed_kmh") if speed is None else speed
    return F.coalesce(speed.between(SPEED_MIN_KMH, SPEED_MAX_KMH) & ~F.isnan(speed), F.lit(False))


def steering_in_range(steering: Column | None = None) -> Column:
    """Steering within [-45, 45]; false (not NULL) when missing or NaN."""
    steering = F.col("steering_angle") if steering is None else steering
    return F.coalesce(
        steering.between(-STEERING_MAX_DEG, STEERING_MAX_DEG) & ~F.isnan(steering), F.lit(False)
    )


def has_keys() -> Column:
    return F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()


def is_valid() -> Column:
    """The full validity rule as one boolean column (never NULL)."""
    return has_keys() & speed_in_range() & steering_in_range()


def reject_reason() -> Column:
    """The first rule a reading breaks, or NULL for a valid reading."""
    return (
        F.when(F.col("vehicle_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("timestamp").isNull(), F.lit(REJECT_REASONS[1]))
        .when(~speed_in_range(), F.lit(REJECT_REASONS[2]))
        .when(~steering_in_range(), F.lit(REJECT_REASONS[3]))
    )


def filter_valid(readings: DataFrame) -> DataFrame:
    """Keep readings whose speed and steering are in range; rows pass unchanged.

    Rows without a vehicle or timestamp are not dropped here.
    """
    return readings.where(
        F.col("speed_kmh").between(SPEED_MIN_KMH, SPEED_MAX_KMH)
        & F.col("steering_angle").between(-STEERING_MAX_DEG, STEERING_MAX_DEG)
        & ~F.isnan("speed_kmh")
        & ~F.isnan("steering_angle")
    )


def drop_missing_keys(readings: DataFrame) -> DataFrame:
    """Discard readings without a vehicle or a timestamp; a blank vehicle id stays."""
    return readings.where(has_keys())


def read_nan_as_missing(readings: DataFrame, columns=("latitude", "longitude", "radar_distance")) -> DataFrame:
    """Replace NaN by NULL in the given double columns that are present."""
    present = [c for c in columns if c in readings.columns]
    return readings.withColumns({c: nan_to_null(F.col(c)) for c in present})


def clean_readings(readings: DataFrame) -> DataFrame:
    """The readings the rollups use: valid ones, with NaN positions and radar read as missing.

    Repeated rows stay repeated; vehicle ids are kept exactly as given.
    """
    return read_nan_as_missing(drop_missing_keys(filter_valid(readings)))


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Quarantine: every rejected reading with the first rule it breaks.

    Together with :func:`clean_readings` this holds every input row once per
    occurrence.
    """
    return readings.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
