"""Which sensors of which vehicles fail, how often and for how long.

An outage is a longest run of a vehicle's consecutive readings that are faulty
for one sensor, each at most a gap after the one before. Runs are found within
(vehicle, block); those that cross the blocks' edges are joined on a table
with one row per vehicle, sensor and block. No task holds a vehicle's readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import bucket_micros, time_bucket
from fleetlens.operators.clean import has_keys, speed_in_range, steering_in_range
from fleetlens.operators.pairing import BLOCK, DEFAULT_BLOCK, DEFAULT_ORDER
from fleetlens.operators.trips import failed_fix

OUTAGE_GAP_SECONDS = 300


def _within(column: str, limit: float) -> Column:
    value = F.col(column)
    return F.coalesce(value.between(-limit, limit) & ~F.isnan(value), F.lit(False))


def sensor_faults() -> dict[str, Column]:
    """For each sensor, whether a reading shows it faulty: its value is missing, NaN or impossible."""
    latitude, longitude = F.col("latitude"), F.col("longitude")
    return {
        "gps": ~_within("latitude", 90.0) | ~_within("longitude", 180.0) | failed_fix(latitude, longitude),
        "speed": ~speed_in_range(),
        "steering": ~steering_in_range(),
        "camera": F.col("camera_detections").isNull(),
        "radar": F.col("radar_distance").isNull() | F.coalesce(F.isnan("radar_distance"), F.lit(False)),
    }


def _sensor_blocks(readings: DataFrame, order: Sequence[str], block: str) -> DataFrame:
    """One row per vehicle, block and sensor: its faulty readings and the runs that they form. Times are in microseconds."""
    faults = sensor_faults()
    time = F.unix_micros("timestamp")
    states = readings.where(has_keys()).select(
        "vehicle_id", *order, time.alias("_t"), time_bucket(F.col("timestamp"), block).alias(BLOCK), *[c.alias(s) for s, c in faults.items()]
    )
    in_order = Window.partitionBy("vehicle_id", BLOCK).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    marked = states.withColumns({"_before_" + s: F.lag(s).over(in_order) for s in faults})
    marked = marked.withColumns({"_opens_" + s: F.col(s) & ~F.coalesce("_before_" + s, F.lit(False)) for s in faults})
    marked = marked.withColumns(
        {"_start_" + s: F.when(F.col(s), F.last(F.when(F.col("_opens_" + s), F.col("_t")), ignorenulls=True).over(so_far)) for s in faults}
        | {"_clean_" + s: F.max(~F.col(s)).over(so_far) for s in faults}
    )

    def summary(sensor: str) -> Column:
        faulty, start = F.col(sensor), F.col("_start_" + sensor)
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.count_if(faulty).alias("faulty"),
            F.count_if("_opens_" + sensor).alias("runs"),
            F.max(F.col("_t") - start).alias("longest"),
            F.max(F.when(~faulty, F.col("_t"))).alias("last_good"),
            F.max(F.when(~F.col("_clean_" + sensor), F.col("_t"))).alias("leading_end"),  # NULL: starts without a fault
            F.max(F.struct(*order, start.alias("start")))["start"].alias("trailing_start"),  # NULL: ends without one
        )

    blocks = marked.groupBy("vehicle_id", BLOCK).agg(
        F.count(F.lit(1)).alias("n"), F.min("_t").alias("first"), F.max("_t").alias("last"), F.array(*map(summary, faults)).alias("_sensors")
    )
    return blocks.select("vehicle_id", BLOCK, "n", "first", "last", F.inline("_sensors"))


def sensor_health(
    readings: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """Five rows per vehicle, one for each sensor: readings, faulty ones, outages, the longest of them and the last good time.

    All readings with a vehicle and a time count, valid or not, repeats too.
    ``longest_outage_s`` is NULL without outages, ``last_good`` without good readings.
    """
    if gap_seconds * 1_000_000 < bucket_micros(block):
        raise ValueError(f"a gap of {gap_seconds} s needs blocks shorter than a {block}")
    in_order = Window.partitionBy("vehicle_id", "sensor").orderBy(BLOCK)
    blocks = _sensor_blocks(readings, list(order), block)
    goes_on = (
        F.col("leading_end").isNotNull()
        & F.lag("trailing_start").over(in_order).isNotNull()
        & (F.col("first") - F.lag("last").over(in_order) <= gap_seconds * 1_000_000)
    )
    blocks = blocks.withColumn("_goes_on", F.coalesce(goes_on, F.lit(False)))
    # A block that is faulty throughout and goes on from the one before starts no run of its own.
    passes = F.col("_goes_on") & (F.col("faulty") == F.col("n"))
    start = F.last(F.when(~passes, F.col("trailing_start")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_joined", F.when(F.col("_goes_on"), F.col("leading_end") - start))
    return blocks.groupBy("vehicle_id", "sensor").agg(
        F.sum("n").alias("readings"),
        F.sum("faulty").alias("faulty_readings"),
        (F.sum("runs") - F.count_if("_goes_on")).alias("outages"),
        (F.max(F.greatest("longest", "_joined")) / 1_000_000).alias("longest_outage_s"),
        F.timestamp_micros(F.max("last_good")).alias("last_good"),
    )
