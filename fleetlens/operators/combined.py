"""One rollup over readings that came by several routes, such as CSV exports and the broker topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.clean import clean_readings
from fleetlens.operators.pairing import DEFAULT_BLOCK
from fleetlens.operators.rollup import hourly_rollup
from fleetlens.schema import READING_FIELDS

#: Of readings of a vehicle with one timestamp, the order of these values decides, missing ones first.
TIE_BREAKERS = ("latitude", "longitude", "speed_kmh", "steering_angle", "camera_detections", "radar_distance", "autopilot_mode")


def distinct_readings(*routes: DataFrame) -> DataFrame:
    """The valid readings of all routes, each once, however often and by whichever route it came.

    Readings are the same when all nine fields are equal, missing ones
    included. Invalid readings go first, so they are not shuffled.
    """
    cleaned = [clean_readings(route.select(*READING_FIELDS)) for route in routes]
    return reduce(DataFrame.unionByName, cleaned).distinct()


def combined_rollup(*routes: DataFrame, block: str = DEFAULT_BLOCK) -> DataFrame:
    """The hourly rollup over the distinct readings of all routes.

    Delivering a reading again changes nothing, and neither does the order of
    delivery: a vehicle's readings are ordered by time, then by their values.
    """
    ordered = distinct_readings(*routes).withColumn("_values", F.struct(*TIE_BREAKERS))
    return hourly_rollup(ordered, order=("timestamp", "_values"), block=block)
