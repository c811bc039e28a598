"""Column names and Spark types shared by the batch and streaming paths.

A *reading* is one sensor sample of one vehicle. It travels as nine named
fields (a CSV row under a header, or one JSON object per broker message) and
is stored with an extra ``seq`` column that orders readings sharing a
timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a reading as producers send them, in their documented order.
READING_FIELDS = (
    "timestamp",
    "vehicle_id",
    "latitude",
    "longitude",
    "speed_kmh",
    "steering_angle",
    "camera_detections",
    "radar_distance",
    "autopilot_mode",
)

READING_TYPES = {
    "timestamp": T.TimestampType(),
    "vehicle_id": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "speed_kmh": T.DoubleType(),
    "steering_angle": T.DoubleType(),
    "camera_detections": T.IntegerType(),
    "radar_distance": T.DoubleType(),
    "autopilot_mode": T.IntegerType(),
}

DOUBLE_FIELDS = tuple(f for f in READING_FIELDS if isinstance(READING_TYPES[f], T.DoubleType))
INTEGER_FIELDS = tuple(f for f in READING_FIELDS if isinstance(READING_TYPES[f], T.IntegerType))

# Stored readings: the nine fields plus the upload sequence number.
READING_COLUMNS = ("seq",) + READING_FIELDS

READINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(f, READING_TYPES[f]) for f in READING_FIELDS]
)

# Measures of a rollup row, in output order, after the vehicle and bucket keys.
MEASURES = (
    "avg_speed_kmh",
    "total_distance_km",
    "avg_steering_angle",
    "autopilot_usage",
    "lane_changes",
    "camera_events",
    "avg_radar_distance",
)

MEASURE_TYPES = {
    "avg_speed_kmh": T.DoubleType(),
    "total_distance_km": T.DoubleType(),
    "avg_steering_angle": T.DoubleType(),
    "autopilot_usage": T.DoubleType(),
    "lane_changes": T.LongType(),
    "camera_events": T.LongType(),
    "avg_radar_distance": T.DoubleType(),
}

HOURLY_COLUMNS = ("vehicle_id", "hour") + MEASURES
MINUTE_COLUMNS = ("vehicle_id", "window") + MEASURES


def rollup_schema(bucket_column: str) -> T.StructType:
    """Schema of a rollup keyed by vehicle and the named time-bucket column."""
    return T.StructType(
        [T.StructField("vehicle_id", T.StringType()), T.StructField(bucket_column, T.TimestampType())]
        + [T.StructField(m, MEASURE_TYPES[m]) for m in MEASURES]
    )


HOURLY_SCHEMA = rollup_schema("hour")
MINUTE_SCHEMA = rollup_schema("window")

# Database table the batch job appends to.
ROLLUP_TABLE = "autonomous_telemetry"
