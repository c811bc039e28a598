"""Jobs over the ``readings`` table: cleaning, pairing, tracks and rollups.

Each ``*_table(spark, data_dir)`` function reads ``readings.parquet`` from a
data folder and returns a lazy DataFrame. The ``*_SQL`` constants state the
same results in plain SQL over a ``readings`` view (DuckDB dialect, timestamps
as instants); the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import time_bucket
from fleetlens.operators import clean, pairing, rollup
from fleetlens.operators.quality import (
    ASCII_CHARACTERS,
    FULL_WIDTH_CHARACTERS,
    JUMP_SPEED_KMH,
    gps_jumps,
    vehicle_id_variants,
)
from fleetlens.schema import HOURLY_COLUMNS, READING_COLUMNS
from fleetlens.sources.readings import read_readings


def filter_valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with speed and steering in range, all columns unchanged."""
    return clean.filter_valid(read_readings(spark, data_dir))


def drop_missing_keys_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that have both a vehicle and a timestamp."""
    return clean.drop_missing_keys(read_readings(spark, data_dir))


def clean_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings the rollups use, NaN positions and radar read as missing."""
    return clean.clean_readings(read_readings(spark, data_dir))


def invalid_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected readings with the first rule each breaks."""
    rejected = clean.invalid_readings(read_readings(spark, data_dir))
    return rejected.select("seq", "timestamp", "vehicle_id", "speed_kmh", "steering_angle", "reason")


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with previous position, hop distance, steering change and lane-change flag."""
    return pairing.enrich(clean_readings_table(spark, data_dir))


def enrich_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_readings(spark, data_dir).select(
        "seq", "vehicle_id", "timestamp", "distance_km", "steering_diff", "lane_change"
    )


def previous_position_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_readings(spark, data_dir).select(
        "seq", "vehicle_id", "timestamp", "latitude", "longitude", "prev_latitude", "prev_longitude"
    )


def hop_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_readings(spark, data_dir).select("seq", "vehicle_id", "timestamp", "distance_km")


def steering_delta_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_readings(spark, data_dir).select("seq", "vehicle_id", "timestamp", "steering_diff")


def lane_change_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lane changes themselves: one row per flagged reading."""
    return (
        enriched_readings(spark, data_dir)
        .where(F.col("lane_change") == 1)
        .select("seq", "vehicle_id", "timestamp", "speed_kmh", "steering_angle", "steering_diff")
    )


def sort_tracks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with their 1-based position in their vehicle's track.

    Positions carry the order; rows are not globally sorted, which would need
    a range shuffle of the whole table for no benefit to a reader who sorts
    by ``(vehicle_id, track_pos)``.
    """
    tracked = pairing.track_positions(clean_readings_table(spark, data_dir))
    return tracked.select(
        "vehicle_id", "track_pos", "seq", "timestamp", "latitude", "longitude", "speed_kmh", "steering_angle"
    )


def time_bucket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timestamped reading with its UTC hour and minute."""
    readings = read_readings(spark, data_dir).where(F.col("timestamp").isNotNull())
    return readings.select(
        "seq",
        "timestamp",
        time_bucket(F.col("timestamp"), "hour").alias("hour"),
        time_bucket(F.col("timestamp"), "minute").alias("minute"),
    )


def hourly_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: per vehicle and hour, the seven measures."""
    return rollup.hourly_rollup(clean_readings_table(spark, data_dir))


def daily_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven measures per vehicle and UTC day, built on the same per-minute blocks."""
    return rollup.rollup(clean_readings_table(spark, data_dir), "day")


def fleet_efficiency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and UTC day: distance, lane changes per 100 km, moving share, autopilot while moving."""
    return rollup.daily_efficiency(clean_readings_table(spark, data_dir))


def vehicle_id_variants_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids spelled several ways (case, blanks, full-width characters) with reading counts."""
    return vehicle_id_variants(read_readings(spark, data_dir))


def gps_jumps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings reached from the previous one at an impossible speed (bad position fixes)."""
    return gps_jumps(clean_readings_table(spark, data_dir))


def minute_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.minute_rollup(clean_readings_table(spark, data_dir))


def hourly_from_minutes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.hourly_from_minutes(minute_rollup_table(spark, data_dir))


def avg_speed_kmh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(rollup.order_free_rollup(clean_readings_table(spark, data_dir)), "avg_speed_kmh")


def total_distance_km_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(hourly_rollup_table(spark, data_dir), "total_distance_km")


def avg_steering_angle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(rollup.order_free_rollup(clean_readings_table(spark, data_dir)), "avg_steering_angle")


def autopilot_usage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(rollup.order_free_rollup(clean_readings_table(spark, data_dir)), "autopilot_usage")


def lane_changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(hourly_rollup_table(spark, data_dir), "lane_changes")


def camera_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(rollup.order_free_rollup(clean_readings_table(spark, data_dir)), "camera_events")


def avg_radar_distance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.measure(rollup.order_free_rollup(clean_readings_table(spark, data_dir)), "avg_radar_distance")


def preview_table(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` hourly rows in key order (a distributed top-k, not a full sort)."""
    return hourly_rollup_table(spark, data_dir).orderBy("vehicle_id", "hour").limit(n)


# --- The same results stated in SQL (DuckDB), used by the tests ---

_NAN_AS_NULL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

FILTER_VALID_SQL = """
SELECT * FROM readings
WHERE speed_kmh BETWEEN 0 AND 200 AND steering_angle BETWEEN -45 AND 45
"""

DROP_MISSING_KEYS_SQL = """
SELECT * FROM readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

CLEAN_READINGS_SQL = f"""
SELECT seq, "timestamp", vehicle_id,
       {_NAN_AS_NULL.format(c="latitude")}, {_NAN_AS_NULL.format(c="longitude")},
       speed_kmh, steering_angle, camera_detections,
       {_NAN_AS_NULL.format(c="radar_distance")}, autopilot_mode
FROM readings
WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND speed_kmh BETWEEN 0 AND 200 AND steering_angle BETWEEN -45 AND 45
"""

INVALID_READINGS_SQL = """
SELECT seq, "timestamp", vehicle_id, speed_kmh, steering_angle,
       CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle'
            WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN NOT coalesce(speed_kmh BETWEEN 0 AND 200, false) THEN 'speed_out_of_range'
            ELSE 'steering_out_of_range' END AS reason
FROM readings
WHERE NOT (vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
           AND coalesce(speed_kmh BETWEEN 0 AND 200, false)
           AND coalesce(steering_angle BETWEEN -45 AND 45, false))
"""

ENRICHED_READINGS_SQL = f"""
WITH valid AS ({CLEAN_READINGS_SQL}),
paired AS (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
         abs(steering_angle - lag(steering_angle) OVER w) AS steering_diff
  FROM valid
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", seq)
),
hops AS (
  SELECT *, pow(sin(radians(latitude - prev_latitude) / 2), 2)
            + cos(radians(prev_latitude)) * cos(radians(latitude))
            * pow(sin(radians(longitude - prev_longitude) / 2), 2) AS h
  FROM paired
)
SELECT *, CASE WHEN h BETWEEN 0 AND 1 THEN 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) ELSE 0 END AS distance_km,
       CASE WHEN steering_diff > 10 AND speed_kmh > 20 THEN 1 ELSE 0 END AS lane_change
FROM hops
"""

ENRICH_READINGS_SQL = f"""
SELECT seq, vehicle_id, "timestamp", distance_km, steering_diff, lane_change
FROM ({ENRICHED_READINGS_SQL})
"""

PREVIOUS_POSITION_SQL = f"""
SELECT seq, vehicle_id, "timestamp", latitude, longitude, prev_latitude, prev_longitude
FROM ({ENRICHED_READINGS_SQL})
"""

HOP_DISTANCE_SQL = f"""SELECT seq, vehicle_id, "timestamp", distance_km FROM ({ENRICHED_READINGS_SQL})"""

STEERING_DELTA_SQL = f"""SELECT seq, vehicle_id, "timestamp", steering_diff FROM ({ENRICHED_READINGS_SQL})"""

LANE_CHANGE_FLAG_SQL = f"""
SELECT seq, vehicle_id, "timestamp", speed_kmh, steering_angle, steering_diff
FROM ({ENRICHED_READINGS_SQL}) WHERE lane_change = 1
"""

SORT_TRACKS_SQL = f"""
SELECT vehicle_id,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp", seq) AS track_pos,
       seq, "timestamp", latitude, longitude, speed_kmh, steering_angle
FROM ({CLEAN_READINGS_SQL})
"""

TIME_BUCKET_SQL = """
SELECT seq, "timestamp",
       date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute
FROM readings WHERE "timestamp" IS NOT NULL
"""


def _rollup_sql(unit: str, name: str) -> str:
    return f"""
SELECT vehicle_id,
       date_trunc('{unit}', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS "{name}",
       avg(speed_kmh) AS avg_speed_kmh,
       sum(distance_km) AS total_distance_km,
       avg(steering_angle) AS avg_steering_angle,
       avg(autopilot_mode) AS autopilot_usage,
       CAST(sum(lane_change) AS BIGINT) AS lane_changes,
       count(camera_detections) AS camera_events,
       avg(radar_distance) AS avg_radar_distance
FROM ({ENRICHED_READINGS_SQL})
GROUP BY 1, 2
"""


HOURLY_ROLLUP_SQL = _rollup_sql("hour", "hour")
DAILY_ROLLUP_SQL = _rollup_sql("day", "day")
MINUTE_ROLLUP_SQL = _rollup_sql("minute", "window")

HOURLY_FROM_MINUTES_SQL = f"""
SELECT vehicle_id, date_trunc('hour', "window" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       sum(total_distance_km) AS total_distance_km,
       CAST(sum(lane_changes) AS BIGINT) AS lane_changes,
       CAST(sum(camera_events) AS BIGINT) AS camera_events,
       count(*) AS minutes
FROM ({MINUTE_ROLLUP_SQL}) GROUP BY 1, 2
"""


def _measure_sql(name: str) -> str:
    return f"SELECT vehicle_id, hour, {name} FROM ({HOURLY_ROLLUP_SQL})"


AVG_SPEED_KMH_SQL = _measure_sql("avg_speed_kmh")
TOTAL_DISTANCE_KM_SQL = _measure_sql("total_distance_km")
AVG_STEERING_ANGLE_SQL = _measure_sql("avg_steering_angle")
AUTOPILOT_USAGE_SQL = _measure_sql("autopilot_usage")
LANE_CHANGES_SQL = _measure_sql("lane_changes")
CAMERA_EVENTS_SQL = _measure_sql("camera_events")
AVG_RADAR_DISTANCE_SQL = _measure_sql("avg_radar_distance")

VEHICLE_ID_VARIANTS_SQL = """
WITH s AS (
  SELECT vehicle_id, count(*) AS readings,
         upper(trim(translate(vehicle_id, '{full}', '{ascii}'))) AS canonical_id
  FROM readings WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
), c AS (SELECT *, count(*) OVER (PARTITION BY canonical_id) AS spellings FROM s)
SELECT canonical_id, vehicle_id, readings, spellings FROM c WHERE spellings > 1
""".format(full=FULL_WIDTH_CHARACTERS, ascii=ASCII_CHARACTERS)

FLEET_EFFICIENCY_SQL = f"""
WITH d AS (
  SELECT vehicle_id, date_trunc('day', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
         count(*) AS n, sum(distance_km) AS total_distance_km, CAST(sum(lane_change) AS BIGINT) AS lane_changes,
         count(*) FILTER (WHERE speed_kmh > 0) AS n_moving,
         avg(autopilot_mode) FILTER (WHERE speed_kmh > 0) AS autopilot_while_moving
  FROM ({ENRICHED_READINGS_SQL}) GROUP BY 1, 2
)
SELECT vehicle_id, day, total_distance_km, lane_changes,
       CASE WHEN total_distance_km > 0 THEN lane_changes / total_distance_km * 100 END AS lane_changes_per_100km,
       n_moving / n AS moving_share, autopilot_while_moving
FROM d
"""

GPS_JUMPS_SQL = f"""
WITH e AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY vehicle_id ORDER BY "timestamp", seq) AS prev_ts
  FROM ({ENRICHED_READINGS_SQL})
), s AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS seconds_since_previous FROM e
)
SELECT seq, vehicle_id, "timestamp", distance_km, seconds_since_previous,
       CASE WHEN seconds_since_previous > 0 THEN distance_km / (seconds_since_previous / 3600.0) END
         AS implied_speed_kmh
FROM s
WHERE (seconds_since_previous > 0 AND distance_km / (seconds_since_previous / 3600.0) > {JUMP_SPEED_KMH})
   OR (seconds_since_previous = 0 AND distance_km > 0)
"""

PREVIEW_SQL = f"""
SELECT {", ".join(HOURLY_COLUMNS)} FROM ({HOURLY_ROLLUP_SQL})
ORDER BY vehicle_id, hour LIMIT 5
"""

__all__ = [name for name in dir() if name.endswith(("_table", "_SQL"))] + ["READING_COLUMNS"]
