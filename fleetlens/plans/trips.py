"""Jobs over the ``readings`` table that look at drives: trips, autopilot switch-offs, and where they happen.

Each job is a function of a session and a data folder; the ``*_SQL`` constants
state the same results over a ``readings`` view (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import trips
from fleetlens.plans.readings import CLEAN_READINGS_SQL, clean_readings_table
from fleetlens.sources.readings import read_readings


def trip_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's trips: start, end, distance, top speed, lane changes and autopilot share."""
    return trips.trip_report(clean_readings_table(spark, data_dir))


def disengagement_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and month: how far it drove on autopilot, and how often that was switched off in a trip."""
    return trips.disengagement_report(clean_readings_table(spark, data_dir))


def autopilot_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells with their readings, vehicles and autopilot switch-offs, to find places autopilot cannot handle."""
    return trips.autopilot_map(clean_readings_table(spark, data_dir))


def disengagement_scenes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings from 30 s before to 10 s after each autopilot switch-off, so that engineers can replay it."""
    off = trips.disengagements(clean_readings_table(spark, data_dir))
    return trips.disengagement_scenes(read_readings(spark, data_dir), off)


# --- The same results stated in SQL (DuckDB), used by the tests ---

# Valid readings with their trip, the distance and lane change that they add to it, and whether autopilot was
# switched off at them.
TRIP_READINGS_SQL = f"""
WITH fixed AS (
  SELECT * EXCLUDE (latitude, longitude),
         CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE latitude END AS lat,
         CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE longitude END AS lon
  FROM ({CLEAN_READINGS_SQL})
), steps AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
         abs(steering_angle - lag(steering_angle) OVER w) AS turned,
         coalesce(epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER w > 300000000, true) AS opens
  FROM fixed WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", seq)
), numbered AS (
  SELECT *, CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", seq
                                               ROWS UNBOUNDED PRECEDING) AS BIGINT) AS trip_no,
         pow(sin(radians(lat - lat0) / 2), 2)
         + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) AS h
  FROM steps
)
SELECT *, CASE WHEN NOT opens AND h BETWEEN 0 AND 1 THEN 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) ELSE 0 END AS km,
       CASE WHEN NOT opens AND turned > 10 AND speed_kmh > 20 THEN 1 ELSE 0 END AS lane_change,
       coalesce(autopilot_mode = 0 AND last_value(CASE WHEN autopilot_mode IN (0, 1) THEN autopilot_mode END IGNORE NULLS)
                OVER (PARTITION BY vehicle_id, trip_no ORDER BY "timestamp", seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 1, false) AS switched_off
FROM numbered
"""

TRIP_REPORT_SQL = f"""
SELECT vehicle_id, trip_no, min("timestamp") AS start_time, max("timestamp") AS end_time,
       arg_min(row(lat), ("timestamp", seq))[1] AS start_latitude, arg_min(row(lon), ("timestamp", seq))[1] AS start_longitude,
       arg_max(row(lat), ("timestamp", seq))[1] AS end_latitude, arg_max(row(lon), ("timestamp", seq))[1] AS end_longitude,
       count(*) AS readings, sum(km) AS distance_km, max(speed_kmh) AS max_speed_kmh,
       CAST(sum(lane_change) AS BIGINT) AS lane_changes, avg(autopilot_mode) AS autopilot_usage
FROM ({TRIP_READINGS_SQL}) GROUP BY vehicle_id, trip_no
"""

DISENGAGEMENT_REPORT_SQL = f"""
WITH months AS (
  SELECT vehicle_id, CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month, sum(km) AS distance_km,
         coalesce(sum(km) FILTER (WHERE autopilot_mode = 1), 0) AS autopilot_km,
         count(*) FILTER (WHERE switched_off) AS disengagements
  FROM ({TRIP_READINGS_SQL}) GROUP BY 1, 2
)
SELECT *, CASE WHEN disengagements > 0 THEN autopilot_km / disengagements END AS km_per_disengagement FROM months
"""

AUTOPILOT_MAP_SQL = f"""
SELECT CAST(floor(lat * 100) AS BIGINT) AS lat_cell, CAST(floor(lon * 100) AS BIGINT) AS lon_cell,
       count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (WHERE autopilot_mode = 1) AS autopilot_readings,
       count(*) FILTER (WHERE switched_off) AS disengagements
FROM ({TRIP_READINGS_SQL}) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""

DISENGAGEMENT_SCENES_SQL = f"""
WITH off AS (
  SELECT vehicle_id, "timestamp" AS t, seq FROM ({TRIP_READINGS_SQL}) WHERE switched_off
), opened AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY vehicle_id ORDER BY t, seq) > INTERVAL 40 SECOND, true) AS opens FROM off
), scenes AS (
  SELECT vehicle_id, scene_no, min(t) - INTERVAL 30 SECOND AS t0, max(t) + INTERVAL 10 SECOND AS t1
  FROM (SELECT *, CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY vehicle_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING)
                       AS BIGINT) AS scene_no FROM opened)
  GROUP BY 1, 2
), shown AS (
  SELECT s.scene_no, r.*, row_number() OVER (PARTITION BY r.vehicle_id, r."timestamp", r.seq) AS copy
  FROM readings r JOIN scenes s ON r.vehicle_id = s.vehicle_id AND r."timestamp" BETWEEN s.t0 AND s.t1
)
SELECT s.vehicle_id, scene_no, s.seq, "timestamp", latitude, longitude, speed_kmh, steering_angle, camera_detections,
       radar_distance, autopilot_mode, copy = 1 AND off.seq IS NOT NULL AS disengagement
FROM shown s LEFT JOIN off ON off.vehicle_id = s.vehicle_id AND off.t = s."timestamp" AND off.seq = s.seq
"""
