"""Reports on the health of the fleet's sensors, of its message topic and of the stored rollups.

Each job is a function of a session and a data folder; the ``*_SQL`` constants
state the same results over views named as the tables (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import delivery, health, stored
from fleetlens.plans.messages import LATE_READINGS_SQL, MESSAGE_DECODE_SQL, MESSAGE_REJECTS_SQL, read_messages
from fleetlens.plans.readings import HOURLY_ROLLUP_SQL, hourly_rollup_table
from fleetlens.plans.stored import read_stored_rollups
from fleetlens.sources.readings import read_readings


def sensor_health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicles' sensors fail, how often and for how long, for the workshop."""
    return health.sensor_health(read_readings(spark, data_dir))


def topic_delivery_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: messages that arrived, their delay, and how many were rejected, repeated or late."""
    return delivery.topic_delivery_report(read_messages(spark, data_dir))


def rollup_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicle-hours of the stored rollup are missing, wrong or repeated, checked against the readings."""
    return stored.rollup_audit(read_stored_rollups(spark, data_dir), hourly_rollup_table(spark, data_dir))


# --- The same results stated in SQL (DuckDB), used by the tests ---

SENSOR_HEALTH_SQL = """
WITH known AS (
  SELECT *, row_number() OVER (ORDER BY vehicle_id, "timestamp", seq) AS place
  FROM readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
), states AS (
  SELECT vehicle_id, "timestamp" AS t, place, unnest(['gps', 'speed', 'steering', 'camera', 'radar']) AS sensor,
         unnest([NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                              AND NOT (latitude = 0 AND longitude = 0), false),
                 NOT coalesce(speed_kmh BETWEEN 0 AND 200, false),
                 NOT coalesce(steering_angle BETWEEN -45 AND 45, false),
                 camera_detections IS NULL,
                 radar_distance IS NULL OR isnan(radar_distance)]) AS faulty
  FROM known
), opened AS (
  SELECT *, faulty AND (NOT coalesce(lag(faulty) OVER w, false) OR t - lag(t) OVER w > INTERVAL 5 MINUTE) AS opens
  FROM states WINDOW w AS (PARTITION BY vehicle_id, sensor ORDER BY place)
), numbered AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY vehicle_id, sensor ORDER BY place ROWS UNBOUNDED PRECEDING) AS outage
  FROM opened
), outages AS (
  SELECT vehicle_id, sensor, max(epoch_us(t)) - min(epoch_us(t)) AS lasted FROM numbered WHERE faulty GROUP BY vehicle_id, sensor, outage
)
SELECT vehicle_id, sensor, count(*) AS readings, count(*) FILTER (WHERE faulty) AS faulty_readings,
       count(*) FILTER (WHERE opens) AS outages,
       (SELECT max(lasted) / 1000000.0 FROM outages o WHERE o.vehicle_id = n.vehicle_id AND o.sensor = n.sensor) AS longest_outage_s,
       max(t) FILTER (WHERE NOT faulty) AS last_good
FROM numbered n GROUP BY vehicle_id, sensor
"""

TOPIC_DELIVERY_REPORT_SQL = f"""
WITH marked AS (
  SELECT m.*, r."offset" IS NOT NULL AS rejected, l."offset" IS NOT NULL AS late,
         CASE WHEN r."offset" IS NULL THEN (epoch_us(m.broker_ts) - epoch_us(d."timestamp")) / 1000000.0 END AS delay
  FROM messages m JOIN ({MESSAGE_DECODE_SQL}) d USING (partition, "offset")
  LEFT JOIN ({MESSAGE_REJECTS_SQL}) r ON r.partition = m.partition AND r."offset" = m."offset"
  LEFT JOIN ({LATE_READINGS_SQL}) l ON l.partition = m.partition AND l."offset" = m."offset"
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY value, rejected ORDER BY broker_ts, partition, "offset") AS copy FROM marked
)
SELECT date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS messages,
       count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE NOT rejected AND copy > 1) AS repeated,
       quantile_disc(delay, 0.5) AS median_delay_s, quantile_disc(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM numbered GROUP BY 1
"""

_MEASURES = (
    "avg_speed_kmh", "total_distance_km", "avg_steering_angle", "autopilot_usage", "lane_changes", "camera_events", "avg_radar_distance"
)
_MATCH = " AND ".join(
    f"coalesce(abs(nullif(CAST(s.{m} AS DOUBLE), 'NaN') - nullif(CAST(e.{m} AS DOUBLE), 'NaN')) <= 0.000001,"
    f" nullif(CAST(s.{m} AS DOUBLE), 'NaN') IS NULL AND nullif(CAST(e.{m} AS DOUBLE), 'NaN') IS NULL)"
    for m in _MEASURES
)

ROLLUP_AUDIT_SQL = f"""
WITH keys AS (
  SELECT coalesce(s.vehicle_id, e.vehicle_id) AS vehicle_id, coalesce(s.hour, e.hour) AS hour,
         count(s.there) AS stored_rows, count(*) FILTER (WHERE s.there AND e.there AND {_MATCH}) AS matching_rows,
         count(e.there) AS expected_rows
  FROM (SELECT *, true AS there FROM stored_rollups) s
  FULL JOIN (SELECT *, true AS there FROM ({HOURLY_ROLLUP_SQL})) e ON s.vehicle_id = e.vehicle_id AND s.hour = e.hour
  GROUP BY 1, 2
)
SELECT vehicle_id, hour, stored_rows, matching_rows,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'no_readings'
            WHEN matching_rows < stored_rows THEN 'wrong' WHEN stored_rows > 1 THEN 'repeated' ELSE 'right' END AS status
FROM keys
"""
