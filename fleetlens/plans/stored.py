"""Jobs over the stored rollup table (``stored_rollups``) and the readings that refresh it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import stored
from fleetlens.plans.readings import HOURLY_ROLLUP_SQL, ENRICHED_READINGS_SQL, clean_readings_table
from fleetlens.schema import HOURLY_COLUMNS, HOURLY_SCHEMA
from fleetlens.sources.readings import read_table


def read_stored_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "stored_rollups")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOURLY_SCHEMA.fields])


def rerun_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows with their copy counts and whether their key disagrees."""
    return stored.rerun_duplicates(read_stored_rollups(spark, data_dir))


def stored_preview_table(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the stored table for a quick look (which rows is not fixed)."""
    return read_stored_rollups(spark, data_dir).limit(n)


def default_cutoff(spark: SparkSession, data_dir: str) -> int:
    """A cutoff that treats the last tenth of the upload sequence range as newly arrived."""
    lo, hi = read_table(spark, data_dir, "readings").agg(F.min("seq"), F.max("seq")).first()
    return int(hi - (hi - lo) // 10)


def late_data_refresh_table(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Hourly rows to replace after readings with seq > ``cutoff`` arrived (default: last tenth)."""
    cutoff = default_cutoff(spark, data_dir) if cutoff is None else cutoff
    return stored.refreshed_rows(clean_readings_table(spark, data_dir), cutoff).select(*HOURLY_COLUMNS)


# --- The same results stated in SQL (DuckDB), used by the tests ---

RERUN_DUPLICATES_SQL = """
WITH d AS (
  SELECT vehicle_id, hour, avg_speed_kmh, total_distance_km, avg_steering_angle, autopilot_usage,
         lane_changes, camera_events, avg_radar_distance, count(*) AS copies
  FROM stored_rollups GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY vehicle_id, hour) > 1 AS conflict FROM d
"""

LATE_DATA_REFRESH_SQL = f"""
WITH c AS (SELECT max(seq) - (max(seq) - min(seq)) // 10 AS cutoff FROM readings),
e AS (
  SELECT *, lag(seq) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", seq) AS prev_seq
  FROM ({ENRICHED_READINGS_SQL})
),
keys AS (
  SELECT DISTINCT vehicle_id, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour
  FROM e, c WHERE seq > c.cutoff OR coalesce(prev_seq > c.cutoff, false)
)
SELECT r.* FROM ({HOURLY_ROLLUP_SQL}) r JOIN keys USING (vehicle_id, hour)
"""

ROLLUP_UPSERT_SQL = f"""
WITH r AS ({HOURLY_ROLLUP_SQL})
SELECT s.vehicle_id, s.hour, s.avg_speed_kmh, s.total_distance_km, s.avg_steering_angle, s.autopilot_usage,
       s.lane_changes, s.camera_events, s.avg_radar_distance
FROM stored_rollups s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.vehicle_id = s.vehicle_id AND r.hour = s.hour)
UNION ALL
SELECT * FROM r
"""

JDBC_APPEND_SQL = f"""
SELECT vehicle_id, hour, avg_speed_kmh, total_distance_km, avg_steering_angle, autopilot_usage,
       lane_changes, camera_events, avg_radar_distance FROM stored_rollups
UNION ALL
SELECT * FROM ({HOURLY_ROLLUP_SQL})
"""


def refresh_rollup_store(store, valid: DataFrame, cutoff: int) -> DataFrame:
    """Replace, in the rollup table, every key that readings with seq > ``cutoff`` change.

    ``valid`` holds all cleaned readings; returns the rows put in place.
    """
    from fleetlens.sinks.rollup_store import upsert_rollup

    rows = stored.refreshed_rows(valid, cutoff).select(*HOURLY_COLUMNS)
    upsert_rollup(store, rows)
    return rows
