"""Each job over the readings table equals its SQL statement, on clean tables and on tables with odd rows."""

from __future__ import annotations

import pytest

from fleetlens.plans import readings as R
from tests.compare import assert_matches_sql

JOBS = [
    (R.filter_valid_table, R.FILTER_VALID_SQL),
    (R.drop_missing_keys_table, R.DROP_MISSING_KEYS_SQL),
    (R.clean_readings_table, R.CLEAN_READINGS_SQL),
    (R.invalid_readings_table, R.INVALID_READINGS_SQL),
    (R.enrich_readings_table, R.ENRICH_READINGS_SQL),
    (R.previous_position_table, R.PREVIOUS_POSITION_SQL),
    (R.hop_distance_table, R.HOP_DISTANCE_SQL),
    (R.steering_delta_table, R.STEERING_DELTA_SQL),
    (R.lane_change_flag_table, R.LANE_CHANGE_FLAG_SQL),
    (R.sort_tracks_table, R.SORT_TRACKS_SQL),
    (R.time_bucket_table, R.TIME_BUCKET_SQL),
    (R.hourly_rollup_table, R.HOURLY_ROLLUP_SQL),
    (R.minute_rollup_table, R.MINUTE_ROLLUP_SQL),
    (R.hourly_from_minutes_table, R.HOURLY_FROM_MINUTES_SQL),
    (R.avg_speed_kmh_table, R.AVG_SPEED_KMH_SQL),
    (R.total_distance_km_table, R.TOTAL_DISTANCE_KM_SQL),
    (R.avg_steering_angle_table, R.AVG_STEERING_ANGLE_SQL),
    (R.autopilot_usage_table, R.AUTOPILOT_USAGE_SQL),
    (R.lane_changes_table, R.LANE_CHANGES_SQL),
    (R.camera_events_table, R.CAMERA_EVENTS_SQL),
    (R.avg_radar_distance_table, R.AVG_RADAR_DISTANCE_SQL),
    (R.preview_table, R.PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_data(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize(
    "job,sql",
    [(R.hourly_rollup_table, R.HOURLY_ROLLUP_SQL), (R.enrich_readings_table, R.ENRICH_READINGS_SQL),
     (R.sort_tracks_table, R.SORT_TRACKS_SQL)],
    ids=["hourly_rollup", "enrich_readings", "sort_tracks"],
)
def test_job_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize(
    "job,sql",
    [(R.daily_rollup_table, R.DAILY_ROLLUP_SQL), (R.vehicle_id_variants_table, R.VEHICLE_ID_VARIANTS_SQL),
     (R.gps_jumps_table, R.GPS_JUMPS_SQL), (R.fleet_efficiency_table, R.FLEET_EFFICIENCY_SQL)],
    ids=["daily_rollup", "vehicle_id_variants", "gps_jumps", "fleet_efficiency"],
)
def test_added_jobs_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_variants_fold_width_case_and_blanks(spark):
    # Made-up vehicle ids for the test: one vehicle spelled four ways, and one other vehicle.
    rows = [("AV0000001",), ("av0000001",), (" AV0000001",), ("AV００００００１",),
            ("AV0000002",), (None,)]
    df = spark.createDataFrame(rows, "vehicle_id string")
    from fleetlens.operators.quality import vehicle_id_variants

    out = vehicle_id_variants(df).collect()
    assert {r["canonical_id"] for r in out} == {"AV0000001"}
    assert len(out) == 4 and all(r["spellings"] == 4 for r in out)
