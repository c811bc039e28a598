"""Plan shape of the flagship rollup: filters at the scan, two shuffles, no Python."""

from __future__ import annotations

from fleetlens.plans import readings as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_rollup_plan(spark, sf0001):
    plan = _plan(R.hourly_rollup_table(spark, sf0001))
    # One shuffle of the readings by (vehicle, block) and one of the small block table by vehicle.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(vehicle_id" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(speed_kmh), IsNotNull(steering_angle), GreaterThanOrEqual(speed_kmh,0.0)" in plan


def test_measure_query_prunes_columns(spark, sf0001):
    plan = _plan(R.avg_speed_kmh_table(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("radar_distance", "camera_detections", "autopilot_mode"):
        assert unused not in scan


def test_order_free_measures_need_one_exchange(spark, sf0001):
    tables = (R.avg_speed_kmh_table, R.avg_steering_angle_table, R.autopilot_usage_table, R.camera_events_table, R.avg_radar_distance_table)
    for table in tables:
        plan = _plan(table(spark, sf0001))
        assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan
