"""Reports on sensors, message delivery and stored rollups. All rows made here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.delivery import hourly_delays, topic_delivery_report
from fleetlens.operators.health import sensor_health
from fleetlens.operators.stored import rollup_audit
from fleetlens.plans import reports as R
from fleetlens.plans.readings import hourly_rollup_table
from fleetlens.schema import READINGS_SCHEMA
from tests.compare import assert_matches_sql

JOBS = [
    (R.sensor_health_table, R.SENSOR_HEALTH_SQL),
    (R.topic_delivery_report_table, R.TOPIC_DELIVERY_REPORT_SQL),
    (R.rollup_audit_table, R.ROLLUP_AUDIT_SQL),
]

START = dt.datetime(2025, 3, 3, 9, 59, 0)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, odd, sf0001, job, sql):
    for folder in (odd, sf0001):
        assert_matches_sql(job(spark, folder), sql, folder)


def test_outages_join_across_minutes_and_end_at_long_gaps(spark):
    def health(*readings):
        rows = [(i, START + dt.timedelta(seconds=s), "V1", 50.0, 10.0, 50.0, 0.0, 1, radar, 0) for i, (s, radar) in enumerate(readings)]
        found = {r.sensor: r for r in sensor_health(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
        assert len(found) == 5 and found["gps"][3:6] == (0, 0, None)
        return found["radar"][2:6]

    # From second 50 over two minutes that hold nothing else; exactly five minutes do not end it.
    assert health((10, 1.0), (50, None), (70, None), (130, float("nan")), (430, None), (440, 2.0)) == (6, 4, 1, 380.0)
    assert health((50, None), (351, None)) == (2, 2, 2, 0.0)
    assert health((50, None), (59, 1.0), (61, None), (62, 1.0), (63, None), (121, None)) == (6, 4, 3, 58.0)
    assert health((0, 1.0)) == (1, 0, 0, None)


def test_delay_percentiles_are_exact(spark):
    delays = [-1_500_000, -1, 0, 1, 2, 2, 2, 999_999, 1_000_000, 7_000_001] * 3 + [90_000_000]
    frame = spark.createDataFrame([(START, d) for d in delays], "hour timestamp, delay long")
    row = hourly_delays(frame).first()
    ordered = sorted(delays)
    assert row[1:] == tuple(d / 1e6 for d in (ordered[15], ordered[30], ordered[-1]))


def test_repeats_count_in_the_hour_they_arrive(spark):
    value = json.dumps({"vehicle_id": "V1", "timestamp": "2025-03-03 09:58:59", "speed_kmh": 5.0, "steering_angle": 0.0})
    rows = [(0, i, START + dt.timedelta(seconds=s), "t", v) for i, (s, v) in enumerate([(0, value), (0, value), (70, value), (71, "no"), (72, "no")])]
    messages = spark.createDataFrame(rows, "partition int, offset long, broker_ts timestamp, topic string, value string")
    report = topic_delivery_report(messages).orderBy("hour").collect()
    assert [tuple(r[1:]) for r in report] == [(2, 0, 0, 1, 1.0, 1.0, 1.0), (3, 2, 0, 1, 71.0, 71.0, 71.0)]
    assert topic_delivery_report(messages.limit(0)).count() == 0


def test_audit_of_an_exact_copy_is_right(spark, odd):
    expected = hourly_rollup_table(spark, odd)
    once = rollup_audit(expected, expected)
    assert {r.status for r in once.select("status").distinct().collect()} == {"right"}
    twice = rollup_audit(expected.unionAll(expected), expected.withColumn("lane_changes", F.col("lane_changes") + F.lit(0)))
    assert {r.status for r in twice.select("status").distinct().collect()} == {"repeated"}
