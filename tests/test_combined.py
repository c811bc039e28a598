"""Readings that came by several routes count once. All rows here are made up for the tests."""

from __future__ import annotations

from fleetlens.operators.combined import combined_rollup
from fleetlens.schema import READINGS_SCHEMA
from tests.test_brute_force import _draw


def test_repeats_and_routes_change_nothing(spark):
    readings = spark.createDataFrame(_draw(3, 400), READINGS_SCHEMA)

    def rows(*routes):
        return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in combined_rollup(*routes).collect())

    expected = rows(readings)
    assert expected
    odd, even = readings.where("seq % 2 = 1"), readings.where("seq % 2 = 0")
    assert rows(even, odd) == rows(readings.orderBy("radar_distance"), odd, odd) == expected
    assert rows(readings.limit(0), readings.limit(0)) == []
