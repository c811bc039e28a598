"""Trips, autopilot switch-offs, their map and their scenes. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from fleetlens.operators import clean, trips
from fleetlens.plans import trips as T
from fleetlens.schema import READINGS_SCHEMA
from tests.compare import assert_matches_sql
from tests.test_brute_force import _draw, _hop, _valid

JOBS = [
    (T.trip_report_table, T.TRIP_REPORT_SQL),
    (T.disengagement_report_table, T.DISENGAGEMENT_REPORT_SQL),
    (T.autopilot_map_table, T.AUTOPILOT_MAP_SQL),
    (T.disengagement_scenes_table, T.DISENGAGEMENT_SCENES_SQL),
]

START = dt.datetime(2025, 3, 31, 23, 58, 0)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, odd, sf0001, job, sql):
    for folder in (odd, sf0001):
        assert_matches_sql(job(spark, folder), sql, folder)


def _readings(spark, rows):
    """Readings of one vehicle from (seconds after the start, autopilot mode, latitude) triples."""
    full = [
        (i, START + dt.timedelta(seconds=s), "V1", lat, 10.0 if lat is not None else None, 50.0, 0.0, 1, 5.0, mode)
        for i, (s, mode, lat) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def test_last_known_mode_is_carried_over_unknown_ones_within_a_trip(spark):
    df = _readings(spark, [
        (0, 1, 50.0), (1, None, 50.0), (70, 2, 50.0), (140, 0, 50.0),  # off: on was known two minutes before
        (141, None, 50.0), (142, 0, 50.0),  # off already
        (150, 1, 50.0), (451, 0, 50.0),  # more than five minutes later: another trip
        (452, 1, 50.0), (752, 0, 50.0),  # exactly five minutes later: the same trip
    ])
    off = sorted(r.seq for r in trips.disengagements(df).collect())
    assert off == [4, 10]
    report = {str(r.month): r.disengagements for r in trips.disengagement_report(df).collect()}
    assert report == {"2025-04-01": 2, "2025-03-01": 0}
    assert [(r.trip_no, r.readings) for r in trips.trip_report(df).orderBy("trip_no").collect()] == [(1, 7), (2, 3)]


def test_repeats_change_no_report(spark):
    rows = _draw(7, 300)
    once = clean.clean_readings(spark.createDataFrame(list(dict.fromkeys(rows)), READINGS_SCHEMA))
    twice = once.unionAll(once)
    for result in (trips.disengagement_report, trips.disengagements):
        assert sorted(map(str, result(once).collect())) == sorted(map(str, result(twice).collect()))
    assert sum(r.readings for r in trips.trip_report(twice).collect()) == twice.count()


def test_failed_fixes_have_no_position(spark):
    df = _readings(spark, [(0, 1, 50.0), (1, 1, 50.001), (2, 1, 50.002)])
    lost = df.selectExpr("seq", "timestamp", "vehicle_id", *[f"IF(seq = 2, 0D, {c}) AS {c}" for c in ("latitude", "longitude")],
                         "speed_kmh", "steering_angle", "camera_detections", "radar_distance", "autopilot_mode")
    trip = trips.trip_report(lost).first()
    assert trip.distance_km == 0 and trip.start_latitude == 50.0 and trip.end_latitude == 50.002
    assert [tuple(r) for r in trips.autopilot_map(lost).collect()] == [(5000, 1000, 2, 1, 2, 0)]


def test_map_cells_at_borders_and_below_zero(spark):
    places = [(-0.001, 0.0), (90.0, 180.0), (-90.0, -180.0), (90.5, 0.0), (0.0, 0.0), (None, 1.0), (-0.01, -0.02)]
    rows = [(i, START, f"V{i % 2}", lat, lon, 1.0, 0.0, None, None, None) for i, (lat, lon) in enumerate(places)]
    cells = {(r.lat_cell, r.lon_cell): (r.readings, r.vehicles) for r in trips.autopilot_map(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()}
    assert cells == {(-1, 0): (1, 1), (9000, 18000): (1, 1), (-9000, -18000): (1, 1), (-1, -2): (1, 1)}


def _brute_trips(rows, gap):
    by_vehicle, found = defaultdict(list), []
    for r in rows:
        if _valid(r):
            by_vehicle[r[2]].append(r)
    for vehicle, readings in by_vehicle.items():
        readings.sort(key=lambda r: (r[1], r[0]))
        trip_no, previous = 0, None
        for r in readings:
            if previous is None or (r[1] - previous[1]).total_seconds() > gap:
                trip_no, known = trip_no + 1, None
                found.append([vehicle, trip_no, 0, 0.0, 0])
            else:
                found[-1][3] += _hop(previous, r)
            found[-1][2] += 1
            found[-1][4] += r[9] == 0 and known == 1
            known = r[9] if r[9] in (0, 1) else known
            previous = r
    return sorted(map(tuple, found))


@pytest.mark.parametrize("gap", [60, 300])
def test_trips_equal_brute_force(spark, gap):
    rows = _draw(11, 500)
    valid = clean.clean_readings(spark.createDataFrame(rows, READINGS_SCHEMA))
    blocks = trips.trip_blocks(valid, gap).groupBy("vehicle_id", "trip_no").agg({"n": "sum", "km": "sum", "switched_off": "sum"})
    got = sorted((r[0], r[1], r["sum(n)"], r["sum(km)"], r["sum(switched_off)"]) for r in blocks.collect())
    want = _brute_trips(rows, gap)
    assert [g[:3] + g[4:] for g in got] == [w[:3] + w[4:] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])


def test_gap_shorter_than_a_block_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        trips.trip_report(T.clean_readings_table(spark, sf0001), gap_seconds=30)
    assert trips.trip_report(T.clean_readings_table(spark, sf0001), gap_seconds=30, block="second").count() > 0


def test_overlapping_spans_form_one_scene(spark):
    df = _readings(spark, [(0, 1, 50.0), (60, 0, 50.0), (61, 1, 50.0), (100, 0, 50.0), (141, 1, 50.0), (142, 0, 50.0), (300, 0, 50.0)])
    scenes = trips.disengagement_scenes(df.unionAll(df), trips.disengagements(df)).collect()
    assert sorted((r.seq, r.scene_no) for r in scenes) == sorted([(2, 1), (3, 1), (4, 1), (5, 2), (6, 2)] * 2)
    assert sorted(r.seq for r in scenes if r.disengagement) == [2, 4, 6]
