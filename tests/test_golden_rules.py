"""Hand-checkable readings for each validity, pairing and measure rule.

Valid positions lie on the equator, where one degree of longitude is
6371 * pi / 180 = 111.194927 km. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import clean, pairing, rollup
from fleetlens.schema import READINGS_SCHEMA

ONE_DEGREE_KM = 111.194927


def T(s: str):
    return dt.datetime.fromisoformat(s) if s else None


ROWS = [
    # seq, timestamp, vehicle, lat, lon, speed, steering, camera, radar, autopilot
    (1, T("2025-10-16T13:59:56"), "A", 0.0, 0.0, 0.0, 0.0, 0, 10.0, 1),  # speed 0 valid; first reading; camera 0 counts
    (2, T("2025-10-16T13:59:57"), "A", 0.0, 1.0, 200.0, 10.0, 5, 20.0, 1),  # speed 200 valid; steering change of exactly 10
    (3, T("2025-10-16T13:59:58"), "A", 50.0, 50.0, 200.01, -45.0, 9, 99.0, 0),  # invalid speed: never paired
    (4, T("2025-10-16T13:59:59"), "A", 0.0, 2.0, 100.0, 20.0, None, 30.0, 0),  # pairs with row 2
    (5, T("2025-10-16T14:00:00"), "A", 0.0, 3.0, 21.0, 45.0, 1, None, 1),  # hop across the hour goes to 14:00
    (6, T("2025-10-16T14:30:00"), "A", 0.0, 4.0, 20.0, -45.0, 1, None, 0),  # speed exactly 20: no lane change
    (7, T("2025-10-16T13:10:00"), "B", 0.0, 2.0, 60.0, 30.0, 2, 6.0, 0),  # lane change after a ten-minute gap
    (8, T("2025-10-16T13:00:00"), "B", 0.0, 0.0, 30.0, 0.0, 2, 2.0, 1),
    (9, T("2025-10-16T13:00:01"), "B", None, 1.0, 30.0, 0.0, 2, 4.0, None),  # missing latitude zeroes two hops
    (10, T("2025-10-16T13:00:00"), "C", 0.0, 179.5, 50.0, 0.0, 1, 5.0, 1),  # tie broken by seq
    (11, T("2025-10-16T13:00:00"), "C", 0.0, -179.5, 10.0, 20.0, 1, 5.0, 1),  # across the antimeridian
    (12, T("2025-10-16T13:00:00"), "D", 0.0, 0.0, -0.01, 0.0, 1, 5.0, 1),  # speed below 0
    (13, T("2025-10-16T13:00:01"), "D", 0.0, 0.0, 50.0, 45.01, 1, 5.0, 1),  # steering above 45
    (14, T("2025-10-16T13:00:02"), "D", 0.0, 0.0, None, 0.0, 1, 5.0, 1),  # missing speed
    (15, T("2025-10-16T13:00:03"), "D", 0.0, 0.0, 50.0, float("nan"), 1, 5.0, 1),  # NaN steering
    (16, T("2025-10-16T13:00:00"), None, 0.0, 0.0, 50.0, 0.0, 1, 5.0, 1),  # missing vehicle
    (17, None, "A", 0.0, 9.0, 50.0, 0.0, 1, 5.0, 1),  # missing timestamp
]

EXPECTED = {
    ("A", "2025-10-16 13:00:00"): (100.0, 2 * ONE_DEGREE_KM, 10.0, 2 / 3, 0, 2, 20.0),
    ("A", "2025-10-16 14:00:00"): (20.5, 2 * ONE_DEGREE_KM, 0.0, 0.5, 1, 2, None),
    ("B", "2025-10-16 13:00:00"): (40.0, 0.0, 10.0, 0.5, 1, 3, 4.0),
    ("C", "2025-10-16 13:00:00"): (30.0, ONE_DEGREE_KM, 10.0, 1.0, 0, 2, 5.0),
}


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, READINGS_SCHEMA)


def _as_dict(df):
    out = {}
    for r in df.collect():
        out[(r.vehicle_id, r.hour.strftime("%Y-%m-%d %H:%M:%S"))] = tuple(r)[2:]
    return out


@pytest.mark.parametrize("block", ["minute", "hour"])
def test_hourly_rollup_rules(spark, readings, block):
    got = _as_dict(rollup.hourly_rollup(clean.clean_readings(readings), block=block))
    assert set(got) == set(EXPECTED)
    for key, values in EXPECTED.items():
        for g, e in zip(got[key], values):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6), (key, got[key], values)


def test_invalid_reasons(readings):
    reasons = {r.seq: r.reason for r in clean.invalid_readings(readings).collect()}
    assert reasons == {
        3: "speed_out_of_range",
        12: "speed_out_of_range",
        13: "steering_out_of_range",
        14: "speed_out_of_range",
        15: "steering_out_of_range",
        16: "missing_vehicle",
        17: "missing_timestamp",
    }


def test_pairs_and_flags(readings):
    rows = {r.seq: r for r in pairing.enrich(clean.clean_readings(readings)).collect()}
    assert rows[1].distance_km == 0.0 and rows[1].steering_diff is None and rows[1].lane_change == 0
    assert rows[2].steering_diff == 10.0 and rows[2].lane_change == 0
    assert rows[4].prev_longitude == 1.0 and rows[4].lane_change == 0
    assert rows[5].lane_change == 1 and rows[5].distance_km == pytest.approx(ONE_DEGREE_KM)
    assert rows[9].distance_km == 0.0 and rows[7].distance_km == 0.0 and rows[7].lane_change == 1
    assert rows[11].distance_km == pytest.approx(ONE_DEGREE_KM) and rows[11].lane_change == 0


def test_block_size_does_not_change_results(spark, odd):
    from fleetlens.plans.readings import clean_readings_table

    valid = clean_readings_table(spark, odd)
    cols = ["vehicle_id", "hour"]

    def rounded(df):
        return df.select(*cols, *[F.round(c, 6).alias(c) for c in df.columns if c not in cols])

    by_minute = rounded(rollup.hourly_rollup(valid, block="minute"))
    by_second = rounded(rollup.hourly_rollup(valid, block="second"))
    by_hour = rounded(rollup.hourly_rollup(valid, block="hour"))
    assert by_minute.exceptAll(by_hour).count() == 0 and by_hour.exceptAll(by_minute).count() == 0
    assert by_second.exceptAll(by_hour).count() == 0 and by_hour.exceptAll(by_second).count() == 0
    tracks_minute = pairing.track_positions(valid, block="minute").select("seq", "vehicle_id", "track_pos")
    tracks_day = pairing.track_positions(valid, block="day").select("seq", "vehicle_id", "track_pos")
    assert tracks_minute.exceptAll(tracks_day).count() == 0
