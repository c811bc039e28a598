"""The rollups and pairing against a direct, row-by-row Python reading of the rules.

Readings are drawn at random (seeded) and crowded onto minute and hour edges,
with tied timestamps, exact repeats, missing and NaN values and out-of-range
speed and steering, so that pairing across block edges is exercised. All rows
are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from fleetlens.operators import clean, pairing, rollup
from fleetlens.schema import READINGS_SCHEMA

BASE = dt.datetime(2025, 3, 3, 10, 58, 0)


def _draw(seed: int, n: int = 400) -> list[tuple]:
    rnd = random.Random(seed)

    def maybe(value, p_null=0.05, p_nan=0.0):
        r = rnd.random()
        if r < p_null:
            return None
        if r < p_null + p_nan:
            return float("nan")
        return value

    rows = []
    for seq in range(1, n + 1):
        # Offsets cluster around the minute and hour edges of a few minutes.
        ts = BASE + dt.timedelta(seconds=rnd.choice([0, 1, 59, 60, 61, 119, 120, 121, 179, 180, 3600 - 62]) + rnd.choice([0, 0, 0.5]))
        ts = maybe(ts, 0.02)
        row = (
            seq,
            ts,
            maybe(rnd.choice(["V1", "V2", "v1", "V3"]), 0.02),
            maybe(rnd.uniform(-1, 1), 0.05, 0.05),
            maybe(rnd.uniform(-1, 1), 0.05, 0.05),
            maybe(rnd.choice([0.0, 20.0, 25.0, 200.0, 200.5, -1.0, rnd.uniform(0, 120)]), 0.03, 0.02),
            maybe(rnd.choice([-45.0, 45.0, 0.0, 12.0, -15.0, 46.0, rnd.uniform(-45, 45)]), 0.03, 0.02),
            maybe(rnd.randint(0, 9), 0.1),
            maybe(rnd.uniform(2, 100), 0.1, 0.1),
            maybe(rnd.choice([0, 1, 2]), 0.1),
        )
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)  # an exact repeat, same seq
    return rows


def _missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def _valid(r) -> bool:
    speed, steer = r[5], r[6]
    return (
        r[1] is not None and r[2] is not None and not _missing(speed) and not _missing(steer)
        and 0 <= speed <= 200 and -45 <= steer <= 45
    )


def _hop(a, b) -> float:
    lat1, lon1, lat2, lon2 = a[3], a[4], b[3], b[4]
    if any(_missing(x) for x in (lat1, lon1, lat2, lon2)):
        return 0.0
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    if not 0 <= h <= 1:
        return 0.0
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _brute_hourly(rows):
    by_vehicle = defaultdict(list)
    for r in rows:
        if _valid(r):
            by_vehicle[r[2]].append(r)
    out = {}
    for v, rs in by_vehicle.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        prev = None
        for r in rs:
            dist = _hop(prev, r) if prev else 0.0
            lane = 1 if prev and abs(r[6] - prev[6]) > 10 and r[5] > 20 else 0
            hour = r[1].replace(minute=0, second=0, microsecond=0)
            acc = out.setdefault((v, hour), {"speed": [], "steer": [], "auto": [], "cam": 0, "radar": [], "dist": 0.0, "lanes": 0})
            acc["speed"].append(r[5])
            acc["steer"].append(r[6])
            if r[9] is not None:
                acc["auto"].append(r[9])
            acc["cam"] += r[7] is not None
            if not _missing(r[8]):
                acc["radar"].append(r[8])
            acc["dist"] += dist
            acc["lanes"] += lane
            prev = r

    def mean(xs):
        return sum(xs) / len(xs) if xs else None

    return {
        k: (mean(a["speed"]), a["dist"], mean(a["steer"]), mean(a["auto"]), a["lanes"], a["cam"], mean(a["radar"]))
        for k, a in out.items()
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hourly_rollup_equals_brute_force(spark, seed):
    rows = _draw(seed)
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = {(r.vehicle_id, r.hour): tuple(r)[2:] for r in rollup.hourly_rollup(clean.clean_readings(df)).collect()}
    want = _brute_hourly(rows)
    assert set(got) == set(want)
    for key, values in want.items():
        for g, w in zip(got[key], values):
            assert (g is None and w is None) or g == pytest.approx(w, rel=1e-9, abs=1e-9), (key, got[key], values)


@pytest.mark.parametrize("seed", [4, 5])
def test_track_positions_equal_brute_force(spark, seed):
    rows = _draw(seed)
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    got = sorted((r.vehicle_id, r.track_pos, r.seq) for r in pairing.track_positions(clean.clean_readings(df)).collect())
    want = []
    by_vehicle = defaultdict(list)
    for r in rows:
        if _valid(r):
            by_vehicle[r[2]].append(r)
    for v, rs in by_vehicle.items():
        rs.sort(key=lambda r: (r[1], r[0]))
        want += [(v, i + 1, r[0]) for i, r in enumerate(rs)]
    assert got == sorted(want)
