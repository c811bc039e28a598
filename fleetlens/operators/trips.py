"""Trips, and the moments at which autopilot was switched off during them.

A trip is a longest run of a vehicle's consecutive valid readings, each at
most a gap (five minutes by default) after the one before. A disengagement is
a reading with autopilot off whose nearest earlier reading of known mode in
the same trip has it on; modes other than 1 (on) and 0 (off) are unknown.

Both are found as the rollups are: readings are shuffled once by (vehicle,
block), and what crosses the blocks' edges is settled on a table with one row
per vehicle and block. As a block is no longer than the gap, a trip never ends
inside one. No task holds a vehicle's readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.time import bucket_micros, time_bucket, utc_date
from fleetlens.operators.pairing import BLOCK, DEFAULT_BLOCK, DEFAULT_ORDER
from fleetlens.operators.rollup import block_partials, patch_block_edges

TRIP_GAP_SECONDS = 300

AUTOPILOT_ON, AUTOPILOT_OFF = 1, 0

_EARLIER = (Window.unboundedPreceding, -1)


def failed_fix(latitude: Column, longitude: Column) -> Column:
    """True for a position at exactly (0, 0), which receivers report without a fix."""
    return F.coalesce((latitude == 0) & (longitude == 0), F.lit(False))


def without_failed_fixes(readings: DataFrame) -> DataFrame:
    """Readings with both coordinates missing where the position is a failed fix."""
    fixed = ~failed_fix(F.col("latitude"), F.col("longitude"))
    return readings.withColumns({c: F.when(fixed, F.col(c)) for c in ("latitude", "longitude")})


def _known_mode() -> Column:
    mode = F.col("autopilot_mode")
    return F.when(mode.isin(AUTOPILOT_ON, AUTOPILOT_OFF), mode)


def _mode_before(readings_in_order: WindowSpec, mode: Column | None = None) -> Column:
    """The mode of the nearest earlier reading that has a known one."""
    return F.last(_known_mode() if mode is None else mode, ignorenulls=True).over(readings_in_order.rowsBetween(*_EARLIER))


def _switched_off(mode: str = "autopilot_mode") -> Column:
    return F.coalesce((F.col(mode) == AUTOPILOT_OFF) & (F.col("_mode_before") == AUTOPILOT_ON), F.lit(False))


def _check_gap(gap_seconds: int, block: str) -> None:
    if gap_seconds * 1_000_000 < bucket_micros(block):
        raise ValueError(f"a gap of {gap_seconds} s needs blocks shorter than a {block}")


def _number_trips(blocks: DataFrame, gap_seconds: int, first: Column, carry: Column) -> DataFrame:
    """Add ``_opens`` (the block starts a trip) and ``trip_no`` to a table with one row per vehicle and block."""
    pause = F.unix_micros(first["timestamp"]) - F.unix_micros(carry["timestamp"])
    opens = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True))
    in_order = Window.partitionBy("vehicle_id").orderBy(BLOCK)
    return blocks.withColumn("_opens", opens).withColumn("trip_no", F.sum(F.col("_opens").cast("long")).over(in_order))


def _off_at_edge(first_known: Column, last_known: Column) -> Column:
    """True when the block's first known mode is off and the same trip's last known one before the block is on."""
    in_order = Window.partitionBy("vehicle_id").orderBy(BLOCK)
    known = F.when(last_known.isNotNull(), F.struct("trip_no", last_known["mode"].alias("mode")))
    before = F.last(known, ignorenulls=True).over(in_order.rowsBetween(*_EARLIER))
    off = (first_known["mode"] == AUTOPILOT_OFF) & (before["mode"] == AUTOPILOT_ON)
    return F.coalesce(off & (before["trip_no"] == F.col("trip_no")), F.lit(False))


def _known(order: Sequence[str], mode: Column, *payload: str) -> Column:
    """A reading of known mode as a struct that sorts in track order; NULL for other readings."""
    return F.when(mode.isNotNull(), F.struct(*order, *payload, mode.alias("mode")))


def trip_blocks(
    valid: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """One row per vehicle and block: its trip, and its share of the trip's measures.

    ``km``, ``autopilot_km``, ``lanes`` and ``switched_off`` include what the
    step from the vehicle's previous reading adds, unless a trip starts here.
    """
    _check_gap(gap_seconds, block)
    order = list(order)
    on = F.col("autopilot_mode") == AUTOPILOT_ON
    partials = block_partials(
        without_failed_fixes(valid),
        order,
        block,
        ordered={"_mode_before": _mode_before},
        extra={
            "max_speed": F.max("speed_kmh"),
            "_on_km": F.sum(F.when(on, F.col("_hop")).otherwise(0.0)),
            "_off": F.count(F.when(_switched_off(), 1)),
            "_first_mode": F.min(F.struct(*order, F.col("autopilot_mode").alias("mode"))),
            "_first_known": F.min(_known(order, _known_mode())),
            "_last_known": F.max(_known(order, _known_mode())),
        },
    )
    blocks = patch_block_edges(partials, keep_carry=True)
    blocks = _number_trips(blocks, gap_seconds, F.col("first"), F.col("_carry"))
    step_km = F.when(F.col("_opens"), 0.0).otherwise(F.col("_edge_km"))
    first_on = F.coalesce(F.col("_first_mode")["mode"] == AUTOPILOT_ON, F.lit(False))
    return blocks.select(
        "vehicle_id",
        BLOCK,
        "trip_no",
        "first",
        "last",
        "n",
        "max_speed",
        "sum_autopilot",
        "n_autopilot",
        (F.col("distance_in") + step_km).alias("km"),
        (F.col("_on_km") + F.when(first_on, step_km).otherwise(0.0)).alias("autopilot_km"),
        (F.col("lanes_in") + F.when(F.col("_opens"), 0).otherwise(F.col("_edge_lane"))).alias("lanes"),
        (F.col("_off") + _off_at_edge(F.col("_first_known"), F.col("_last_known")).cast("long")).alias("switched_off"),
    )


def trip_report(
    valid: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """One row per trip: when and where it started and ended, and what was driven.

    ``trip_no`` counts a vehicle's trips from 1. ``readings`` counts repeats
    too. Positions are NULL where missing or a failed fix; distances skip them.
    """
    trips = trip_blocks(valid, gap_seconds, order, block).groupBy("vehicle_id", "trip_no").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("readings"),
        F.sum("km").alias("distance_km"),
        F.max("max_speed").alias("max_speed_kmh"),
        F.sum("lanes").alias("lane_changes"),
        F.sum("sum_autopilot").alias("_autopilot"),
        F.sum("n_autopilot").alias("_known"),
    )
    first, last = F.col("first"), F.col("last")
    return trips.select(
        "vehicle_id",
        "trip_no",
        first["timestamp"].alias("start_time"),
        last["timestamp"].alias("end_time"),
        first["v_latitude"].alias("start_latitude"),
        first["v_longitude"].alias("start_longitude"),
        last["v_latitude"].alias("end_latitude"),
        last["v_longitude"].alias("end_longitude"),
        "readings",
        "distance_km",
        "max_speed_kmh",
        "lane_changes",
        F.when(F.col("_known") > 0, F.col("_autopilot") / F.col("_known")).alias("autopilot_usage"),
    )


def disengagement_report(
    valid: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """Per vehicle and UTC month: distance, distance on autopilot, and how often autopilot was switched off.

    Each reading counts in the month of its own time, with the distance from
    the reading before it in its trip. ``km_per_disengagement`` is NULL for a
    month without any.
    """
    blocks = trip_blocks(valid, gap_seconds, order, block)
    months = blocks.groupBy("vehicle_id", F.trunc(utc_date(F.col(BLOCK)), "month").alias("month")).agg(
        F.sum("km").alias("distance_km"),
        F.sum("autopilot_km").alias("autopilot_km"),
        F.sum("switched_off").alias("disengagements"),
    )
    per_one = F.when(F.col("disengagements") > 0, F.col("autopilot_km") / F.col("disengagements"))
    return months.withColumn("km_per_disengagement", per_one)


def disengagements(
    valid: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """The readings at which autopilot was switched off: ``vehicle_id``, the order columns and the position.

    Of a reading's exact repeats, one is returned.
    """
    _check_gap(gap_seconds, block)
    order = list(order)
    place = ("latitude", "longitude")
    in_order = Window.partitionBy("vehicle_id", BLOCK).orderBy(*order)
    mode = F.col("_mode")
    # Both uses below need the same columns, so that they share one shuffle of the readings.
    blocked = valid.select(
        "vehicle_id", *order, *place, _known_mode().alias("_mode"), time_bucket(F.col("timestamp"), block).alias(BLOCK)
    )
    readings = blocked.withColumn("_mode_before", _mode_before(in_order, mode))
    inside = readings.where(_switched_off("_mode")).select("vehicle_id", *order, *place)

    edges = blocked.groupBy("vehicle_id", BLOCK).agg(
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
        F.min(_known(order, mode, *place)).alias("_first_known"),
        F.max(_known(order, mode, *place)).alias("_last_known"),
    )
    edges = edges.withColumn("_carry", F.lag("_last").over(Window.partitionBy("vehicle_id").orderBy(BLOCK)))
    edges = _number_trips(edges, gap_seconds, F.col("_first"), F.col("_carry"))
    edges = edges.withColumn("_at_edge", _off_at_edge(F.col("_first_known"), F.col("_last_known"))).where("_at_edge")
    return inside.unionByName(edges.select("vehicle_id", *[F.col("_first_known")[c].alias(c) for c in (*order, *place)]))


# Cells of the map are this many to a degree.
CELLS_PER_DEGREE = 100


def autopilot_map(
    valid: DataFrame, gap_seconds: int = TRIP_GAP_SECONDS, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """Where the fleet has driven, and where autopilot was switched off, in cells of 0.01 by 0.01 degrees.

    Only readings with a position on the globe, (0, 0) excepted, are placed.
    Readings are counted per cell and vehicle first, in the tasks that read
    them, so a cell with most of the fleet's readings costs no more than others.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = lat.between(-90, 90) & lon.between(-180, 180) & ~failed_fix(lat, lon)
    cell = [F.floor(c * F.lit(float(CELLS_PER_DEGREE))).cast("long").alias(name) for c, name in ((lat, "lat_cell"), (lon, "lon_cell"))]
    on = F.coalesce(F.col("autopilot_mode") == AUTOPILOT_ON, F.lit(False)).cast("long")
    driven = valid.where(placed).select("vehicle_id", *cell, F.lit(1).alias("readings"), on.alias("on"), F.lit(0).alias("off"))
    off = disengagements(valid, gap_seconds, order, block).where(placed)
    off = off.select("vehicle_id", *cell, F.lit(0).alias("readings"), F.lit(0).alias("on"), F.lit(1).alias("off"))
    counts = driven.unionByName(off).groupBy("lat_cell", "lon_cell", "vehicle_id").agg(
        *[F.sum(c).alias(c) for c in ("readings", "on", "off")]
    )
    return counts.groupBy("lat_cell", "lon_cell").agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("on").alias("autopilot_readings"),
        F.sum("off").alias("disengagements"),
    )


def _number_runs(events: DataFrame, apart_micros: int, order: Sequence[str], name: str, block: str = "day") -> DataFrame:
    """Number each vehicle's runs of events that lie at most ``apart_micros`` apart, from 1.

    Runs are numbered within each (vehicle, block), then shifted by the
    number of runs before the block.
    """
    micros = F.unix_micros("timestamp")
    blocked = events.withColumn(BLOCK, time_bucket(F.col("timestamp"), block))
    in_order = Window.partitionBy("vehicle_id", BLOCK).orderBy(*order)
    breaks = F.coalesce(micros - F.lag(micros).over(in_order) > apart_micros, F.lit(False)).cast("long")
    inner = blocked.withColumn("_break", breaks).withColumn("_inner", F.sum("_break").over(in_order))
    blocks = inner.groupBy("vehicle_id", BLOCK).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last"), F.sum("_break").alias("_breaks")
    )
    by_block = Window.partitionBy("vehicle_id").orderBy(BLOCK)
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(by_block) > apart_micros, F.lit(True)).cast("long")
    blocks = blocks.withColumn("_opens", opens)
    earlier = F.coalesce(F.sum("_breaks").over(by_block.rowsBetween(*_EARLIER)), F.lit(0))
    blocks = blocks.select("vehicle_id", BLOCK, (earlier + F.sum("_opens").over(by_block)).alias("_start"))
    numbered = inner.join(blocks, ["vehicle_id", BLOCK]).withColumn(name, F.col("_start") + F.col("_inner"))
    return numbered.drop("_break", "_inner", "_start", BLOCK)


def disengagement_scenes(
    readings: DataFrame, off: DataFrame, before_seconds: int = 30, after_seconds: int = 10, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """All readings, valid or not, around the moments at which autopilot was switched off.

    ``off`` holds those moments (see :func:`disengagements`). Spans of a
    vehicle that overlap form one scene, numbered from 1 per vehicle. Readings
    find their scene by (vehicle, block), so a busy vehicle is spread over
    tasks. Repeated readings stay repeated; one of them is marked as the
    disengagement.
    """
    width = bucket_micros(block)
    before, after = before_seconds * 1_000_000, after_seconds * 1_000_000
    moments = off.select("vehicle_id", "timestamp", "seq")
    runs = _number_runs(moments, before + after, ("timestamp", "seq"), "scene_no")
    micros = F.unix_micros("timestamp")
    scenes = runs.groupBy("vehicle_id", "scene_no").agg((F.min(micros) - before).alias("_from"), (F.max(micros) + after).alias("_to"))
    start = F.col("_from") - F.pmod("_from", F.lit(width))
    scenes = scenes.withColumn(BLOCK, F.explode(F.sequence(start, F.col("_to"), F.lit(width))))

    blocked = readings.where(F.col("vehicle_id").isNotNull()).withColumn(BLOCK, micros - F.pmod(micros, F.lit(width)))
    shown = blocked.join(scenes, ["vehicle_id", BLOCK]).where(micros.between(F.col("_from"), F.col("_to")))
    key = ["vehicle_id", "timestamp", "seq"]
    shown = shown.join(moments.withColumn("_off", F.lit(True)), key, "left")
    # A repeat that is not valid cannot be told apart by its key, but repeats are equal in every column.
    first = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))) == 1
    return shown.withColumn("disengagement", F.coalesce(F.col("_off") & first, F.lit(False))).select(
        "vehicle_id", "scene_no", *[c for c in readings.columns if c != "vehicle_id"], "disengagement"
    )
