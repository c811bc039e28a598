"""Pairing each valid reading with the same vehicle's previous valid reading.

The previous reading is the one just before in the vehicle's order
(timestamp, then a tie-break column such as ``seq``), across any time gap.

A plain ``lag`` over ``Window.partitionBy("vehicle_id")`` sorts a vehicle's
whole history in one task, which fails when one vehicle holds a large share
of all rows. Instead the window runs per (vehicle, block), where a block is a
short time span (a minute by default), and the first reading of each block is
patched with the last reading of the vehicle's previous non-empty block. That
patch is computed on a table with one row per vehicle and block, whose size
grows with the fleet and the time span but not with the reading rate.

Plan shape: the readings are shuffled once, by (vehicle, block); the block
table is built from a map-side partial aggregate and shuffled by vehicle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.time import time_bucket

# Lane change: steering moved more than this many degrees since the previous reading ...
LANE_CHANGE_STEERING_DEG = 10.0
# ... while this reading is faster than this many km/h.
LANE_CHANGE_SPEED_KMH = 20.0

DEFAULT_ORDER = ("timestamp", "seq")
DEFAULT_BLOCK = "minute"

# Fields of the previous reading carried to the next one.
CARRIED = ("latitude", "longitude", "steering_angle")

BLOCK = "_block"
PREV = "_prev"


def _track_key(order: Sequence[str], fields: Sequence[str]) -> Column:
    """A struct that sorts in track order, carrying the given fields after the order keys."""
    return F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in fields])


def block_edges(
    valid: DataFrame,
    order: Sequence[str],
    block: str,
    with_counts: bool = False,
    carried: Sequence[str] = CARRIED,
) -> DataFrame:
    """One row per vehicle and block: the last reading of the vehicle's previous block.

    Columns: ``vehicle_id``, ``_block``, ``_carry`` (struct of the previous
    block's last reading, NULL for the vehicle's first block) and, when asked,
    ``_before`` (number of the vehicle's readings in earlier blocks).
    """
    aggs = [F.max(_track_key(order, carried)).alias("_last")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    per_block = valid.groupBy("vehicle_id", time_bucket(F.col("timestamp"), block).alias(BLOCK)).agg(*aggs)
    w = Window.partitionBy("vehicle_id").orderBy(BLOCK)
    cols = [F.col("vehicle_id"), F.col(BLOCK), F.lag("_last").over(w).alias("_carry")]
    if with_counts:
        before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
        cols.append(F.coalesce(before, F.lit(0)).alias("_before"))
    return per_block.select(*cols)


def with_previous(
    valid: DataFrame,
    order: Sequence[str] = DEFAULT_ORDER,
    block: str = DEFAULT_BLOCK,
    with_position: bool = False,
    carried: Sequence[str] = CARRIED,
) -> DataFrame:
    """Add ``_prev``, a struct with the previous reading's ``v_<column>`` for each
    carried column (by default ``v_latitude``, ``v_longitude`` and
    ``v_steering_angle``); NULL for a vehicle's first reading.

    With ``with_position``, also add ``track_pos``, the 1-based position of
    the reading in its vehicle's track.
    """
    order = list(order)
    blocked = valid.withColumn(BLOCK, time_bucket(F.col("timestamp"), block))
    w = Window.partitionBy("vehicle_id", BLOCK).orderBy(*order)
    prev_in_block = F.lag(F.struct(*[F.col(c).alias(f"v_{c}") for c in carried])).over(w)
    cols = {PREV: prev_in_block}
    if with_position:
        cols["_pos_in_block"] = F.row_number().over(w)
    paired = blocked.withColumns(cols)
    edges = block_edges(valid, order, block, with_counts=with_position, carried=carried)
    joined = paired.join(edges, ["vehicle_id", BLOCK], "left")
    carry = F.struct(*[F.col(f"_carry.v_{c}").alias(f"v_{c}") for c in carried])
    out = joined.withColumn(PREV, F.coalesce(F.col(PREV), F.when(F.col("_carry").isNotNull(), carry)))
    if with_position:
        out = out.withColumn("track_pos", (F.col("_before") + F.col("_pos_in_block")).cast("long"))
        out = out.drop("_pos_in_block", "_before")
    return out.drop("_carry", BLOCK)


def hop_km(prev: Column, lat: Column, lon: Column) -> Column:
    """Distance from the previous position; 0 for a first reading or a missing coordinate."""
    return F.coalesce(haversine_km(prev["v_latitude"], prev["v_longitude"], lat, lon), F.lit(0.0))


def steering_change(prev: Column, steering: Column) -> Column:
    """|steering - previous steering|; NULL for a vehicle's first reading."""
    return F.abs(steering - prev["v_steering_angle"])


def lane_change(steering_diff: Column, speed: Column) -> Column:
    """1 when steering moved more than 10 degrees while faster than 20 km/h, else 0.

    No time gap is checked, following the rollups' definition.
    """
    return F.when(
        (steering_diff > LANE_CHANGE_STEERING_DEG) & (speed > LANE_CHANGE_SPEED_KMH), F.lit(1)
    ).otherwise(F.lit(0))


def enrich(valid: DataFrame, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK) -> DataFrame:
    """Valid readings with ``distance_km``, ``steering_diff``, ``lane_change`` and the previous position."""
    paired = with_previous(valid, order, block)
    prev = F.col(PREV)
    diff = steering_change(prev, F.col("steering_angle"))
    return paired.select(
        *valid.columns,
        prev["v_latitude"].alias("prev_latitude"),
        prev["v_longitude"].alias("prev_longitude"),
        hop_km(prev, F.col("latitude"), F.col("longitude")).alias("distance_km"),
        diff.alias("steering_diff"),
        lane_change(diff, F.col("speed_kmh")).alias("lane_change"),
    )


def track_positions(
    valid: DataFrame, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK
) -> DataFrame:
    """Valid readings with ``track_pos``, their 1-based position in the vehicle's track."""
    return with_previous(valid, order, block, with_position=True).drop(PREV)
