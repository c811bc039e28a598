"""Per-vehicle time-bucket rollups of valid readings.

Seven measures per vehicle and bucket (day, hour or minute):

* ``avg_speed_kmh`` – unweighted mean speed;
* ``total_distance_km`` – sum of the hops that end in the bucket; a hop
  across a bucket edge belongs wholly to the later bucket;
* ``avg_steering_angle`` – signed mean, left and right cancelling;
* ``autopilot_usage`` – mean of the non-NULL autopilot codes as given, a
  share of readings (not of time, not a percentage);
* ``lane_changes`` – number of lane-change readings;
* ``camera_events`` – number of readings with a camera value (a count of
  readings, not a sum of detections);
* ``avg_radar_distance`` – mean radar range over readings that have one.

How it runs: readings are shuffled once by (vehicle, block) and each block's
hops are found with a ``lag`` window; the block's partial sums and its first
and last readings are aggregated in the same partitioning. The hop into each
block's first reading is then patched on the (much smaller) block table,
shuffled by vehicle, and blocks are summed into buckets without another
shuffle. No task ever holds one vehicle's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_km
from fleetlens.functions.time import bucket_micros, time_bucket
from fleetlens.operators.pairing import (
    BLOCK,
    DEFAULT_BLOCK,
    DEFAULT_ORDER,
    hop_km,
    lane_change,
    steering_change,
)
from fleetlens.schema import MEASURES

# Name of the bucket column for each supported grain.
BUCKET_COLUMN = {"day": "day", "hour": "hour", "minute": "window"}


def _check_grains(bucket: str, block: str) -> None:
    if bucket_micros(bucket) % bucket_micros(block) != 0:
        raise ValueError(f"bucket {bucket!r} must be a whole number of blocks {block!r}")


def block_partials(
    valid: DataFrame,
    order: Sequence[str] = DEFAULT_ORDER,
    block: str = DEFAULT_BLOCK,
    extra: dict[str, Column] | None = None,
    ordered: dict[str, Callable[[WindowSpec], Column]] | None = None,
) -> DataFrame:
    """Additive partial measures per vehicle and block, with the hops inside the block.

    Also carries the block's first and last readings (structs sorted in track
    order) so the hop across each block edge can be added afterwards.
    ``extra`` adds named aggregates over the block's readings. It may use the
    columns that ``ordered`` computes for each reading from the block's
    readings in track order.
    """
    order = list(order)
    w = Window.partitionBy("vehicle_id", BLOCK).orderBy(*order)
    lagged = F.lag(F.struct(*[F.col(c).alias(f"v_{c}") for c in ("latitude", "longitude", "steering_angle")])).over(w)
    prev = F.col("_prev")
    blocked = valid.withColumn(BLOCK, time_bucket(F.col("timestamp"), block)).withColumn("_prev", lagged)
    blocked = blocked.withColumns({name: column(w) for name, column in (ordered or {}).items()})
    rows = blocked.select(
        "vehicle_id",
        BLOCK,
        *order,
        "latitude",
        "longitude",
        "speed_kmh",
        "steering_angle",
        "autopilot_mode",
        "camera_detections",
        "radar_distance",
        hop_km(prev, F.col("latitude"), F.col("longitude")).alias("_hop"),
        lane_change(steering_change(prev, F.col("steering_angle")), F.col("speed_kmh")).alias("_lane"),
        *(ordered or {}),
    )
    first_key = F.struct(
        *[F.col(c) for c in order],
        F.col("latitude").alias("v_latitude"),
        F.col("longitude").alias("v_longitude"),
        F.col("steering_angle").alias("v_steering_angle"),
        F.col("speed_kmh").alias("v_speed_kmh"),
    )
    last_key = F.struct(
        *[F.col(c) for c in order],
        F.col("latitude").alias("v_latitude"),
        F.col("longitude").alias("v_longitude"),
        F.col("steering_angle").alias("v_steering_angle"),
    )
    return rows.groupBy("vehicle_id", BLOCK).agg(
        F.count("speed_kmh").alias("n"),
        F.sum("speed_kmh").alias("sum_speed"),
        F.sum("steering_angle").alias("sum_steering"),
        F.sum("autopilot_mode").alias("sum_autopilot"),
        F.count("autopilot_mode").alias("n_autopilot"),
        F.count("camera_detections").alias("camera_events"),
        F.sum("radar_distance").alias("sum_radar"),
        F.count("radar_distance").alias("n_radar"),
        F.sum("_hop").alias("distance_in"),
        F.sum("_lane").alias("lanes_in"),
        F.min(first_key).alias("first"),
        F.max(last_key).alias("last"),
        *[agg.alias(name) for name, agg in (extra or {}).items()],
    )


def patch_block_edges(partials: DataFrame, keep_carry: bool = False) -> DataFrame:
    """Add the hop and lane change from each block's predecessor into its first reading.

    With ``keep_carry`` the predecessor's last reading stays as ``_carry``,
    and what it adds as ``_edge_km`` and ``_edge_lane``.
    """
    w = Window.partitionBy("vehicle_id").orderBy(BLOCK)
    carry = F.lag("last").over(w)
    first = F.col("first")
    with_carry = partials.withColumn("_carry", carry)
    c = F.col("_carry")
    edge_hop = F.coalesce(
        haversine_km(c["v_latitude"], c["v_longitude"], first["v_latitude"], first["v_longitude"]), F.lit(0.0)
    )
    edge_lane = lane_change(F.abs(first["v_steering_angle"] - c["v_steering_angle"]), first["v_speed_kmh"])
    with_carry = with_carry.withColumns(
        {
            "distance": F.col("distance_in") + edge_hop,
            "lanes": F.col("lanes_in") + edge_lane,
            "_edge_km": edge_hop,
            "_edge_lane": edge_lane,
        }
    )
    return with_carry if keep_carry else with_carry.drop("_carry", "_edge_km", "_edge_lane")


def measures(sums: dict[str, Column]) -> list[Column]:
    """The seven output measures from the additive sums (means are NULL when nothing was counted)."""

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den)

    return [
        ratio(sums["sum_speed"], sums["n"]).alias("avg_speed_kmh"),
        sums["distance"].cast("double").alias("total_distance_km"),
        ratio(sums["sum_steering"], sums["n"]).alias("avg_steering_angle"),
        ratio(sums["sum_autopilot"], sums["n_autopilot"]).alias("autopilot_usage"),
        sums["lanes"].cast("long").alias("lane_changes"),
        sums["camera_events"].cast("long").alias("camera_events"),
        ratio(sums["sum_radar"], sums["n_radar"]).alias("avg_radar_distance"),
    ]


ADDITIVE = (
    "n",
    "sum_speed",
    "sum_steering",
    "sum_autopilot",
    "n_autopilot",
    "camera_events",
    "sum_radar",
    "n_radar",
    "distance",
    "lanes",
)


def rollup(
    valid: DataFrame,
    bucket: str = "hour",
    order: Sequence[str] = DEFAULT_ORDER,
    block: str = DEFAULT_BLOCK,
) -> DataFrame:
    """Roll valid readings up per vehicle and ``bucket`` ("day", "hour" or "minute").

    ``valid`` must already be cleaned (see ``clean_readings``). ``order``
    names the columns that order a vehicle's readings; ``block`` is the time
    span each window task sorts at most (a divisor of the bucket).
    Output columns: ``vehicle_id``, ``day``, ``hour`` or ``window``, then the seven
    measures. Results are not rounded and empty buckets have no row.
    """
    name = BUCKET_COLUMN[bucket]
    _check_grains(bucket, block)
    blocks = patch_block_edges(block_partials(valid, order, block))
    if bucket == block:
        keyed = blocks.withColumnRenamed(BLOCK, name)
        return keyed.select("vehicle_id", name, *measures({c: F.col(c) for c in ADDITIVE}))
    grouped = blocks.groupBy("vehicle_id", time_bucket(F.col(BLOCK), bucket).alias(name)).agg(
        *[F.sum(c).alias(c) for c in ADDITIVE]
    )
    return grouped.select("vehicle_id", name, *measures({c: F.col(c) for c in ADDITIVE}))


def hourly_rollup(valid: DataFrame, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK) -> DataFrame:
    """Per vehicle and UTC hour: the seven measures."""
    return rollup(valid, "hour", order, block)


def minute_rollup(valid: DataFrame, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK) -> DataFrame:
    """Per vehicle and UTC minute: the seven measures; the bucket column is ``window``."""
    return rollup(valid, "minute", order, block)


def hourly_from_minutes(minutes: DataFrame) -> DataFrame:
    """Roll a minute rollup up to hours for the additive measures.

    Gives distance, lane changes and camera readings per vehicle and hour,
    plus the number of minute rows, without rereading readings. Means are not
    derived, since minute rows carry no reading counts.
    """
    return minutes.groupBy("vehicle_id", time_bucket(F.col("window"), "hour").alias("hour")).agg(
        F.sum("total_distance_km").alias("total_distance_km"),
        F.sum("lane_changes").cast("long").alias("lane_changes"),
        F.sum("camera_events").cast("long").alias("camera_events"),
        F.count(F.lit(1)).alias("minutes"),
    )


def order_free_rollup(valid: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per vehicle and ``bucket``, the measures that do not depend on the readings' order.

    Summed straight to the bucket: one exchange of one row per vehicle and
    bucket from each task, instead of pairing the readings first.
    """
    sums = {
        "n": F.count("speed_kmh"),
        "sum_speed": F.sum("speed_kmh"),
        "sum_steering": F.sum("steering_angle"),
        "sum_autopilot": F.sum("autopilot_mode"),
        "n_autopilot": F.count("autopilot_mode"),
        "camera_events": F.count("camera_detections"),
        "sum_radar": F.sum("radar_distance"),
        "n_radar": F.count("radar_distance"),
    }
    name = BUCKET_COLUMN[bucket]
    buckets = valid.groupBy("vehicle_id", time_bucket(F.col("timestamp"), bucket).alias(name)).agg(
        *[total.alias(column) for column, total in sums.items()]
    )
    unused = {"distance": F.lit(None), "lanes": F.lit(None)}
    rolled = buckets.select("vehicle_id", name, *measures({column: F.col(column) for column in sums} | unused))
    return rolled.drop("total_distance_km", "lane_changes")


def measure(rolled: DataFrame, name: str) -> DataFrame:
    """One measure of a rollup with its keys."""
    if name not in MEASURES:
        raise ValueError(f"unknown measure {name!r}")
    bucket = "hour" if "hour" in rolled.columns else "window"
    return rolled.select("vehicle_id", bucket, name)


def daily_efficiency(valid: DataFrame, order: Sequence[str] = DEFAULT_ORDER, block: str = DEFAULT_BLOCK) -> DataFrame:
    """Per vehicle and UTC day: how the vehicle drove, for fleet comparisons.

    Columns: ``total_distance_km`` and ``lane_changes`` (as in the rollups),
    ``lane_changes_per_100km`` (NULL when no distance was driven),
    ``moving_share`` (share of readings faster than 0 km/h) and
    ``autopilot_while_moving`` (mean autopilot code over moving readings that
    have one). Built on the rollups' per-minute blocks, so the readings are
    shuffled once.
    """
    moving = F.col("speed_kmh") > 0
    partials = block_partials(
        valid,
        order,
        block,
        extra={
            "_n_moving": F.count(F.when(moving, F.lit(1))),
            "_sum_autopilot_moving": F.sum(F.when(moving, F.col("autopilot_mode"))),
            "_n_autopilot_moving": F.count(F.when(moving, F.col("autopilot_mode"))),
        },
    )
    blocks = patch_block_edges(partials)
    sums = ("n", "distance", "lanes", "_n_moving", "_sum_autopilot_moving", "_n_autopilot_moving")
    days = blocks.groupBy("vehicle_id", time_bucket(F.col(BLOCK), "day").alias("day")).agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    return days.select(
        "vehicle_id",
        "day",
        F.col("distance").alias("total_distance_km"),
        F.col("lanes").cast("long").alias("lane_changes"),
        F.when(F.col("distance") > 0, F.col("lanes") / F.col("distance") * 100.0).alias("lane_changes_per_100km"),
        (F.col("_n_moving") / F.col("n")).alias("moving_share"),
        F.when(
            F.col("_n_autopilot_moving") > 0, F.col("_sum_autopilot_moving") / F.col("_n_autopilot_moving")
        ).alias("autopilot_while_moving"),
    )
