"""Maintenance of the stored rollup table: rerun copies and late-arriving readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.values import nan_to_null
from fleetlens.operators.pairing import DEFAULT_BLOCK, DEFAULT_ORDER
from fleetlens.operators.refresh import altered_rollup
from fleetlens.schema import HOURLY_COLUMNS

#: Stored measures that differ by no more than this from the expected ones are right.
TOLERANCE = 0.000001


def rerun_duplicates(stored: DataFrame) -> DataFrame:
    """One row per distinct stored row with its number of ``copies`` and a ``conflict`` flag.

    Rows are compared on all nine columns, NULL equal to NULL. ``conflict``
    is true when another distinct row has the same (vehicle_id, hour), i.e.
    reruns over a changed export left disagreeing values. The copies sum to
    the table's row count.
    """
    distinct_rows = stored.groupBy(*HOURLY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = Window.partitionBy("vehicle_id", "hour")
    return distinct_rows.withColumn("conflict", F.count(F.lit(1)).over(per_key) > 1)


def refreshed_rows(
    valid: DataFrame,
    cutoff: int,
    order: Sequence[str] = DEFAULT_ORDER,
    block: str = DEFAULT_BLOCK,
) -> DataFrame:
    """Hourly rollup rows (over all readings) of every key that readings with seq > ``cutoff`` change.

    Putting these rows in place of their keys in a rollup built from readings
    with seq <= cutoff gives the rollup of all readings.
    """
    return altered_rollup(valid, F.col("seq") > cutoff, "hour", order, block)


def _agree(stored: Column, expected: Column) -> Column:
    """Both measures are missing (NULL or NaN), or they differ by at most the tolerance."""
    stored, expected = (nan_to_null(c.cast("double")) for c in (stored, expected))
    return F.coalesce(F.abs(stored - expected) <= TOLERANCE, stored.isNull() & expected.isNull())


def rollup_audit(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per (vehicle_id, hour) of either table: how many rows are stored, how many of them match, and a ``status``.

    The status is the first that applies: ``missing`` (nothing stored),
    ``no_readings`` (nothing expected), ``wrong`` (a stored row differs),
    ``repeated`` (several rows, all matching) or ``right``. Equal stored rows
    are counted before the join, so that reruns do not multiply its work.
    """
    key = ["vehicle_id", "hour"]
    measures = [c for c in HOURLY_COLUMNS if c not in key]
    copies = stored.groupBy(*HOURLY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    wanted = expected.select(*key, F.struct(*measures).alias("_expected"))
    match = F.col("_expected").isNotNull()
    for measure in measures:
        match &= _agree(F.col(measure), F.col("_expected")[measure])
    keys = copies.join(wanted, key, "full_outer").groupBy(*key).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum(F.when(match, F.col("_copies"))), F.lit(0)).alias("matching_rows"),
        F.max(F.col("_expected").isNotNull()).alias("_has_readings"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(~F.col("_has_readings"), "no_readings")
        .when(F.col("matching_rows") < F.col("stored_rows"), "wrong")
        .when(F.col("stored_rows") > 1, "repeated")
        .otherwise("right")
    )
    return keys.select(*key, "stored_rows", "matching_rows", status.alias("status"))
