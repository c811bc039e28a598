"""Export jobs: the hourly rollup written as Parquet and read back.

Each job writes to a new folder of its own under the session's checkpoint
folder unless given a location, and returns what it reads back from there.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.readings import HOURLY_ROLLUP_SQL, hourly_rollup_table
from fleetlens.session import scratch_path
from fleetlens.sinks import exports
from fleetlens.schema import HOURLY_SCHEMA


def parquet_export_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the hourly rollup at ``target`` (replacing it) and read it back."""
    target = target or scratch_path(spark, "parquet-export")
    exports.export_parquet(hourly_rollup_table(spark, data_dir), target)
    return spark.read.schema(HOURLY_SCHEMA).parquet(target)


def dated_parquet_export_table(
    spark: SparkSession, data_dir: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """File the rollup under ``<root>/telemetry/<run_date>/processed.parquet``; read back all dates.

    ``run_date`` is the scheduled date of the run (default: today in UTC),
    not an event date.
    """
    root = root or scratch_path(spark, "dated-export")
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    exports.export_for_run_date(hourly_rollup_table(spark, data_dir), root, run_date)
    return exports.read_run_date_exports(spark, root)


def event_date_export_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the rollup partitioned by the UTC date of each hour; read the dataset back."""
    root = root or os.path.join(scratch_path(spark, "event-date-export"), "rollup")
    exports.export_by_event_date(hourly_rollup_table(spark, data_dir), root)
    return exports.read_event_date_exports(spark, root)


PARQUET_EXPORT_SQL = HOURLY_ROLLUP_SQL

EVENT_DATE_EXPORT_SQL = f"""
SELECT *, CAST("hour" AT TIME ZONE 'UTC' AS DATE) AS event_date FROM ({HOURLY_ROLLUP_SQL})
"""
