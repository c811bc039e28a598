"""Parquet exports of the hourly rollup.

* :func:`export_parquet` writes one dataset at a location, replacing it.
* :func:`export_for_run_date` files a run's output under
  ``<root>/telemetry/<run date>/processed.parquet`` so that a rerun replaces
  only that date's export.
* :func:`export_by_event_date` partitions rows by the UTC date of their hour
  and replaces only the dates a run produces (dynamic partition overwrite),
  so a backfill touches nothing else.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.time import utc_date
from fleetlens.schema import HOURLY_COLUMNS, HOURLY_SCHEMA

EXPORT_NAME = "processed.parquet"


def export_parquet(rollup: DataFrame, target: str) -> None:
    """Write the rollup as a Parquet dataset at ``target``, replacing what was there."""
    rollup.select(*HOURLY_COLUMNS).write.mode("overwrite").parquet(target)


def run_date_path(root: str, run_date: dt.date) -> str:
    return os.path.join(root, "telemetry", run_date.isoformat(), EXPORT_NAME)


def export_for_run_date(rollup: DataFrame, root: str, run_date: dt.date) -> str:
    """Write a run's rollup under its run date; other dates stay. Returns the folder written."""
    target = run_date_path(root, run_date)
    export_parquet(rollup, target)
    return target


def read_run_date_exports(spark: SparkSession, root: str) -> DataFrame:
    """Everything exported under ``root``, with ``run_date`` taken from each folder name."""
    pattern = os.path.join(root, "telemetry", "*", EXPORT_NAME)
    df = spark.read.schema(HOURLY_SCHEMA).parquet(pattern)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/telemetry/(\d{4}-\d{2}-\d{2})/" + EXPORT_NAME, 1)
    return df.select(F.to_date(folder).alias("run_date"), *HOURLY_COLUMNS)


EVENT_DATE_SCHEMA = T.StructType(HOURLY_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def export_by_event_date(rollup: DataFrame, root: str) -> None:
    """Write rows partitioned by ``event_date`` (UTC date of ``hour``), replacing only those dates.

    Rows are clustered by date before the write (a rebalance, which adaptive
    execution splits when one date is much larger than the rest) so each date
    is written by few tasks instead of every task opening a file per date.
    """
    dated = rollup.select(*HOURLY_COLUMNS).withColumn("event_date", utc_date(F.col("hour")))
    (
        dated.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(root)
    )


def read_event_date_exports(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EVENT_DATE_SCHEMA).parquet(root).select(*HOURLY_COLUMNS, "event_date")
