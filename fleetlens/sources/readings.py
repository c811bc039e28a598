"""Typed readings stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import READING_COLUMNS, READINGS_SCHEMA


def table_path(data_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``readings`` table, projected and cast to the reading schema.

    Only the ten reading columns are selected, so the scan reads nothing else.
    """
    df = read_table(spark, data_dir, "readings")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA.fields])


__all__ = ["READING_COLUMNS", "read_readings", "read_table", "table_path"]
