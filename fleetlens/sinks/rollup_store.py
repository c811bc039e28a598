"""The table of hourly rollups (``autonomous_telemetry``) in a database or as Parquet.

Two ways to add a run's rollup:

* :meth:`RollupStore.append` adds the rows as they are, with no key and no
  merge. Rerunning a day therefore duplicates its rows, exactly as the
  scheduled job has always done.
* :func:`upsert_rollup` replaces every stored copy of each (vehicle_id, hour)
  the new rollup covers and keeps all other rows as they were, so reruns
  replace rather than duplicate.

Spark's JDBC writer commits per partition, so a failed append can leave part
of its rows behind; ``num_partitions`` bounds the number of connections.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from fleetlens.functions.time import utc_date
from fleetlens.schema import HOURLY_COLUMNS, HOURLY_SCHEMA, ROLLUP_TABLE

ROLLUP_KEY = ("vehicle_id", "hour")


class RollupStore:
    """Where hourly rollups are kept. Subclasses implement read, append and replace."""

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def append(self, rows: DataFrame) -> None:
        raise NotImplementedError

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole content of the table with ``rows``."""
        raise NotImplementedError


def utc_wall_clock(rows: DataFrame) -> DataFrame:
    """Rollup rows with ``hour`` as a UTC time without a zone, whatever the session's zone."""
    since_epoch = "make_dt_interval(0, 0, 0, cast(unix_micros(hour) / 1000000 AS decimal(18, 6)))"
    return rows.withColumn("hour", F.expr(f"timestamp_ntz'1970-01-01' + {since_epoch}"))


def from_utc_wall_clock(rows: DataFrame) -> DataFrame:
    """The reverse of :func:`utc_wall_clock`; hours that have a zone stay as they are."""
    if not isinstance(rows.schema["hour"].dataType, TimestampNTZType):
        return rows
    parts = ", ".join(f"extract({unit} FROM hour)" for unit in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND"))
    return rows.withColumn("hour", F.expr(f"make_timestamp({parts}, 'UTC')"))


@dataclass(frozen=True)
class JdbcRollupStore(RollupStore):
    """A database table reached through Spark's JDBC data source.

    ``properties`` holds ``user``, ``password`` and ``driver``; credentials
    come from the caller, never from this code. ``hour`` is written as a
    timestamp without zone so that databases which distinguish the two keep
    the UTC wall-clock value.
    """

    url: str
    table: str = ROLLUP_TABLE
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    create_column_types: str = "vehicle_id VARCHAR(255)"

    def _writer(self, rows: DataFrame, mode: str):
        out = utc_wall_clock(rows.select(*HOURLY_COLUMNS)).coalesce(self.num_partitions)
        return (
            out.write.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.table)
            .option("createTableColumnTypes", self.create_column_types)
            .options(**self.properties)
            .mode(mode)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table).option("preferTimestampNTZ", "true")
        df = from_utc_wall_clock(df.options(**self.properties).load())
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HOURLY_SCHEMA.fields])

    def append(self, rows: DataFrame) -> None:
        self._writer(rows, "append").save()

    def replace(self, rows: DataFrame) -> None:
        # Truncate keeps the table definition, grants and indexes.
        self._writer(rows, "overwrite").option("truncate", "true").save()


@dataclass(frozen=True)
class ParquetRollupStore(RollupStore):
    """The rollup table as a Parquet dataset on any Hadoop file system.

    With ``by_event_date`` the table is partitioned by the UTC date of
    ``hour``; a merge then reads only the dates its rollup touches and
    rewrites only those partitions, so its cost follows the run, not the
    table's history. Replacing files on a file system is not atomic: a write
    that fails half way leaves the affected folders incomplete, so keep
    ``by_event_date`` on (a failed run then touches only its own dates) or
    use a table format with atomic commits for stronger guarantees.
    """

    path: str
    by_event_date: bool = False

    def _schema(self):
        from fleetlens.sinks.exports import EVENT_DATE_SCHEMA

        return EVENT_DATE_SCHEMA if self.by_event_date else HOURLY_SCHEMA

    def read_partitioned(self, spark: SparkSession) -> DataFrame:
        """The stored rows, with ``event_date`` when the table is partitioned by it."""
        try:
            return spark.read.schema(self._schema()).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and not _missing_path(self.path):
                raise
            return spark.createDataFrame([], self._schema())

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_partitioned(spark).select(*HOURLY_COLUMNS)

    def _writer(self, rows: DataFrame, mode: str):
        if not self.by_event_date:
            return rows.select(*HOURLY_COLUMNS).write.mode(mode)
        dated = rows.select(*HOURLY_COLUMNS).withColumn("event_date", utc_date(F.col("hour")))
        return dated.hint("rebalance", "event_date").write.mode(mode).partitionBy("event_date")

    def append(self, rows: DataFrame) -> None:
        self._writer(rows, "append").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        self._writer(rows, "overwrite").parquet(self.path)

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace exactly the event dates present in ``rows``; other dates stay."""
        if not self.by_event_date:
            raise ValueError("replacing single dates needs a table partitioned by event date")
        self._writer(rows, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)


def _missing_path(path: str) -> bool:
    return "://" not in path and not os.path.exists(path)


def append_rollup(store: RollupStore, rollup: DataFrame) -> None:
    """Append a rollup as the scheduled job does: no key, no merge."""
    store.append(rollup)


def merge_rollup(stored: DataFrame, rollup: DataFrame) -> DataFrame:
    """The table after merging ``rollup`` by (vehicle_id, hour).

    Every stored copy of a key the rollup has is replaced by the rollup's
    single row; other stored rows stay exactly as they were, repeats
    included. Merging the same rollup twice gives the same table.
    """
    keys = rollup.select(*ROLLUP_KEY)
    kept = stored.select(*HOURLY_COLUMNS).join(keys, list(ROLLUP_KEY), "left_anti")
    return kept.unionByName(rollup.select(*HOURLY_COLUMNS))


def upsert_rollup(store: RollupStore, rollup: DataFrame) -> DataFrame:
    """Merge ``rollup`` into ``store`` by key and return the rewritten rows.

    The merged table is checkpointed (written under ``spark.checkpoint.dir``)
    before the store is rewritten, because a table cannot be overwritten
    while the same job still reads it.
    """
    spark = rollup.sparkSession
    from fleetlens.session import checkpoint_root

    checkpoint_root(spark)
    rollup = rollup.select(*HOURLY_COLUMNS).checkpoint()  # read several times below
    if isinstance(store, ParquetRollupStore) and store.by_event_date:
        dates = rollup.select(utc_date(F.col("hour")).alias("event_date")).distinct()
        # Only the touched dates are read (the semi join prunes partitions) and rewritten.
        touched = store.read_partitioned(spark).join(dates, "event_date", "left_semi").select(*HOURLY_COLUMNS)
        merged = merge_rollup(touched, rollup).checkpoint(eager=True)
        store.replace_dates(merged)
        return merged
    merged = merge_rollup(store.read(spark), rollup).checkpoint(eager=True)
    store.replace(merged)
    return merged
