"""A live table of every vehicle's newest reading, kept up to date by the message stream.

Each micro-batch is reduced to one reading per vehicle, merged with the table
that the micro-batch before it left, and written as a new version of the table.
A vehicle's row only ever gives way to a newer reading, so neither the order
nor the grouping of messages matters. The versions are the job's only state: a
repeated micro-batch starts again from the version before it, and so does a
restarted job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schema import READING_FIELDS, READING_TYPES
from fleetlens.sources.messages import MESSAGE_ORDER, valid_message_readings

_ARRIVAL = {"broker_ts": T.TimestampType(), "partition": T.IntegerType(), "offset": T.LongType()}

STATUS_COLUMNS = ("vehicle_id", *[f for f in READING_FIELDS if f != "vehicle_id"], "broker_ts")

_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (READING_TYPES | _ARRIVAL).items()])


def newest_readings(readings: DataFrame) -> DataFrame:
    """One row per vehicle: its newest reading, by time, then by place in the topic.

    All fields come from that reading, also where they are missing.
    """
    rest = [name for name in _SCHEMA.names if name not in (*MESSAGE_ORDER, "vehicle_id")]
    newest = readings.groupBy("vehicle_id").agg(F.max(F.struct(*MESSAGE_ORDER, *rest)).alias("_newest"))
    return newest.select("vehicle_id", "_newest.*").select(*_SCHEMA.names)


def _folder(spark: SparkSession, path: str):
    """A folder as Hadoop sees it, and the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of the table, by the micro-batch that wrote them."""
    pattern, files = _folder(spark, f"{path}/batch-*/_SUCCESS")
    found = [re.search(r"batch-(\d+)/_SUCCESS$", str(status.getPath())) for status in files.globStatus(pattern) or []]
    return sorted(int(match[1]) for match in found if match)


def read_live_status(spark: SparkSession, path: str) -> DataFrame:
    """The table as of the newest complete micro-batch; empty before the first one."""
    return _version(spark, path, None).select(*STATUS_COLUMNS)


def _version(spark: SparkSession, path: str, before: int | None) -> DataFrame:
    versions = [v for v in _versions(spark, path) if before is None or v < before]
    return spark.read.schema(_SCHEMA).parquet(f"{path}/batch-{versions[-1]}") if versions else spark.createDataFrame([], _SCHEMA)


class LiveStatus:
    """Merges each micro-batch of messages into the table under ``path``; for ``foreachBatch``.

    The two newest versions stay, so that a reader of the one before is not
    disturbed. Versions that an earlier run left are not deleted.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._written: list[int] = []

    def __call__(self, messages: DataFrame, batch: int) -> None:
        spark = messages.sparkSession
        arrived = newest_readings(valid_message_readings(messages, keep=tuple(_ARRIVAL)))
        merged = newest_readings(_version(spark, self.path, batch).unionByName(arrived))
        merged.write.mode("overwrite").parquet(f"{self.path}/batch-{batch}")
        self._written.append(batch)
        for old in self._written[:-2]:
            folder, files = _folder(spark, f"{self.path}/batch-{old}")
            files.delete(folder, True)
        self._written = self._written[-2:]


def start_live_status(
    messages: DataFrame, path: str, checkpoint_path: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start keeping the table from a stream of messages; with ``available_now``, stop after what is available."""
    writer = messages.writeStream.foreachBatch(LiveStatus(path)).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
