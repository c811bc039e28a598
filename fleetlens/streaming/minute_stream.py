"""The streaming job: broker messages to per-vehicle minute rollups.

Every micro-batch runs the batch operators on the readings that it completes:

1. decode the messages and keep valid readings;
2. judge each reading by the watermark it met on arrival: the newest event time
   among valid readings with an earlier ``broker_ts``, minus the delay. That is
   known once every topic partition has been read past the reading's arrival
   time; until then the reading waits;
3. close the minutes that end at or before the newest watermark. Later readings
   of them can only be late, so they are rolled up and written, once;
4. keep the rest in a table beside the checkpoint, with each vehicle's last
   reading of a closed minute, which its next reading is paired with.

The result therefore does not depend on how messages are divided into
micro-batches, nor on stops and restarts. A partition without new messages
keeps the latest minutes open; :meth:`MinuteStream.finish` closes them when the
topic has ended.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import bucket_micros, time_bucket
from fleetlens.operators import pairing, rollup
from fleetlens.schema import MINUTE_COLUMNS, MINUTE_SCHEMA
from fleetlens.session import stored
from fleetlens.sources.messages import MESSAGE_ORDER, message_rejects, valid_message_readings
from fleetlens.streaming.lateness import DEFAULT_DELAY_MICROS, arrival_watermarks, is_late

ROLLUP_LAYOUT = ("vehicle_id", "window")

# For reading many small files: a task takes hundreds of them, and the driver keeps only their names.
_SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "16384",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
}

_MARKS = "batch long, table string, partition int, arrival long, newest long, closed long"


def minute_rollups(readings: DataFrame) -> DataFrame:
    """The seven measures per vehicle and minute."""
    return rollup.minute_rollup(readings, order=MESSAGE_ORDER)


def minute_windows(readings: DataFrame) -> DataFrame:
    """The measures that need no previous reading, per vehicle and minute."""
    return rollup.order_free_rollup(readings, "minute")


def reading_pairs(readings: DataFrame) -> DataFrame:
    """One row per reading, compared with the vehicle's previous one."""
    enriched = pairing.enrich(readings, order=MESSAGE_ORDER)
    return enriched.select(*MESSAGE_ORDER[1:], "vehicle_id", "timestamp", "distance_km", "steering_diff", "lane_change")


def _minute_end(time: str) -> Column:
    return F.unix_micros(time_bucket(F.col(time), "minute")) + bucket_micros("minute")


def write_folders(rows: DataFrame, path: str, layout: tuple[str, ...]) -> None:
    """Write rows in folders by the layout's columns, replacing the folders that they belong to.

    One folder for each vehicle and minute makes many small files. Their number
    counts, not their size, so they are dealt to all cores, and each task moves
    its own files to where the folders are replaced.
    """
    if set(ROLLUP_LAYOUT) <= set(layout):
        spark = rows.sparkSession
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
        rows = rows.repartition(tasks, *layout)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.partitionBy(*layout).parquet(path)


class MinuteStream:
    """Turns the messages of each micro-batch into results for the minutes that it closes.

    ``results`` computes rows with a ``window`` or ``timestamp`` from kept
    readings. They go to Parquet under ``output_path``, in folders by
    ``partition_by``; a repeated micro-batch replaces its own rows. Layouts
    other than by vehicle and minute get an outer ``batch`` folder for that.
    ``topic_partitions`` is how many partitions must have been seen before any
    reading is judged; by default those that have had messages.
    """

    def __init__(
        self,
        output_path: str,
        state_path: str,
        results: Callable[[DataFrame], DataFrame] = minute_rollups,
        partition_by: tuple[str, ...] = ROLLUP_LAYOUT,
        delay_micros: int = DEFAULT_DELAY_MICROS,
        topic_partitions: int = 1,
    ) -> None:
        self.output_path, self.state_path, self.results = output_path, state_path, results
        self.layout = partition_by if set(ROLLUP_LAYOUT) <= set(partition_by) else ("batch", *partition_by)
        self.delay, self.topic_partitions = delay_micros, topic_partitions
        self._written: list[tuple[int, str]] = []

    def __call__(self, messages: DataFrame, batch: int) -> None:
        """Process one micro-batch; for ``foreachBatch``."""
        conf = messages.sparkSession.conf
        adaptive = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "true")  # streams turn it off, but this is batch work
        try:
            self._process(messages, batch)
        finally:
            conf.set("spark.sql.adaptive.enabled", adaptive)

    def _process(self, messages: DataFrame, batch: int) -> None:
        spark = messages.sparkSession
        arrived, newest, closed, carried = self._before(spark, batch - 1) if batch else ({}, None, None, None)
        for row in messages.groupBy("partition").agg(F.max(F.unix_micros("broker_ts")).alias("t")).collect():
            arrived[row["partition"]] = max(row["t"], arrived.get(row["partition"], row["t"]))
        complete = min(arrived.values()) if arrived and len(arrived) >= self.topic_partitions else None
        fresh = valid_message_readings(messages, keep=("partition", "offset", "broker_ts")).withColumn("kept", F.lit(False))
        table = self._judge(fresh if carried is None else carried.unionByName(fresh), newest, complete, batch)
        judged = spark.read.parquet(table)
        newest = judged.filter("kept").agg(F.max(F.unix_micros("timestamp"))).first()[0]
        closing = None if newest is None else newest - self.delay
        if closing is not None:
            self._write(judged.filter(F.col("kept") & (_minute_end("timestamp") <= closing)), closed, batch)
        marks = [(batch, table, partition, t, newest, closing) for partition, t in arrived.items()]
        marks = spark.createDataFrame(marks or [(batch, table, None, None, newest, closing)], _MARKS)
        self._store(marks.coalesce(1), "marks", batch)
        self._forget(spark, range(batch - 1))

    def finish(self, spark: SparkSession) -> None:
        """Write the minutes still open after the last micro-batch, once the topic has ended."""
        last = spark.read.schema(_MARKS).parquet(f"{self.state_path}/marks-*").agg(F.max("batch")).first()[0]
        _, newest, closed, carried = self._before(spark, last)
        judged = spark.read.parquet(self._judge(carried, newest, 2**62, last + 1))
        self._write(judged.filter("kept"), closed, last + 1)
        self._forget(spark, range(last + 1, last + 2))

    def _before(self, spark: SparkSession, batch: int):
        """What a micro-batch left: newest arrival by partition, newest event, end of closed minutes, readings."""
        marks = spark.read.schema(_MARKS).parquet(f"{self.state_path}/marks-{batch}-*").collect()
        marks = [m for m in marks if m["table"] == marks[0]["table"]]  # a repeated micro-batch left equal ones
        newest, closed = marks[0]["newest"], marks[0]["closed"]
        readings = spark.read.parquet(marks[0]["table"])
        if closed is not None:
            done = F.col("kept") & (_minute_end("timestamp") <= closed)
            latest = F.max_by(F.struct(*readings.columns), F.struct(*MESSAGE_ORDER)).alias("r")
            last = readings.filter(done).groupBy("vehicle_id").agg(latest).select("r.*")
            readings = readings.filter(~done).unionByName(last)
        return {m["partition"]: m["arrival"] for m in marks if m["arrival"] is not None}, newest, closed, readings

    def _judge(self, readings: DataFrame, newest: int | None, complete: int | None, batch: int) -> str:
        """Store the readings without the late ones; those that arrived from ``complete`` on still wait to be judged.

        Judging reads them several times, so what was carried over and what has arrived is first put into one table.
        """
        readings = readings.sparkSession.read.parquet(self._store(readings, "arrivals", batch))
        ready = ~F.col("kept") & (F.unix_micros("broker_ts") < F.lit(complete).cast("long"))
        ready = F.coalesce(ready, F.lit(False))
        met = arrival_watermarks(readings.filter(ready), self.delay, newest).filter(~is_late()).drop("watermark")
        return self._store(readings.filter(~ready).unionByName(met.withColumn("kept", F.lit(True))), "readings", batch)

    def _write(self, readings: DataFrame, closed: int | None, batch: int) -> None:
        """Results of the readings in minutes that were not closed before; the others only serve as previous readings."""
        rows = self.results(readings.drop("kept", "broker_ts"))
        if closed is not None:
            rows = rows.filter(_minute_end("window" if "window" in rows.columns else "timestamp") > closed)
        if "batch" in self.layout:
            rows = rows.withColumn("batch", F.lit(batch))
        write_folders(rows, self.output_path, self.layout)

    def _store(self, rows: DataFrame, name: str, batch: int) -> str:
        """Write rows to a new folder of the micro-batch and return its path."""
        folder = f"{self.state_path}/{name}-{batch}-{uuid.uuid4().hex[:12]}"
        self._written.append((batch, folder))
        rows.write.parquet(folder)
        return folder

    def _forget(self, spark: SparkSession, batches: range) -> None:
        """Delete the tables that this object wrote for micro-batches that need them no more."""
        for _, folder in [w for w in self._written if w[0] in batches]:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written = [w for w in self._written if w[0] not in batches]


def _triggered(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time) if processing_time else writer


def start_minutes(
    messages: DataFrame, minutes: MinuteStream, checkpoint_path: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start closing minutes from a stream of messages.

    ``available_now`` processes what is available, then stops; otherwise the
    query runs until stopped (on ``processing_time`` triggers if given).
    """
    writer = messages.writeStream.foreachBatch(minutes).option("checkpointLocation", checkpoint_path)
    return _triggered(writer, available_now, processing_time).start()


def start_rejects(
    messages: DataFrame, path: str, checkpoint_path: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Start appending messages without a valid reading to Parquet, with the reason."""
    writer = message_rejects(messages).writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    return _triggered(writer, available_now, processing_time).start(path)


def read_minute_rollups(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the job's output back with the rollup schema (partition values typed, not inferred).

    An empty vehicle id is stored as the null partition; valid readings never lack one, so it is read back as empty.
    The many small files are gathered once, into a table in the shared scratch folder.
    """
    before = {name: spark.conf.get(name) for name in _SMALL_FILES}
    try:
        for name, value in _SMALL_FILES.items():
            spark.conf.set(name, value)
        rows = spark.read.schema(MINUTE_SCHEMA).parquet(output_path).select(*MINUTE_COLUMNS)
        return stored(rows.fillna("", subset=["vehicle_id"]), "minutes")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def main(argv: list[str] | None = None) -> None:
    """Run the streaming job against a Kafka topic until stopped, or until all available messages are processed."""
    import argparse

    from fleetlens.session import build_session
    from fleetlens.sources.messages import kafka_messages

    parser = argparse.ArgumentParser(description="Minute rollups of the telemetry topic")
    parser.add_argument("--bootstrap-servers", required=True)
    parser.add_argument("--topic", default="telemetry")
    parser.add_argument("--topic-partitions", type=int, default=1, help="partitions to wait for before judging lateness")
    parser.add_argument("--output", required=True, help="Parquet folder of minute rollups")
    parser.add_argument("--rejects", help="Parquet folder of rejected messages")
    parser.add_argument("--checkpoint", required=True, help="shared checkpoint folder, outside --output")
    parser.add_argument("--trigger", default="30 seconds", help="processing-time trigger")
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None)
    parser.add_argument("--to-end", action="store_true", help="process what is available, close the last minutes and stop")
    args = parser.parse_args(argv)
    spark = build_session("fleetlens-stream")
    messages = kafka_messages(
        spark,
        args.bootstrap_servers,
        args.topic,
        starting_offsets="earliest" if args.to_end else None,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
    )
    minutes = MinuteStream(args.output, f"{args.checkpoint}/minutes", topic_partitions=args.topic_partitions)
    how = {"available_now": args.to_end, "processing_time": args.trigger}
    queries = [start_minutes(messages, minutes, f"{args.checkpoint}/rollups", **how)]
    if args.rejects:
        queries.append(start_rejects(messages, args.rejects, f"{args.checkpoint}/rejects", **how))
    if args.to_end:
        for query in queries:
            query.awaitTermination()
        minutes.finish(spark)
        return
    spark.streams.awaitAnyTermination()
    for query in queries:
        query.stop()


if __name__ == "__main__":
    main()
