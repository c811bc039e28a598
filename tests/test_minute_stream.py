"""Late and on-time messages through the streaming job, delivered at once and in pieces."""

from __future__ import annotations

import glob
import json
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.session import scratch_path
from fleetlens.sources.messages import MESSAGE_TABLE_SCHEMA, file_messages, valid_message_readings
from fleetlens.streaming import minute_stream

# Made up for the test: arrival time, partition, event time, vehicle, steering angle.
ARRIVALS = [
    ("10:00:10", 0, "10:00:05", "A", 0.0),
    ("10:00:20", 1, "10:00:01", "A", 20.0),  # sorted in before the first
    ("10:01:10", 0, "10:01:05", "A", 5.0),
    ("10:03:05", 0, "10:03:00", "", 0.0),
    ("10:03:05", 1, "10:00:30", "A", 40.0),  # the watermark is still 09:59:05
    ("10:03:06", 1, "10:00:40", "A", 0.0),  # watermark 10:01:00: late
    ("10:03:07", 0, "10:01:30", "A", 30.0),  # its minute ends after 10:01:00
]
LATE = [(1, 5, "A", "10:00:40", "10:01:00")]
ROLLUP = [("", "10:03", 1, 0), ("A", "10:00", 3, 2), ("A", "10:01", 2, 2)]


def _messages(spark, arrivals, first):
    rows = []
    for offset, (arrival, partition, event, vehicle, steering) in enumerate(arrivals, first):
        value = {"timestamp": f"2025-03-03T{event}", "vehicle_id": vehicle, "speed_kmh": 50.0, "steering_angle": steering}
        rows.append((partition, offset, arrival and f"2025-03-03 {arrival}", "telemetry", json.dumps(value | {"camera_detections": 1})))
    table = spark.createDataFrame(rows, "partition int, offset long, broker_ts string, topic string, value string")
    return table.withColumn("broker_ts", F.col("broker_ts").cast("timestamp")).to(MESSAGE_TABLE_SCHEMA)


@pytest.mark.parametrize("cuts", [[0, 7], [0, 3, 6, 7]])
def test_stream_by_hand(spark, cuts):
    work = scratch_path(spark, "stream-by-hand")
    for start, end in zip(cuts, cuts[1:]):
        _messages(spark, ARRIVALS[start:end], start).write.mode("append").parquet(f"{work}/feed")
        minutes = minute_stream.MinuteStream(f"{work}/out", f"{work}/minutes", topic_partitions=2)
        stream = file_messages(spark, f"{work}/feed")
        minute_stream.start_minutes(stream, minutes, f"{work}/checkpoint", available_now=True).awaitTermination()
    minutes.finish(spark)
    minutes.finish(spark)  # repeating it changes nothing
    rows = minute_stream.read_minute_rollups(spark, f"{work}/out")
    rows = rows.select("vehicle_id", F.date_format("window", "HH:mm"), "camera_events", "lane_changes")
    assert sorted(map(tuple, rows.collect())) == ROLLUP


def _counted(spark, messages):
    """The messages, and a counter of how often a value is read."""
    reads = spark.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    return messages.withColumn("value", F.udf(read, "string")("value")), reads


def test_micro_batch_decodes_each_message_once(spark):
    messages, reads = _counted(spark, _messages(spark, ARRIVALS, 0))
    work = scratch_path(spark, "decoded-once")
    minute_stream.MinuteStream(f"{work}/out", f"{work}/minutes", minute_stream.reading_pairs, ())(messages, 0)
    assert reads.value == len(ARRIVALS)


def test_windows_pair_no_readings(spark):
    readings = valid_message_readings(_messages(spark, ARRIVALS, 0))
    windows = minute_stream.minute_windows(readings)
    paired = minute_stream.minute_rollups(readings).drop("total_distance_km", "lane_changes")
    assert windows.columns == paired.columns
    assert sorted(windows.collect()) == sorted(paired.collect())
    assert "Window" not in windows._jdf.queryExecution().optimizedPlan().toString()


def test_folders_are_written_by_several_tasks_and_read_by_few(spark):
    minute = F.timestamp_seconds(F.col("id") * 60)
    rows = spark.range(40).coalesce(1).select(F.lit("A").alias("vehicle_id"), minute.alias("window"), F.lit(1.5).alias("avg_speed_kmh"))
    path = scratch_path(spark, "folders")
    for _ in range(2):  # the second time replaces the folders
        minute_stream.write_folders(rows, path, minute_stream.ROLLUP_LAYOUT)
    files = spark.read.parquet(path).inputFiles()
    assert len(files) == 40
    assert len({re.search(r"part-(\d+)", name)[1] for name in files}) > 1
    gathered = minute_stream.read_minute_rollups(spark, path)
    assert len(gathered.inputFiles()) < 40
    assert sorted(gathered.select(*rows.columns).collect()) == sorted(rows.collect())
