"""Publish readings to the telemetry topic as JSON messages.

Each reading becomes one message whose value is :func:`encode_reading`'s JSON
and whose ``seq`` header carries the upload sequence number. A vehicle's
messages must keep their ``seq`` order within a topic partition, but a vehicle
may hold a large share of all rows, so it is not pinned to one partition or
one writer task. Instead its readings are dealt into ``lanes`` by ``seq``;
each (vehicle, lane) goes to its own topic partition and is written by one
task in ``seq`` order, and distinct lanes of a vehicle never share a
partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlens.functions.json import encode_reading

log = logging.getLogger("fleetlens.publish")


def message_frame(readings: DataFrame, topic_partitions: int, lanes: int | None = None) -> DataFrame:
    """Kafka record columns (key, value, partition, headers) for every reading, nothing filtered."""
    lanes = min(lanes or topic_partitions, topic_partitions)
    lane = F.pmod(F.col("seq"), F.lit(lanes))
    base = F.pmod(F.xxhash64(F.coalesce(F.col("vehicle_id"), F.lit(""))), F.lit(topic_partitions))
    return readings.select(
        "seq",
        F.col("vehicle_id").cast("binary").alias("key"),
        encode_reading().alias("value"),
        F.pmod(base + lane, F.lit(topic_partitions)).cast("int").alias("partition"),
        F.array(F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))).alias(
            "headers"
        ),
    )


def ordered_for_publish(messages: DataFrame) -> DataFrame:
    """Give each (vehicle, lane) to one writer task and sort every task by ``seq``.

    A lane maps to one topic partition, so each vehicle's messages reach
    every partition in ``seq`` order, while a busy vehicle still spreads over
    as many tasks as it has lanes.
    """
    return messages.repartition("key", "partition").sortWithinPartitions("key", "partition", "seq")


def publish_readings(
    readings: DataFrame,
    bootstrap_servers: str,
    topic: str = "telemetry",
    topic_partitions: int = 3,
    extra_options: dict[str, str] | None = None,
) -> int:
    """Publish every reading to ``topic`` and return the number of messages sent.

    The Kafka writer flushes its producers before each task ends, so all
    messages are delivered when this returns. Needs the ``spark-sql-kafka``
    package on the classpath.
    """
    counted = Observation("published")
    messages = ordered_for_publish(message_frame(readings, topic_partitions))
    messages = messages.observe(counted, F.count(F.lit(1)).alias("messages"))
    writer = (
        messages.select("key", "value", "partition", "headers")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (extra_options or {}).items():
        writer = writer.option(k, v)
    writer.save()
    sent = counted.get["messages"]
    log.info("Sent %d messages to topic %s", sent, topic)
    return sent


def publish_to_files(readings: DataFrame, path: str, topic_partitions: int = 3) -> int:
    """Write the same messages as Parquet files: a stand-in for a broker in tests and replays."""
    counted = Observation("published")
    messages = ordered_for_publish(message_frame(readings, topic_partitions))
    messages = messages.observe(counted, F.count(F.lit(1)).alias("messages"))
    messages.select("seq", "key", "value", "partition").write.mode("overwrite").parquet(path)
    sent = counted.get["messages"]
    log.info("Wrote %d messages to %s", sent, path)
    return sent
