"""Broker messages: read them (batch, Kafka stream or file stream) and decode readings.

A message carries ``partition``, ``offset``, ``broker_ts`` (arrival time),
``topic`` and a UTF-8 JSON ``value`` with the nine reading fields. Within a
vehicle, ``(partition, offset)`` breaks timestamp ties, as ``seq`` does for
stored readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import json as J
from fleetlens.operators.clean import REJECT_REASONS, has_keys, speed_in_range, steering_in_range
from fleetlens.schema import READING_FIELDS

MESSAGE_COLUMNS = ("partition", "offset", "broker_ts", "topic", "value")

MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns that order a vehicle's decoded readings: time, then arrival position.
MESSAGE_ORDER = ("timestamp", "partition", "offset")

NOT_AN_OBJECT = "not_an_object"


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "telemetry",
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of messages in the common column layout.

    Needs the ``spark-sql-kafka`` package on the classpath. Without a
    starting offset a new query starts at the latest message, as the
    producer-side job expects; pass ``"earliest"`` to replay the topic.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka's record columns to ``partition, offset, broker_ts, topic, value``."""
    return records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )


def file_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages from Parquet files in the common column layout.

    Stands in for the broker where none is reachable: each new file is one
    delivery of messages, taken in order of modification time; files in
    sub-folders are found too.
    """
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


_PARSED = "_parsed"


def _parsed(messages: DataFrame, *keep: str) -> DataFrame:
    """The kept message columns and each value parsed once, NULL where it is not one JSON object.

    Filters on a generated column stay above it. On a plain column they would
    be moved to the scan, each with its own copy of the parse.
    """
    return messages.select(*keep, F.explode(F.array(J.parse_message(F.col("value")))).alias(_PARSED))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode each message's JSON value into the nine typed reading fields.

    One row per message, repeats included; ``keep`` names message columns to
    carry along. A field of the wrong JSON type is NULL on its own; a value
    that is not a JSON object is NULL in all nine fields.
    """
    return _parsed(messages, *keep).select(*keep, *J.decoded_fields(F.col(_PARSED)))


def message_timestamps(messages: DataFrame) -> DataFrame:
    """For messages whose value is an object with a text ``timestamp``: that text and its parse."""
    parsed = _parsed(messages, "partition", "offset")
    with_text = parsed.select("partition", "offset", J.timestamp_text(F.col(_PARSED)).alias("ts_text"))
    with_text = with_text.where(F.col("ts_text").isNotNull())
    return with_text.select(
        "partition", "offset", "ts_text", J.parse_timestamp_text(F.col("ts_text")).alias("timestamp")
    )


def reject_reason_of_decoded(is_object) -> F.Column:
    """First failed rule for a decoded message, NULL when its reading is valid."""
    return (
        F.when(~is_object, F.lit(NOT_AN_OBJECT))
        .when(F.col("vehicle_id").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("timestamp").isNull(), F.lit(REJECT_REASONS[1]))
        .when(~speed_in_range(), F.lit(REJECT_REASONS[2]))
        .when(~steering_in_range(), F.lit(REJECT_REASONS[3]))
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that yield no valid reading, with the first reason that applies."""
    parsed = _parsed(messages, "partition", "offset", "value")
    decoded = parsed.select("*", *J.decoded_fields(F.col(_PARSED)))
    flagged = decoded.withColumn("reason", reject_reason_of_decoded(F.col(_PARSED).isNotNull()))
    return flagged.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def valid_message_readings(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded readings that pass the validity rules (the ones rollups use)."""
    decoded = decode_messages(messages, keep)
    return decoded.where(has_keys() & speed_in_range() & steering_in_range())


__all__ = [
    "MESSAGE_ORDER",
    "READING_FIELDS",
    "decode_messages",
    "file_messages",
    "from_kafka_records",
    "kafka_messages",
    "message_rejects",
    "message_timestamps",
    "valid_message_readings",
]
