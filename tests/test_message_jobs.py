"""Message decoding, rejects and the backfill rollup against their SQL statements; JSON round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.json import encode_reading, parse_message, decoded_fields
from fleetlens.plans import messages as MJ
from fleetlens.schema import READING_FIELDS
from fleetlens.sources import messages as M
from fleetlens.sources.readings import read_readings
from tests.compare import assert_matches_sql, assert_same_rows

JOBS = [
    (MJ.message_decode_table, MJ.MESSAGE_DECODE_SQL),
    (MJ.parse_timestamp_table, MJ.PARSE_TIMESTAMP_SQL),
    (MJ.message_rejects_table, MJ.MESSAGE_REJECTS_SQL),
    (MJ.message_backfill_rollup_table, MJ.MESSAGE_BACKFILL_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_message_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_decode_field_rules(spark):
    # Hand-written message values, made up for the test.
    rows = [
        ('{"timestamp": "2025-10-16T13:00:00", "vehicle_id": "VEH001", "latitude": 37.77, "longitude": -122.42,'
         ' "speed_kmh": 50.0, "steering_angle": 5.0, "camera_detections": 3, "radar_distance": 20.0,'
         ' "autopilot_mode": 1, "extra": [1]}',),
        ("not json",),
        ('{"timestamp": "2025-10-16 13:00:00.5", "vehicle_id": 7, "speed_kmh": "50.0", "radar_distance": NaN,'
         ' "camera_detections": 3.0, "autopilot_mode": null}',),
        ('{"timestamp": "junk", "vehicle_id": "A"}',),
        ('[{"vehicle_id": "A"}]',),
    ]
    df = spark.createDataFrame([(i, 0, v) for i, (v,) in enumerate(rows)], "offset long, partition int, value string")
    out = {r["offset"]: r for r in M.decode_messages(df).collect()}
    assert out[0]["vehicle_id"] == "VEH001" and out[0]["camera_detections"] == 3 and out[0]["speed_kmh"] == 50.0
    assert all(out[1][f] is None for f in READING_FIELDS)
    assert out[2]["vehicle_id"] is None and out[2]["speed_kmh"] is None
    assert out[2]["radar_distance"] is None and out[2]["camera_detections"] is None
    assert out[2]["timestamp"].microsecond == 500000
    assert out[3]["timestamp"] is None and out[3]["vehicle_id"] == "A"
    assert all(out[4][f] is None for f in READING_FIELDS)
    reasons = {r["offset"]: r["reason"] for r in M.message_rejects(df).collect()}
    assert reasons == {1: "not_an_object", 2: "missing_vehicle", 3: "missing_timestamp", 4: "not_an_object"}


def test_timestamp_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-03T01:44:02.977",)], "t string")
    from fleetlens.functions.time import parse_timestamp_text

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_timestamp_text(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1740966242977000


def test_json_encode_round_trips(spark, odd):
    readings = read_readings(spark, odd)
    encoded = readings.select("seq", encode_reading().alias("value"))
    decoded = encoded.select("seq", *decoded_fields(parse_message(F.col("value"))))
    nan_free = readings.select(
        "seq", *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if c in ("latitude", "longitude",
                 "speed_kmh", "steering_angle", "radar_distance") else F.col(c) for c in READING_FIELDS]
    )
    assert decoded.exceptAll(nan_free).count() == 0
    assert nan_free.exceptAll(decoded).count() == 0


def test_json_encode_under_other_session_zone(spark):
    df = spark.sql("SELECT 1L AS seq, TIMESTAMP '2025-03-03 23:59:59.000001' AS timestamp") 
    df = df.select("seq", "timestamp", *[F.lit(None).cast(t).alias(f) for f, t in [
        ("vehicle_id", "string"), ("latitude", "double"), ("longitude", "double"), ("speed_kmh", "double"),
        ("steering_angle", "double"), ("camera_detections", "int"), ("radar_distance", "double"),
        ("autopilot_mode", "int")]])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        value = df.select(encode_reading().alias("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert '"timestamp":"2025-03-03T23:59:59.000001"' in value


def test_late_readings_match_sql(spark, sf001):
    assert_matches_sql(MJ.late_readings_table(spark, sf001), MJ.LATE_READINGS_SQL, sf001)


def test_published_messages_decode_back_to_the_table(spark, odd):
    published = MJ.kafka_publish_table(spark, odd)
    readings = read_readings(spark, odd)
    assert published.count() == readings.count()
    decoded = published.select("seq", *decoded_fields(parse_message(F.col("value"))))
    nan_free = readings.select(
        "seq", *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if c in ("latitude", "longitude",
                 "speed_kmh", "steering_angle", "radar_distance") else F.col(c) for c in READING_FIELDS]
    )
    assert decoded.exceptAll(nan_free).count() == 0 and nan_free.exceptAll(decoded).count() == 0


def test_publish_keeps_seq_order_per_vehicle_within_each_partition(spark, odd):
    from fleetlens.sinks.publish import message_frame, ordered_for_publish

    frame = ordered_for_publish(message_frame(read_readings(spark, odd), topic_partitions=3))
    # The Kafka writer sends each task's rows in order; check each task's (vehicle, partition) runs.
    tagged = frame.withColumn("task", F.spark_partition_id()).withColumn("pos", F.monotonically_increasing_id())
    from pyspark.sql import Window

    w = Window.partitionBy("task", "key", "partition").orderBy("pos")
    out_of_order = tagged.withColumn("prev_seq", F.lag("seq").over(w)).where(F.col("seq") < F.col("prev_seq"))
    assert out_of_order.count() == 0
    lanes = tagged.groupBy("key").agg(F.countDistinct("task").alias("tasks"), F.countDistinct("partition").alias("p"))
    # Each (vehicle, partition) is written by a single task.
    per_group = tagged.groupBy("key", "partition").agg(F.countDistinct("task").alias("tasks"))
    assert per_group.where(F.col("tasks") > 1).count() == 0
    assert lanes.where(F.col("p") > 3).count() == 0


def test_kafka_records_map_to_message_columns(spark):
    from fleetlens.sources.messages import MESSAGE_COLUMNS, from_kafka_records

    # A made-up record in the layout Spark's Kafka source produces.
    records = spark.sql(
        "SELECT CAST(NULL AS BINARY) AS key, CAST('{\"vehicle_id\": \"A\"}' AS BINARY) AS value, 'telemetry' AS topic, "
        "2 AS partition, 41L AS offset, TIMESTAMP '2025-03-03 01:00:00' AS timestamp, 0 AS timestampType"
    )
    row = from_kafka_records(records).first()
    assert tuple(row.asDict()) == MESSAGE_COLUMNS
    assert (row.partition, row.offset, row.topic, row.value) == (2, 41, "telemetry", '{"vehicle_id": "A"}')
    assert M.decode_messages(from_kafka_records(records)).first().vehicle_id == "A"


@pytest.mark.parametrize(
    "build,sql",
    [("kept_minute_rollup", MJ.KEPT_MINUTE_ROLLUP_SQL), ("kept_tumbling_windows", MJ.KEPT_TUMBLING_WINDOWS_SQL),
     ("kept_reading_pairs", MJ.KEPT_READING_PAIRS_SQL)],
)
def test_kept_reading_jobs_match_sql(spark, sf001, build, sql):
    assert_matches_sql(getattr(MJ, build)(MJ.read_messages(spark, sf001)), sql, sf001)


def test_only_strict_json_objects_are_decoded(spark):
    from fleetlens.functions.json import is_json_object

    # Made-up message values: text after the object, other quotes, infinity as text and bare, a NaN token.
    good = '{"vehicle_id": "A", "latitude": 1.5, "radar_distance": %s}'
    cases = {
        good % "2": (True, "A", 2.0),
        good % "NaN": (True, "A", None),
        good % '"Infinity"': (True, "A", None),
        good % '"-INF"': (True, "A", None),
        good % "Infinity": (True, "A", None),
        (good % "2") + " trailing": (False, None, None),
        (good % "2") + (good % "2"): (False, None, None),
        (good % "2") + "," + (good % "2"): (False, None, None),
        "{'vehicle_id': 'A'}": (False, None, None),
        "[1]": (False, None, None),
        "": (False, None, None),
    }
    values = spark.createDataFrame([(v,) for v in cases], "value string")
    parsed = parse_message(F.col("value"))
    for row in values.select("value", is_json_object(F.col("value")).alias("object"), *decoded_fields(parsed)).collect():
        assert (row.object, row.vehicle_id, row.radar_distance) == cases[row.value], row.value
