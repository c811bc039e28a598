"""Batch jobs over the retained broker topic (the ``messages`` table) and message encoding.

The ``*_SQL`` constants state the results over a ``messages`` view in DuckDB,
whose JSON reader does not accept bare NaN tokens; the SQL first rewrites
them to null, which decodes the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.json import encode_reading
from fleetlens.operators import rollup
from fleetlens.sources import messages as M
from fleetlens.sources.readings import read_readings, read_table
from fleetlens.streaming import lateness


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages").select(*M.MESSAGE_COLUMNS)


def message_decode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message decoded into the nine typed reading fields."""
    return M.decode_messages(read_messages(spark, data_dir))


def parse_timestamp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's timestamp text and its value as UTC time (NULL when unreadable)."""
    return M.message_timestamps(read_messages(spark, data_dir))


def message_rejects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that give no valid reading, with the reason."""
    return M.message_rejects(read_messages(spark, data_dir))


def message_backfill_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute rollup rebuilt from the whole retained topic in one batch, nothing late."""
    valid = M.valid_message_readings(read_messages(spark, data_dir))
    return rollup.minute_rollup(valid, order=M.MESSAGE_ORDER)


def json_encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading rendered as the JSON message value a producer sends."""
    return read_readings(spark, data_dir).select("seq", encode_reading().alias("value"))


# --- The same results stated in SQL (DuckDB), used by the tests ---

_FIXED_VALUE = r"""regexp_replace(value, '(:\s*)NaN(\s*[,}])', '\1null\2', 'g')"""
_IS_OBJECT = f"""coalesce(CASE WHEN json_valid({_FIXED_VALUE}) THEN json_type({_FIXED_VALUE}) = 'OBJECT' END, false)"""

_DOUBLE = """CASE WHEN json_type(j, '$.{f}') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
     THEN CAST(json_extract(j, '$.{f}') AS DOUBLE) END AS {f}"""
_INT = """CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT')
     THEN TRY_CAST(json_extract(j, '$.{f}') AS INTEGER) END AS {f}"""

MESSAGE_DECODE_SQL = f"""
WITH src AS (
  SELECT partition, "offset", value,
         CASE WHEN {_IS_OBJECT} THEN CAST({_FIXED_VALUE} AS JSON) END AS j
  FROM messages
), fields AS (
  SELECT partition, "offset", value, j,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
         CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
         {_DOUBLE.format(f="latitude")}, {_DOUBLE.format(f="longitude")},
         {_DOUBLE.format(f="speed_kmh")}, {_DOUBLE.format(f="steering_angle")},
         {_INT.format(f="camera_detections")}, {_DOUBLE.format(f="radar_distance")},
         {_INT.format(f="autopilot_mode")}
  FROM src
)
SELECT partition, "offset",
       CASE WHEN regexp_full_match(ts_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
            THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS "timestamp",
       vehicle_id, latitude, longitude, speed_kmh, steering_angle, camera_detections, radar_distance, autopilot_mode
FROM fields
"""

PARSE_TIMESTAMP_SQL = f"""
WITH src AS (
  SELECT partition, "offset",
         CASE WHEN {_IS_OBJECT} THEN CAST({_FIXED_VALUE} AS JSON) END AS j
  FROM messages
), t AS (
  SELECT partition, "offset", json_extract_string(j, '$.timestamp') AS ts_text
  FROM src WHERE json_type(j, '$.timestamp') = 'VARCHAR'
)
SELECT partition, "offset", ts_text,
       CASE WHEN regexp_full_match(ts_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
            THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS "timestamp"
FROM t
"""

MESSAGE_REJECTS_SQL = f"""
WITH d AS ({MESSAGE_DECODE_SQL}),
o AS (SELECT partition, "offset", value,
             {_IS_OBJECT} AS is_object
      FROM messages)
SELECT partition, "offset", value,
       CASE WHEN NOT coalesce(is_object, false) THEN 'not_an_object'
            WHEN vehicle_id IS NULL THEN 'missing_vehicle'
            WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN NOT coalesce(speed_kmh BETWEEN 0 AND 200, false) THEN 'speed_out_of_range'
            WHEN NOT coalesce(steering_angle BETWEEN -45 AND 45, false) THEN 'steering_out_of_range'
       END AS reason
FROM d JOIN o USING (partition, "offset")
WHERE NOT (coalesce(is_object, false) AND vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
           AND coalesce(speed_kmh BETWEEN 0 AND 200, false)
           AND coalesce(steering_angle BETWEEN -45 AND 45, false))
"""

MESSAGE_BACKFILL_ROLLUP_SQL = f"""
WITH valid AS (
  SELECT * FROM ({MESSAGE_DECODE_SQL})
  WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND speed_kmh BETWEEN 0 AND 200 AND steering_angle BETWEEN -45 AND 45
), paired AS (
  SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0,
         abs(steering_angle - lag(steering_angle) OVER w) AS steering_diff
  FROM valid WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", partition, "offset")
), hops AS (
  SELECT *, pow(sin(radians(latitude - lat0) / 2), 2)
            + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2) AS h
  FROM paired
)
SELECT vehicle_id,
       date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS "window",
       avg(speed_kmh) AS avg_speed_kmh,
       sum(CASE WHEN h BETWEEN 0 AND 1 THEN 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) ELSE 0 END) AS total_distance_km,
       avg(steering_angle) AS avg_steering_angle,
       avg(autopilot_mode) AS autopilot_usage,
       CAST(count(*) FILTER (WHERE steering_diff > 10 AND speed_kmh > 20) AS BIGINT) AS lane_changes,
       count(camera_detections) AS camera_events,
       avg(radar_distance) AS avg_radar_distance
FROM hops GROUP BY 1, 2
"""


def late_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings the streaming job drops as late under the two-minute watermark."""
    return lateness.late_readings(read_messages(spark, data_dir))


LATE_READINGS_SQL = lateness.LATE_READINGS_SQL_TEMPLATE.format(decoded=MESSAGE_DECODE_SQL)


def kept_minute_rollup(messages: DataFrame) -> DataFrame:
    """The streaming job's final result recomputed in batch: the minute rollup over kept readings.

    Kept readings are the valid ones the watermark does not drop; pairing
    runs over kept readings only, ordered by timestamp, partition, offset.
    """
    return rollup.minute_rollup(kept_readings(messages), order=M.MESSAGE_ORDER)


def kept_minute_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_minute_rollup(read_messages(spark, data_dir))


def kept_readings(messages: DataFrame) -> DataFrame:
    """Valid readings the two-minute watermark keeps, with arrival columns."""
    return lateness.arrival_watermarks(lateness.valid_arrivals(messages)).where(~lateness.is_late()).drop("watermark", "broker_ts")


def kept_reading_pairs(messages: DataFrame) -> DataFrame:
    """Batch form of the stream's reading pairs: kept readings enriched in (timestamp, partition, offset) order."""
    from fleetlens.operators import pairing

    enriched = pairing.enrich(kept_readings(messages), order=M.MESSAGE_ORDER)
    return enriched.select("partition", "offset", "vehicle_id", "timestamp", "distance_km", "steering_diff", "lane_change")


def kept_tumbling_windows(messages: DataFrame) -> DataFrame:
    """Batch form of the stream's order-free minute measures over kept readings."""
    m = rollup.minute_rollup(kept_readings(messages), order=M.MESSAGE_ORDER)
    return m.select("vehicle_id", "window", "avg_speed_kmh", "avg_steering_angle", "autopilot_usage",
                    "camera_events", "avg_radar_distance")


def kafka_publish_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish every reading as one JSON message and read the messages back as (seq, value).

    Without a broker at hand the messages go to a Parquet folder laid out like
    the topic (key, value, partition); :func:`fleetlens.sinks.publish.publish_readings`
    is the same step against Kafka.
    """
    from fleetlens.session import scratch_path
    from fleetlens.sinks.publish import publish_to_files

    target = target or scratch_path(spark, "published")
    publish_to_files(read_readings(spark, data_dir), target)
    return spark.read.parquet(target).select("seq", "value")


def _kept_readings_sql() -> str:
    return f"""
WITH valid AS (
  SELECT d.*, m.broker_ts
  FROM ({MESSAGE_DECODE_SQL}) d JOIN messages m USING (partition, "offset")
  WHERE d.vehicle_id IS NOT NULL AND d."timestamp" IS NOT NULL
    AND d.speed_kmh BETWEEN 0 AND 200 AND d.steering_angle BETWEEN -45 AND 45
), marked AS (
  SELECT *, max("timestamp") OVER (ORDER BY broker_ts
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 2 MINUTE AS watermark
  FROM valid
)
SELECT * FROM marked
WHERE NOT coalesce(date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' + INTERVAL 1 MINUTE
                   <= watermark, false)
"""


KEPT_READINGS_SQL = _kept_readings_sql()

_KEPT_PAIRS_SQL = f"""
WITH paired AS (
  SELECT *, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0,
         abs(steering_angle - lag(steering_angle) OVER w) AS steering_diff
  FROM ({KEPT_READINGS_SQL}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", partition, "offset")
), hops AS (
  SELECT *, pow(sin(radians(latitude - lat0) / 2), 2)
            + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2) AS h
  FROM paired
)
SELECT *, CASE WHEN h BETWEEN 0 AND 1 THEN 2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) ELSE 0 END AS distance_km,
       CASE WHEN steering_diff > 10 AND speed_kmh > 20 THEN 1 ELSE 0 END AS lane_change
FROM hops
"""

KEPT_READING_PAIRS_SQL = f"""
SELECT partition, "offset", vehicle_id, "timestamp", distance_km, steering_diff, lane_change FROM ({_KEPT_PAIRS_SQL})
"""

KEPT_MINUTE_ROLLUP_SQL = f"""
SELECT vehicle_id,
       date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS "window",
       avg(speed_kmh) AS avg_speed_kmh,
       sum(distance_km) AS total_distance_km,
       avg(steering_angle) AS avg_steering_angle,
       avg(autopilot_mode) AS autopilot_usage,
       CAST(sum(lane_change) AS BIGINT) AS lane_changes,
       count(camera_detections) AS camera_events,
       avg(radar_distance) AS avg_radar_distance
FROM ({_KEPT_PAIRS_SQL}) GROUP BY 1, 2
"""

KEPT_TUMBLING_WINDOWS_SQL = f"""
SELECT vehicle_id, "window", avg_speed_kmh, avg_steering_angle, autopilot_usage, camera_events, avg_radar_distance
FROM ({KEPT_MINUTE_ROLLUP_SQL})
"""

# Late readings and the one right after each of them change the minutes that they are in.
STREAM_REPAIR_SQL = f"""
WITH valid AS (
  SELECT * FROM ({MESSAGE_DECODE_SQL})
  WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND speed_kmh BETWEEN 0 AND 200 AND steering_angle BETWEEN -45 AND 45
), marked AS (
  SELECT v.vehicle_id, date_trunc('minute', v."timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS "window",
         l."offset" IS NOT NULL AS late,
         lag(l."offset" IS NOT NULL) OVER (PARTITION BY v.vehicle_id ORDER BY v."timestamp", v.partition, v."offset") AS after_late
  FROM valid v LEFT JOIN ({LATE_READINGS_SQL}) l ON l.partition = v.partition AND l."offset" = v."offset"
), keys AS (SELECT DISTINCT vehicle_id, "window" FROM marked WHERE late OR after_late)
SELECT r.* FROM ({MESSAGE_BACKFILL_ROLLUP_SQL}) r JOIN keys USING (vehicle_id, "window")
"""

FLEET_LIVE_STATUS_SQL = f"""
SELECT d.vehicle_id, d."timestamp", latitude, longitude, speed_kmh, steering_angle, camera_detections, radar_distance,
       autopilot_mode, m.broker_ts
FROM ({MESSAGE_DECODE_SQL}) d JOIN messages m USING (partition, "offset")
WHERE d.vehicle_id IS NOT NULL AND d."timestamp" IS NOT NULL
  AND speed_kmh BETWEEN 0 AND 200 AND steering_angle BETWEEN -45 AND 45
QUALIFY row_number() OVER (PARTITION BY d.vehicle_id ORDER BY d."timestamp" DESC, partition DESC, "offset" DESC) = 1
"""
