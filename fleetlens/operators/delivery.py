"""How the telemetry topic is delivered, hour by hour: volume, delay, and rejected, repeated and late messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import time_bucket
from fleetlens.sources.messages import valid_message_readings
from fleetlens.streaming.lateness import arrival_watermarks, is_late

#: Reported delays: the smallest that at least this share of an hour's messages, in percent, does not exceed.
DELAY_PERCENTILES = {"median_delay_s": 50, "p99_delay_s": 99}


def hourly_delays(delays: DataFrame) -> DataFrame:
    """Exact percentiles and the largest ``delay`` (in microseconds) of every ``hour``, in seconds.

    Delays are counted by value, then by second. The counts per second tell in
    which second a percentile lies, and only the delays within that second are
    put in order: at most a million different ones, however many messages came.
    """

    def reached(count: Column, percent: int) -> Column:
        return count * 100 >= F.col("total") * percent

    counted = delays.groupBy("hour", F.floor(F.col("delay") / 1_000_000).alias("second"), "delay").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("hour")
    seconds = counted.groupBy("hour", "second").agg(F.sum("n").alias("n"), F.max("delay").alias("longest"))
    seconds = seconds.select(
        "hour",
        "second",
        (F.sum("n").over(hour.orderBy("second")) - F.col("n")).alias("before"),
        F.sum("n").over(hour.orderBy("second")).alias("upto"),
        F.sum("n").over(hour).alias("total"),
        F.max("longest").over(hour).alias("longest"),
    )
    holds_one = F.lit(False)
    for percent in DELAY_PERCENTILES.values():
        holds_one |= reached(F.col("upto"), percent) & ~reached(F.col("before"), percent)
    near = counted.join(seconds.where(holds_one), ["hour", "second"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("hour", "second").orderBy("delay"))
    return near.withColumn("upto", upto).groupBy("hour").agg(
        *[(F.min(F.when(reached(F.col("upto"), p), F.col("delay"))) / 1_000_000).alias(name) for name, p in DELAY_PERCENTILES.items()],
        (F.max("longest") / 1_000_000).alias("max_delay_s"),
    )


def topic_delivery_report(messages: DataFrame) -> DataFrame:
    """One row per UTC hour in which messages arrived; each message counts in the hour of its own arrival.

    ``rejected`` messages give no valid reading, ``late`` ones the stream
    drops. A message is ``repeated`` if it is not rejected and one with the same
    value arrived before it, in any hour. Its delay is its arrival minus its
    reading's time, negative where the vehicle's clock is ahead.
    """
    hour = time_bucket(F.col("broker_ts"), "hour").alias("hour")
    arrived = messages.groupBy(hour).agg(F.count(F.lit(1)).alias("messages"))

    marked = arrival_watermarks(valid_message_readings(messages, keep=("broker_ts",)))
    valid = marked.groupBy(hour).agg(F.count(F.lit(1)).alias("valid"), F.count_if(is_late()).alias("late"))
    readings = valid_message_readings(messages, keep=("broker_ts",))
    delays = hourly_delays(readings.select(hour, (F.unix_micros("broker_ts") - F.unix_micros("timestamp")).alias("delay")))

    # All but the first message of each value are repeats; values are compared by digest to shuffle less.
    values = valid_message_readings(messages, keep=("broker_ts", "value")).groupBy(F.unhex(F.sha2("value", 256)).alias("digest"))
    firsts = values.agg(F.min("broker_ts").alias("broker_ts")).groupBy(hour).agg(F.count(F.lit(1)).alias("firsts"))

    joined = arrived.join(valid, "hour", "left").join(firsts, "hour", "left").join(delays, "hour", "left")
    joined = joined.na.fill(0, ["valid", "late", "firsts"])
    return joined.select(
        "hour",
        "messages",
        (F.col("messages") - F.col("valid")).alias("rejected"),
        "late",
        (F.col("valid") - F.col("firsts")).alias("repeated"),
        *DELAY_PERCENTILES,
        "max_delay_s",
    )
