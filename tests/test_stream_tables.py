"""The live status table and the repair of stored minutes. All messages here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.rollup import minute_rollup
from fleetlens.session import scratch_path
from fleetlens.sources.messages import MESSAGE_ORDER, file_messages, valid_message_readings
from fleetlens.streaming import live_status
from tests.test_minute_stream import ARRIVALS, _messages

# A reading after the late ones, whose distance and lane change start from one of them.
TOPIC = [*ARRIVALS, ("10:03:08", 0, "10:03:07", "B", 0.0), ("10:09:00", 0, "10:08:59", "A", 3.0)]


@pytest.mark.parametrize("order", [range(9), [8, 2, 0, 5, 1, 3, 7, 6, 4]])
@pytest.mark.parametrize("cuts", [[0, 9], [0, 1, 5, 9]])
def test_live_status_does_not_depend_on_the_delivery(spark, order, cuts):
    work = scratch_path(spark, "live")
    assert live_status.read_live_status(spark, f"{work}/table").count() == 0
    for start, end in zip(cuts, cuts[1:]):
        for i in list(order)[start:end]:
            _messages(spark, TOPIC[i : i + 1], i).write.mode("append").parquet(f"{work}/feed")
        feed = file_messages(spark, f"{work}/feed")
        live_status.start_live_status(feed, f"{work}/table", f"{work}/checkpoint", available_now=True).awaitTermination()
    rows = live_status.read_live_status(spark, f"{work}/table")
    assert tuple(rows.columns) == live_status.STATUS_COLUMNS
    times = [F.date_format(c, "HH:mm:ss") for c in ("timestamp", "broker_ts")]
    found = sorted(map(tuple, rows.select("vehicle_id", *times, "steering_angle", "latitude").collect()))
    assert found == [("", "10:03:00", "10:03:05", 0.0, None), ("A", "10:08:59", "10:09:00", 3.0, None), ("B", "10:03:07", "10:03:08", 0.0, None)]


def test_a_repeated_micro_batch_gives_the_same_table(spark):
    status = live_status.LiveStatus(scratch_path(spark, "live"))
    for batch, part in ((0, TOPIC[:5]), (1, TOPIC[5:]), (1, TOPIC[5:])):
        status(_messages(spark, part, 0), batch)
        last = sorted(map(str, live_status.read_live_status(spark, status.path).collect()))
        assert len(last) == (2 if batch == 0 else 3)
