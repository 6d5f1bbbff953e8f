"""Alert messages: encoding, decoding, defaults and rendering."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from dockpulse.operators.decode import alert_msg_rejects, decode_alert_msgs, decode_station_msgs, decode_weather_msgs
from dockpulse.plans.alert_queries import split_alerts
from tests.builders import  topic


def _as_topic(spark, messages):
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("station-alerts").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def test_non_json_alert_values_are_set_aside(spark):
    values = ['{"station_id": 9, "occupancy_rate": 5.0}', "ping", '{"name": "**bold** _x_"}']
    t = topic(spark, "station-alerts", values)
    decoded = decode_alert_msgs(t).collect()
    assert sorted(r.offset for r in decoded) == [0, 2]
    assert [r.value for r in alert_msg_rejects(t).collect()] == ["ping"]


def test_other_values_are_stored_apart(spark, tmp_path):
    msgs = topic(spark, "station-alerts", [{"station_id": 1}, "ping", {"station_id": 2}, "[1]"])
    alerts, others = split_alerts(msgs, f"{tmp_path}/messages")
    assert sorted(r.station_id for r in alerts.collect()) == [1, 2]
    assert {(r.offset, r.value) for r in others.collect()} == {(1, "ping"), (3, "[1]")}
