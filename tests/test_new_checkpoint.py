"""A stream that starts with a new checkpoint adds to the stored tables."""

from __future__ import annotations

from dockpulse.sources import stream_topic
from dockpulse.streaming.landing import start_landing
from dockpulse.streaming.upserts import read_status, start_status_upsert

NOW = {"availableNow": True}


def test_tables_keep_their_rows(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/station_msgs.parquet")
    parts = [messages.where("offset % 2 = 0"), messages.where("offset % 2 = 1")]
    stations = set()
    for k, part in enumerate(parts):
        part.write.parquet(f"{tmp_path}/in{k}/station_msgs.parquet")
        source = stream_topic(spark, f"{tmp_path}/in{k}", "station_msgs")
        start_landing(source, f"{tmp_path}/readings", f"{tmp_path}/rejects", f"{tmp_path}/c{k}", trigger=NOW).awaitTermination()
        start_status_upsert(source, f"{tmp_path}/status", f"{tmp_path}/s{k}", trigger=NOW).awaitTermination()
        current = {r["station_id"] for r in read_status(spark, f"{tmp_path}/status").collect()}
        assert stations <= current
        stations = current
    assert spark.read.parquet(f"{tmp_path}/readings").count() == messages.count()
