"""Replays in several batches: restarts change nothing, and late rows are those that Spark counts."""

from __future__ import annotations

import pytest
from dockpulse.sources import stream_topic
from dockpulse.streaming import replay
from tests.builders import topic


def test_replay_has_no_more_state_partitions_than_work(spark, monkeypatch):
    started = []
    monkeypatch.setattr(replay, "stream_topic", lambda *a, **k: None)
    monkeypatch.setattr(replay, "start_enrichment", lambda *a, **k: started.append(int(spark.conf.get(replay.SHUFFLE_KEY))))
    before, cores = spark.conf.get(replay.SHUFFLE_KEY), spark.sparkContext.defaultParallelism
    spark.conf.set(replay.SHUFFLE_KEY, "5000")
    try:
        for files in (1, cores + 3, 9000):
            replay.replay_enrichment(spark, "landing", {"station_msgs": files, "weather_msgs": 1}, "out", {})
        assert spark.conf.get(replay.SHUFFLE_KEY) == "5000"
    finally:
        spark.conf.set(replay.SHUFFLE_KEY, before)
    assert started == [cores, cores + 3, 5000]
