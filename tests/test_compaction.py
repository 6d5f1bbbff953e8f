"""Merging days of a streamed table, with stops at every step."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockpulse.sinks import compaction
from dockpulse.sinks.compaction import covered_batches, merge_days, read_merged

DAYS = [datetime.date(2024, 3, d) for d in (1, 2, 3)]


def land(spark, path, run, batch, days):
    """One made-up batch with two rows for each day."""
    rows = [(f"{run}-{batch}-{d}-{i}", i, datetime.datetime(2024, 3, d, i)) for d in days for i in range(2)]
    df = spark.createDataFrame(rows, "id string, station_id int, event_time timestamp").withColumn("event_date", F.to_date("event_time"))
    df.write.partitionBy("event_date").parquet(f"{path}/run={run}/batch_id={batch}")
    return [r[0] for r in rows]


def files(path):
    return sorted(str(p) for p in Path(path).rglob("part-*"))


def test_merges_survive_stops_and_late_rows(spark, tmp_path, monkeypatch):
    landed, merged = f"{tmp_path}/landed", f"{tmp_path}/merged"
    ids = [i for batch in range(5) for i in land(spark, landed, "a", batch, [1, 2, 3])]

    def check():
        rows = read_merged(spark, landed, merged).collect()
        assert Counter(r["id"] for r in rows) == Counter(ids)
        assert all(r["event_date"] == r["event_time"].date() for r in rows)

    check()

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    write_days = compaction.write_days
    steps = {
        "write_days": [stopped, lambda rows, path, order: (write_days(rows.where("station_id = 0"), path, order), stopped())],
        "write_record": [stopped],
    }
    for step, faults in steps.items():
        for fault in faults:
            with monkeypatch.context() as m, pytest.raises(RuntimeError):
                m.setattr(compaction, step, fault)
                merge_days(spark, landed, merged, before=DAYS[2])
            check()

    # The newest batch may be unfinished and waits.
    assert merge_days(spark, landed, merged, before=DAYS[2]) == DAYS[:2]
    check()
    assert covered_batches(spark, landed, merged).count() == 8
    before = files(tmp_path)
    assert merge_days(spark, landed, merged, before=DAYS[2]) == [] and files(tmp_path) == before

    # Rows for merged days arrive later, also from a stream with a new checkpoint.
    ids += land(spark, landed, "a", 5, [1]) + land(spark, landed, "b", 0, [2, 3])
    check()
    assert merge_days(spark, landed, merged, before=DAYS[1], stream_ended=True) == DAYS[:1]
    check()
    assert merge_days(spark, landed, merged, stream_ended=True) == DAYS[1:]
    check()
    assert merge_days(spark, landed, merged, stream_ended=True) == []
    record = compaction.read_record(spark, merged)
    assert len(record.covers) == 2
    assert all(len(files(f"{merged}/days/merge={record.days[d]}/event_date={d}")) == 1 for d in DAYS)
