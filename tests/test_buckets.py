"""Keyed tables in buckets: merges rewrite what they touch, and a stop changes nothing for readers."""

from __future__ import annotations

import json
import random

import pytest

from dockpulse.operators.decode import decode_station_msgs
from dockpulse.operators.quality import latest_status
from dockpulse.sinks import buckets
from dockpulse.sinks.buckets import BucketedTables
from dockpulse.sinks.tables import read_stored
from dockpulse.streaming.upserts import merge_documents, merge_readings, read_directory, read_status
from tests.builders import EPOCH0, topic


def _rows_written(spark, root, table):
    return spark.read.parquet(f"{root}/{table}").count()


def test_small_batches_write_little_and_equal_a_rebuild(spark, tmp_path):
    """A full poll of 3,000 stations, then batches of two stations each, some older than what is stored."""
    root, rng = str(tmp_path / "t"), random.Random(2)
    values = [{"station_id": i, "bikes_available": i % 9, "timestamp": EPOCH0} for i in range(3000)]
    values += [{"station_id": rng.randrange(3000), "bikes_available": 50, "timestamp": EPOCH0 + rng.randrange(-60, 600)} for _ in range(24)]
    msgs = topic(spark, "s", values).persist()
    tables = BucketedTables(spark, root, hashed=64)
    merge_readings(tables, msgs.where("offset < 3000"))
    for k in range(3000, 3024, 2):
        merge_readings(tables, msgs.where(f"offset IN ({k}, {k + 1})"))
    want = latest_status(decode_station_msgs(msgs))
    assert sorted(read_status(spark, root).collect()) == sorted(want.collect())
    assert _rows_written(spark, root, "status") < 2 * 3000
    number = tables.number
    merge_readings(tables, msgs)  # nothing in it is new
    assert tables.number == number


def test_a_stopped_merge_changes_neither_table(spark, tmp_path, monkeypatch):
    """Documents are counted once, also when an earlier merge stopped between its two tables or before its record."""
    root = str(tmp_path / "t")

    def docs(*ids):
        payload = json.dumps({"countries": [{"cities": [{"places": [{"uid": 1, "name": "a"}, {"uid": 2}]}]}]})
        rows = [(i, "feed", payload) for i in ids]
        made = spark.createDataFrame(rows, "doc_id bigint, source string, payload string")
        return made.selectExpr("*", f"timestamp_seconds({EPOCH0} + doc_id * 3600) AS fetched_at")

    def counts():
        return {r.station_id: r.documents for r in read_directory(spark, root).collect()}

    assert counts() == {}
    merge_documents(BucketedTables(spark, root), docs(1, 2))
    for tables_written in (1, 2):
        tables, calls = BucketedTables(spark, root), []

        def stop_after_writing(*args):
            calls.append(args)
            if len(calls) == tables_written:
                raise RuntimeError("stopped")
            return read_stored(*args)

        with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
            patched.setattr(buckets, "read_stored", stop_after_writing)
            merge_documents(tables, docs(2, 3, 40))
        assert counts() == {1: 2, 2: 2}
    merge_documents(BucketedTables(spark, root), docs(2, 3, 40))
    merge_documents(BucketedTables(spark, root, hashed=3), docs(40, 1, 5))
    assert counts() == {1: 5, 2: 5}
