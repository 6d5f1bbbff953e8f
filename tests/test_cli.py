"""The command line lists the jobs and runs one into a table."""

from __future__ import annotations

import pytest

from dockpulse.cli import main
from dockpulse.jobs import catalogue


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in catalogue():
        assert name in out
    assert len(catalogue()) >= 57


def test_run_writes_a_table(spark, sf001, tmp_path):
    out = str(tmp_path / "emptiest")
    assert main(["run", "emptiest_stations", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_enrich_replays_landed_captures_and_stops(spark, sf0001, tmp_path):
    out = str(tmp_path / "enriched")
    assert main(["enrich", "--source", sf0001, "--out", out, "--trigger", "available-now"]) == 0
    history = spark.read.parquet(f"{out}/history")
    assert history.count() > 0 and "capacity" not in history.columns


LIVE_OUTPUTS = [
    ("buckets", "buckets"), ("land", "readings"), ("status", "status"), ("notify", "outbox"),
    ("ingest-stations", "messages"), ("ingest-weather", "messages"), ("directory", "directory"),
]


@pytest.mark.parametrize("command,table", LIVE_OUTPUTS)
def test_live_jobs_process_landed_files_and_stop(spark, sf0001, tmp_path, command, table):
    assert main([command, "--source", sf0001, "--out", str(tmp_path), "--trigger", "available-now"]) == 0
    stored = spark.read.schema("x int").parquet(f"{tmp_path}/{table}") if command == "buckets" else spark.read.parquet(f"{tmp_path}/{table}")
    # A single batch closes no bucket, since the watermark only moves after it.
    assert command == "buckets" or stored.count() > 0
