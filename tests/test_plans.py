"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from dockpulse.operators import feeds
from dockpulse.operators.decode import decode_alert_values
from dockpulse.plans import alert_queries as aq
from dockpulse.plans import feed_queries as fq
from dockpulse.plans import history_reports as hr
from dockpulse.plans import topic_queries as tq
from dockpulse.sources import read_docs, read_topic


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BATCH_JOBS = [
    hr.emptiest_stations, hr.weather_vs_occupancy, hr.station_renames, hr.occupancy_percentiles_by_station,
    tq.weather_join_pairs, tq.join_multiplicity, tq.batch_stats_daily, tq.late_arrivals, tq.empty_streaks,
    tq.duplicate_messages, tq.weather_gaps, aq.discord_payloads,
    fq.station_feed_ingest, fq.weather_feed_validation, fq.station_directory_upsert,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_udf_or_pairwise_join(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_history_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(hr.station_summary(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == ["bikes_available", "name", "occupancy_rate", "station_id"]


def test_weather_side_is_broadcast_and_each_value_parsed_once(spark, sf001):
    text = plan_text(tq.weather_join_pairs(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    scans = len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))
    assert text.count("from_json(") == scans == 2


def test_backfilled_history_prunes_dates(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    tq.backfill_history(spark, sf001, target)
    first = spark.read.parquet(target)
    n1 = first.count()
    tq.backfill_history(spark, sf001, target)
    again = spark.read.parquet(target)
    assert again.count() == n1
    day = again.select(F.min("event_date")).first()[0]
    text = plan_text(again.where(F.col("event_date") == F.lit(day)))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", text)


def station_feed_readings(spark, data_dir):
    return feeds.station_readings(read_docs(spark, data_dir, "station_docs"))


def weather_feed_readings(spark, data_dir):
    return feeds.weather_readings(read_docs(spark, data_dir, "weather_docs"))


def station_directory_rebuild(spark, data_dir):
    return feeds.station_directory(feeds.station_places(read_docs(spark, data_dir, "station_docs")))


def located_places(spark, data_dir):
    return feeds.station_places(read_docs(spark, data_dir, "station_docs"), located=True)


def feed_outcomes(spark, data_dir):
    return feeds.station_outcomes(read_docs(spark, data_dir, "station_docs"))


def alert_values(spark, data_dir):
    return decode_alert_values(read_topic(spark, data_dir, "alert_msgs"), ["partition", "offset"])


JSON_JOBS = [
    tq.decode_station_msgs, tq.message_rejects, tq.batch_stats_daily, tq.late_arrivals,
    tq.empty_streaks, tq.unmatched_readings, alert_values, aq.console_messages,
    fq.station_feed_validation, fq.weather_feed_validation, fq.station_bike_flow, located_places, feed_outcomes,
    station_feed_readings, weather_feed_readings, station_directory_rebuild,
]


@pytest.mark.parametrize("job", JSON_JOBS, ids=[j.__name__ for j in JSON_JOBS])
def test_each_scanned_value_is_parsed_once(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    scans = len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))
    assert text.count("from_json(") == scans


ONE_SCAN_JOBS = [
    (tq.join_multiplicity, 2), (tq.unmatched_readings, 2), (tq.duplicate_messages, 2), (tq.late_arrivals, 2),
    (tq.empty_streaks, 1), (tq.readings_nearest_weather, 2), (tq.message_field_profile, 3),
    (hr.history_double_writes, 1), (hr.alert_episodes, 1), (fq.station_bike_flow, 1), (located_places, 1),
]


@pytest.mark.parametrize("job,tables", ONE_SCAN_JOBS, ids=[j.__name__ for j, _ in ONE_SCAN_JOBS])
def test_each_table_is_scanned_once(spark, sf001, job, tables):
    df = job(spark, sf001)
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Stages that reuse a shuffle print the reused plan again, under the number of the first one.
    scans = {line.split("FileScan")[1] for line in executed.splitlines() if "FileScan parquet" in line}
    assert len(scans) == tables
