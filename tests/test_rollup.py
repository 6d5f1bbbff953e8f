"""Stored daily sums: updates read new batches only and lead to the reports of a full scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockpulse.functions.time import utc_date
from dockpulse.operators import reports
from dockpulse.sinks.rollup import daily_sums, emptiest_from_sums, read_rollup, summary_from_sums, update_rollup, weather_from_sums
from tests.helpers import rows_of, same_bag


def test_updates_equal_a_full_scan(spark, sf0001, tmp_path):
    history = spark.read.parquet(f"{sf0001}/status_history.parquet")
    landed, rollup = f"{tmp_path}/landed", f"{tmp_path}/rollup"
    # Each day's rows come in two batches, so the second update brings late rows for every day.
    parts = [history.where("id % 2 = 0"), history.where("id % 2 = 1")]
    read = []
    for batch, part in enumerate(parts):
        part.withColumn("event_date", utc_date(F.col("event_time"))).write.partitionBy("event_date").parquet(f"{landed}/run=a/batch_id={batch}")
        read.append(update_rollup(spark, landed, rollup, stream_ended=True))
    assert read[0] == read[1] and update_rollup(spark, landed, rollup, stream_ended=True) == []
    sums = read_rollup(spark, rollup)
    whole = daily_sums(history.withColumn("event_date", utc_date(F.col("event_time"))))
    assert sums.columns == whole.columns and same_bag(rows_of(sums), rows_of(whole))
    assert rows_of(emptiest_from_sums(sums)) == rows_of(reports.emptiest_stations(history))
    assert rows_of(weather_from_sums(sums)) == rows_of(reports.weather_vs_occupancy(history))
    assert same_bag(rows_of(summary_from_sums(sums)), rows_of(reports.station_summary(history)))
