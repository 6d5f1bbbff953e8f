"""Daily sums of the history, from which its reports follow without a scan of all rows.

Each update adds up only the batches that came since the last one and stores their sums
by date. Sums of the same group from several updates are added when they are read, so
late rows and updates in any order lead to the same totals. As with merged days, a small
record tells which batches are summed; sums without a record are never read.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.classes import round_half_up
from dockpulse.operators.reports import with_weather_classes
from dockpulse.sinks.compaction import new_batches, read_record, write_record

GROUP = ["event_date", "station_id", "name", "weather_condition", "temperature_range"]
SUMS = ["rows", "rate_rows", "rate_sum", "bikes_rows", "bikes_sum"]
ROLLUP = (
    "event_date date, station_id int, name string, weather_condition string, temperature_range string, rows bigint, rate_rows bigint, "
    "rate_sum double, bikes_rows bigint, bikes_sum bigint, min_bikes int, max_bikes int"
)


def daily_sums(history: DataFrame) -> DataFrame:
    """The sums of history rows with an ``event_date``."""
    return with_weather_classes(history).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("occupancy_rate").alias("rate_rows"), F.sum("occupancy_rate").alias("rate_sum"),
        F.count("bikes_available").alias("bikes_rows"), F.sum("bikes_available").alias("bikes_sum"),
        F.min("bikes_available").alias("min_bikes"), F.max("bikes_available").alias("max_bikes"),
    )


def add_up(sums: DataFrame, group: list[str]) -> DataFrame:
    """Sums of fewer or the same groups from stored ones."""
    return sums.groupBy(*group).agg(*[F.sum(c).alias(c) for c in SUMS], F.min("min_bikes").alias("min_bikes"), F.max("max_bikes").alias("max_bikes"))


def update_rollup(spark: SparkSession, landed: str, rollup: str, stream_ended: bool = False) -> list[datetime.date]:
    """Add the batches that came since the last update; returns the days that they have rows for."""
    state, batches = read_record(spark, rollup), spark.read.parquet(landed)
    fresh, days, upto = new_batches(batches, state, datetime.date.max, stream_ended)
    if days:
        folder = uuid.uuid4().hex
        sums = daily_sums(batches.where(fresh))
        sums.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{rollup}/sums/update={folder}")
        write_record(spark, rollup, (state.number + 1, datetime.date.max, upto, folder, days))
    return days


def read_rollup(spark: SparkSession, rollup: str) -> DataFrame:
    """One row for each day, station, name and weather class."""
    paths = [f"{rollup}/sums/update={folder}" for folder in read_record(spark, rollup).folders]
    if not paths:
        return spark.createDataFrame([], ROLLUP)
    return add_up(spark.read.schema(ROLLUP).option("basePath", f"{rollup}/sums").parquet(*paths), GROUP)


def _mean(sum_: str, count: str) -> Column:
    return round_half_up(F.when(F.col(count) > 0, F.col(sum_) / F.col(count)))


def summary_from_sums(sums: DataFrame) -> DataFrame:
    """The summary of every station and name, as from the history itself."""
    return add_up(sums, ["station_id", "name"]).select(
        "station_id", "name", _mean("rate_sum", "rate_rows").alias("avg_occupancy_pct"), "min_bikes", "max_bikes", F.col("rows").alias("number_of_records")
    )


def emptiest_from_sums(sums: DataFrame, k: int = 10) -> DataFrame:
    """The stations with the lowest mean occupancy."""
    order = [F.asc_nulls_last(c) for c in ("avg_occupancy_pct", "station_id", "name")]
    return summary_from_sums(sums).orderBy(*order).limit(k)


def weather_from_sums(sums: DataFrame) -> DataFrame:
    """Mean occupancy and bikes per rain and temperature class."""
    classes = ["weather_condition", "temperature_range"]
    return add_up(sums, classes).select(
        *classes, _mean("rate_sum", "rate_rows").alias("avg_occupancy_pct"), _mean("bikes_sum", "bikes_rows").alias("avg_bikes_available"),
        F.col("rows").alias("number_of_samples"),
    ).orderBy(F.desc_nulls_first("avg_occupancy_pct"), *classes)
