"""Scalar column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockpulse.functions import (
    id_text,
    one_decimal,
    rain_class,
    round_half_up,
    temperature_class,
    time_bucket,
    utc_date,
    utc_hour,
)


def test_time_bucket_rounds_down_for_negatives(spark):
    df = spark.createDataFrame([(-1,), (0,), (899,), (900,), (-900,), (-901,)], "t bigint")
    got = [r[0] for r in df.select(time_bucket(F.col("t"), 900)).collect()]
    assert got == [-1, 0, 0, 1, -1, -2]


def test_one_decimal_rounds_exact_binary_half_even(spark):
    df = spark.createDataFrame([(6.25,), (0.05,), (20.0,), (-0.04,), (1234.56,), (0.15,)], "x double")
    assert [r[0] for r in df.select(one_decimal(F.col("x"))).collect()] == [
        f"{v:.1f}" for v in (6.25, 0.05, 20.0, -0.04, 1234.56, 0.15)
    ]


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [1.01, 2.68, -1.01, None]


def test_weather_classes_with_nulls_and_bounds(spark):
    df = spark.createDataFrame([(None, None), (0.0, 9.99), (0.1, 10.0), (0.0, 20.0), (0.0, 20.01)], "rain double, temp double")
    got = [tuple(r) for r in df.select(rain_class(F.col("rain")), temperature_class(F.col("temp"))).collect()]
    assert got == [("dry", "warm"), ("dry", "cold"), ("rainy", "mild"), ("dry", "mild"), ("dry", "warm")]


def test_utc_date_and_hour_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        df = spark.createDataFrame([(1709251199,), (1709251200,)], "t bigint")
        out = df.select(utc_date(F.timestamp_seconds("t")).cast("string"), utc_hour(F.timestamp_seconds("t"))).collect()
        assert [tuple(r) for r in out] == [("2024-02-29", 23), ("2024-03-01", 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_id_text_spells_out_missing_id(spark):
    df = spark.createDataFrame([(7,), (None,)], "i int")
    assert [r[0] for r in df.select(id_text(F.col("i"))).collect()] == ["7", "None"]
