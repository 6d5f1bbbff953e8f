"""Approximate and fitted statistics checked against exact computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dockpulse.operators import reports
from dockpulse.operators.decode import decode_station_msgs
from dockpulse.plans import topic_queries as tq


def test_percentiles_within_rank_bound(spark, sf001):
    h = spark.read.parquet(f"{sf001}/status_history.parquet")
    got = {r.station_id: r for r in reports.occupancy_percentiles_by_station(h).collect()}
    rates = {}
    for sid, rate in h.where(F.col("station_id").isNotNull() & F.col("occupancy_rate").isNotNull()).select(
        "station_id", "occupancy_rate"
    ).toLocalIterator():
        rates.setdefault(sid, []).append(rate)
    assert set(got) == set(rates)
    for sid, vals in rates.items():
        v = np.sort(np.array(vals))
        n = len(v)
        assert got[sid].rows == n
        for q, est in ((0.5, got[sid].p50), (0.9, got[sid].p90)):
            assert est in set(vals)
            # With ties a value covers the ranks count(< v) + 1 .. count(<= v).
            lo, hi = np.searchsorted(v, est, side="left"), np.searchsorted(v, est, side="right")
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    h = spark.read.parquet(f"{sf001}/status_history.parquet")
    got = {r.event_date: r for r in reports.approx_distinct_stations_daily(h).collect()}
    exact = (
        h.where(F.col("station_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("d"))
        .agg(F.count_distinct("station_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    for e in exact:
        assert abs(got[e.d].approx_stations - e.n) <= 0.05 * e.n
        assert got[e.d].rows == e.rows


def test_regression_matches_least_squares(spark, sf001):
    h = spark.read.parquet(f"{sf001}/status_history.parquet")
    fit = reports.occupancy_weather_regression(h).first()
    pdf = h.select("temp", "rain", "occupancy_rate").dropna().toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.temp, pdf.rain])
    coef, *_ = np.linalg.lstsq(x, pdf.occupancy_rate, rcond=None)
    resid = pdf.occupancy_rate - x @ coef
    r2 = 1 - (resid**2).sum() / ((pdf.occupancy_rate - pdf.occupancy_rate.mean()) ** 2).sum()
    assert fit.rows == len(pdf)
    assert np.allclose([fit.intercept, fit.coef_temp, fit.coef_rain, fit.r2], [*coef, r2], rtol=1e-6, atol=1e-9)


def test_regression_degenerate_cases(spark):
    collinear = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 6.0), (3.0, 6.0, 8.0), (4.0, 8.0, 1.0)], "temp double, rain double, occupancy_rate double")
    r = reports.occupancy_weather_regression(collinear).first()
    assert r.rows == 4 and r.intercept is None and r.r2 is None
    few = spark.createDataFrame([(1.0, 0.0, 5.0), (2.0, 1.0, 6.0)], "temp double, rain double, occupancy_rate double")
    assert reports.occupancy_weather_regression(few).first().coef_temp is None


def test_correlation_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 3.0, 0.0), (2.0, 5.0, 0.0), (4.0, 1.0, 0.0)], "occupancy_rate double, temp double, rain double")
    r = reports.weather_occupancy_correlation(df).first()
    assert r.rows_temp == 3 and r.corr_rain is None
    assert abs(r.corr_temp - np.corrcoef([1, 2, 4], [3, 5, 1])[0, 1]) < 1e-12


def test_arrival_delay_profile_against_exact(spark, sf001):
    got = {(r.topic, r.arrival_date): r for r in tq.arrival_delay_profile(spark, sf001).collect()}
    keep = ["topic", "arrived"]
    raw = spark.read.parquet(f"{sf001}/station_msgs.parquet").withColumnRenamed("timestamp", "arrived")
    d = decode_station_msgs(raw, keep=keep).where(F.col("timestamp").isNotNull())
    d = d.select(
        "topic", F.to_date("arrived").alias("day"), (F.floor(F.unix_micros("arrived") / 1_000_000) - F.col("timestamp")).alias("delay")
    ).toPandas()
    for (topic, day), g in d.groupby(["topic", "day"]):
        r = got[(topic, day)]
        v = np.sort(g.delay.to_numpy())
        n = len(v)
        assert r.messages == n and r.max_delay == v[-1]
        assert abs(r.late_share - (v > 600).mean()) < 1e-12
        for q, est in ((0.5, r.p50_delay), (0.95, r.p95_delay), (0.99, r.p99_delay)):
            lo, hi = np.searchsorted(v, est, side="left"), np.searchsorted(v, est, side="right")
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n
