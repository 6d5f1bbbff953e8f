"""Feed documents: the ingest rules, checked on made-up documents and against a
plain-Python reading of the landed documents."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from dockpulse.operators import feeds
from dockpulse.plans import feed_queries as fq

T0 = datetime.datetime(2024, 3, 1, 0, 0, 25, 500000, tzinfo=datetime.timezone.utc)


def _docs(spark, payloads, start=1, fetched=None):
    rows = [
        (start + i, "feed", fetched[i] if fetched else T0 + datetime.timedelta(minutes=6 * i), p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, source string, fetched_at timestamp, payload string")


def _station_doc(*cities, countries_extra=0):
    country = {"cities": [{"places": places} for places in cities]}
    return json.dumps({"countries": [country] + [{"cities": [{"places": []}]}] * countries_extra})


def test_irregular_station_places(spark):
    doc = _station_doc(
        [
            {"uid": "12", "bikes": 1.9},
            {"bikes": 2, "name": "no id"},
            {"uid": None, "bikes": 3},
            {"uid": 20, "bikes": None},
            {"uid": 21, "bikes": "x"},
            {"uid": 22, "bikes": -2.7, "bike_racks": " 4", "free_racks": "3.9"},
            {"uid": 23, "bikes": 4, "bike_racks": 10},
        ],
        [{"uid": 99, "bikes": 1}],
        countries_extra=1,
    )
    df = _docs(spark, [doc, '{"countries": []}', "<html>502</html>", '{"countries": [{"cities": []}]}'])
    got = sorted(map(tuple, feeds.station_readings(df).drop("doc_id").collect()), key=repr)
    ts = int(T0.timestamp())
    assert got == sorted(
        [
            (12, None, 1, 0, 0, ts),
            (None, "no id", 2, 0, 0, ts),
            (None, None, 3, 0, 0, ts),
            (23, None, 4, 10, 0, ts),
        ],
        key=repr,
    )
    v = {r.doc_id: tuple(r)[2:] for r in feeds.station_doc_validation(df).collect()}
    assert v[1] == ("ok", 7, 4, 3, 2)
    assert v[2] == ("no_city", 0, 0, 0, 0)
    assert v[3] == ("unparseable", 0, 0, 0, 0)
    assert v[4] == ("no_city", 0, 0, 0, 0)


def test_irregular_weather_docs(spark):
    payloads = [
        '{"main": {"temp": 5.5}}',
        '{"main": {"temp": 5.5}, "rain": {"3h": 2.0}}',
        '{"main": {"temp": 5.5}, "rain": {"1h": null}}',
        '{"main": {"temp": null}, "rain": {"1h": 0.7}}',
        '{"main": {"feels_like": 1.0}}',
        '{"main": {"temp": 5.5}, "rain": null}',
        '{"cod": 429, "message": "limit"}',
        '{"main": {"temp": 5',
        '{"main": {"temp": 7}, "rain": {"1h": 1}}',
    ]
    df = _docs(spark, payloads)
    got = {r.doc_id: (r.temp, r.rain) for r in feeds.weather_readings(df).collect()}
    assert got == {1: (5.5, 0.0), 2: (5.5, 0.0), 3: (5.5, None), 4: (None, 0.7), 9: (7.0, 1.0)}
    status = {r.doc_id: (r.status, r.has_rain_1h) for r in feeds.weather_doc_validation(df).collect()}
    assert status[5] == ("no_temp", None) and status[6] == ("null_rain", None)
    assert status[7] == ("no_temp", None) and status[8] == ("unparseable", None)
    assert status[2] == ("ok", False) and status[3] == ("ok", True)


def _py_int(x):
    if isinstance(x, (bool, int, float, str)):
        return int(x)
    raise ValueError(x)


def test_station_ingest_matches_python_reading(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/station_docs.parquet").select(
        "doc_id", F.unix_micros("fetched_at").alias("us"), "payload"
    )
    want = []
    for doc_id, us, payload in docs.toLocalIterator():
        try:
            data = json.loads(payload)
            places = data["countries"][0]["cities"][0].get("places") or []
        except (ValueError, KeyError, IndexError, TypeError, AttributeError):
            continue
        for p in places:
            try:
                if any(k in p and p[k] is None for k in ("bikes", "bike_racks", "free_racks")):
                    raise ValueError
                sid = _py_int(p["uid"]) if p.get("uid") is not None else None
                counts = [_py_int(p.get(k, 0)) for k in ("bikes", "bike_racks", "free_racks")]
            except ValueError:
                continue
            want.append((doc_id, sid, p.get("name"), *counts, us // 1_000_000))
    got = [tuple(r) for r in fq.station_feed_ingest(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_directory_merges_in_any_order_equal_rebuild(spark, sf001):
    places = feeds.station_places(spark.read.parquet(f"{sf001}/station_docs.parquet")).where(~F.col("rejected"))
    full = feeds.station_directory(places).drop("newest_fetch")
    cut = places.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early, late = places.where(F.col("doc_id") <= cut), places.where(F.col("doc_id") > cut)
    # Late fetches first, then the early ones, then the late ones again (a replay).
    d1, docs1 = feeds.merge_directory(None, None, late)
    d2, docs2 = feeds.merge_directory(d1, docs1, early)
    d3, _ = feeds.merge_directory(d2, docs2, late)
    want = sorted(map(tuple, full.collect()), key=repr)
    assert sorted(map(tuple, d3.drop("newest_fetch").collect()), key=repr) == want
    e1, edocs = feeds.merge_directory(None, None, early)
    e2, _ = feeds.merge_directory(e1, edocs, late)
    assert sorted(map(tuple, e2.drop("newest_fetch").collect()), key=repr) == want


def test_reading_messages_write_nulls(spark):
    df = spark.createDataFrame([(1, None, 0, 0, 0, 5)], "station_id int, name string, bikes_available int, bike_racks int, free_racks int, timestamp bigint")
    msg = feeds.reading_messages(df, df.columns).first()
    assert msg.key is None and json.loads(msg.value)["name"] is None
