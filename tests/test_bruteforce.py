"""Jobs without reference SQL, checked against plain-Python readings of the same
tables, or by round trips, at sf0.01."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from dockpulse.operators.decode import decode_alert_msgs
from dockpulse.plans import feed_queries as fq
from dockpulse.plans import topic_queries as tq
from dockpulse.schemas import ENRICHED_COLUMNS


def _docs(spark, path):
    return spark.read.parquet(path).select("doc_id", F.unix_micros("fetched_at").alias("us"), "payload").collect()


def _py_int(x):
    if isinstance(x, (bool, int, float, str)):
        return int(x)
    raise ValueError(x)


def _weather_reading(payload):
    """(status, reading or None, has_rain_1h) of one weather document, read with Python's json."""
    try:
        data = json.loads(payload)
    except ValueError:
        return "unparseable", None, None
    if not isinstance(data, dict):
        return "unparseable", None, None
    main = data.get("main")
    if not isinstance(main, dict) or "temp" not in main:
        return "no_temp", None, None
    if "rain" in data and data["rain"] is None:
        return "null_rain", None, None
    rain = data.get("rain", {})
    if not isinstance(rain, dict):
        return "bad_rain", None, None
    t, r = main["temp"], rain.get("1h", 0.0)
    return "ok", (None if t is None else float(t), None if r is None else float(r)), "1h" in rain


def test_weather_ingest_and_validation(spark, sf001):
    want_rows, want_status = [], []
    for doc_id, us, payload in _docs(spark, f"{sf001}/weather_docs.parquet"):
        status, reading, has_1h = _weather_reading(payload)
        want_status.append((doc_id, status, has_1h))
        if reading:
            want_rows.append((doc_id, *reading, us // 1_000_000))
    got = [tuple(r) for r in fq.weather_feed_ingest(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want_rows, key=repr)
    got_status = [(r.doc_id, r.status, r.has_rain_1h) for r in fq.weather_feed_validation(spark, sf001).collect()]
    assert sorted(got_status, key=repr) == sorted(want_status, key=repr)


def _station_places(payload):
    try:
        data = json.loads(payload)
        if not isinstance(data, dict):
            return "unparseable", None, 0
    except ValueError:
        return "unparseable", None, 0
    try:
        places = data["countries"][0]["cities"][0].get("places") or []
    except (KeyError, IndexError, TypeError, AttributeError):
        return "no_city", None, 0
    ignored = sum(len(c.get("cities") or []) for c in data["countries"]) - 1
    return "ok", places, ignored


def _keep(p):
    try:
        if any(k in p and p[k] is None for k in ("bikes", "bike_racks", "free_racks")):
            raise ValueError
        sid = _py_int(p["uid"]) if p.get("uid") is not None else None
        counts = [_py_int(p.get(k, 0)) for k in ("bikes", "bike_racks", "free_racks")]
    except ValueError:
        return None
    return sid, p.get("name"), counts


def test_station_validation_and_directory(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/station_docs.parquet").select("doc_id", "fetched_at", "payload").collect()
    want_status, observations = [], {}
    for doc_id, fetched_at, payload in docs:
        status, places, ignored = _station_places(payload)
        if status != "ok":
            want_status.append((doc_id, status, 0, 0, 0, 0))
            continue
        kept = [k for k in (_keep(p) for p in places) if k]
        want_status.append((doc_id, status, len(places), len(kept), len(places) - len(kept), ignored))
        for sid, name, counts in kept:
            if sid is not None:
                observations.setdefault(sid, []).append((fetched_at, doc_id, name, counts[1]))
    got_status = [tuple(r)[:1] + tuple(r)[2:] for r in fq.station_feed_validation(spark, sf001).collect()]
    assert sorted(got_status, key=repr) == sorted(want_status, key=repr)
    want_dir = []
    for sid, obs in observations.items():
        newest = max(obs, key=lambda o: (o[0], o[1]))
        want_dir.append((sid, newest[2], newest[3], min(o[0] for o in obs), max(o[0] for o in obs), len({o[1] for o in obs})))
    got_dir = [tuple(r) for r in fq.station_directory_upsert(spark, sf001).collect()]
    assert sorted(got_dir, key=repr) == sorted(want_dir, key=repr)


def test_alert_messages_round_trip(spark, sf001):
    a = tq.enriched(spark, sf001).where(F.col("occupancy_rate") < 10)
    msgs = tq.alert_messages_encode(spark, sf001)
    as_topic = msgs.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("a").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    back = decode_alert_msgs(as_topic)
    assert back.where(F.coalesce(F.col("key_text"), F.lit("-")) != F.coalesce(F.col("station_id").cast("string"), F.lit("-"))).count() == 0
    back = back.select(*ENRICHED_COLUMNS)
    assert a.exceptAll(back).count() == 0 and back.exceptAll(a).count() == 0
    for m in msgs.where(F.col("key").isNull()).collect():
        assert "station_id" not in json.loads(m.value)
