"""Snapshot reports and the nearest-weather table on small inputs worked out by hand."""

from __future__ import annotations

import datetime
import json
import math
import random

from dockpulse.operators.decode import decode_station_msgs, decode_weather_msgs
from dockpulse.operators.rebalancing import rebalancing_plan
from dockpulse.operators.snapshots import bike_flow, nearest_with_bikes
from tests.builders import topic


def _docs(spark, snapshots):
    """Feed documents of (doc_id, minute, places)."""
    rows = [
        (i, "feed", datetime.datetime(2024, 3, 1, 10, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=m),
         json.dumps({"countries": [{"cities": [{"places": places}]}]}))
        for i, m, places in snapshots
    ]
    return spark.createDataFrame(rows, "doc_id bigint, source string, fetched_at timestamp, payload string")


def _metres(a, b):
    la, lb = math.radians(a["lat"]), math.radians(b["lat"])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b["lng"] - a["lng"]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def test_bike_flow_counts_changes_in_the_later_hour(spark):
    bikes = [(1, 0, 5), (2, 10, 3), (3, 50, 4), (4, 70, 9), (4, 70, 9), (5, 200, 0)]
    docs = _docs(spark, [(i, m, [{"uid": 7, "bikes": b}]) for i, m, b in bikes])
    got = [(r.hour.hour, r.snapshots, r.departures, r.arrivals) for r in bike_flow(docs).orderBy("hour").collect()]
    assert got == [(10, 3, 2, 1), (11, 1, 0, 5), (13, 1, 9, 0)]


def test_nearest_station_needs_bikes_and_coordinates(spark):
    places = [
        {"uid": 1, "bikes": 0, "lat": 52.0, "lng": 21.0},
        {"uid": 1, "bikes": 4, "lat": 52.0, "lng": 21.0},
        {"uid": 2, "bikes": 3, "lat": 52.2, "lng": 21.0},
        {"uid": 3, "bikes": 1, "lat": 52.1, "lng": 21.0},
        {"uid": 4, "bikes": 9, "lat": "52.0", "lng": 21.0},
    ]
    docs = _docs(spark, [(1, 0, places), (2, 5, places[:2])])
    got = {r.doc_id: (r.station_id, r.nearest_id, r.distance_m) for r in nearest_with_bikes(docs).collect()}
    assert got[1][:2] == (1, 3) and abs(got[1][2] - 11119.49) < 0.1
    assert got[2] == (1, None, None)


def test_nearest_station_matches_a_full_comparison_anywhere(spark):
    """Crowded and lonely places, also around a pole and the date line."""
    rng = random.Random(3)
    centers = [(52.2, 21.0, 0.05), (52.2, 21.0, 2), (89.9, 0, 0.1), (10, 179.99, 0.05), (0, 0, 80)]
    places = []
    for uid in range(150):
        lat, lng, wide = centers[uid % 5]
        places.append({"uid": uid, "bikes": rng.choice([0, 0, 3]), "lat": lat + rng.uniform(-wide, wide), "lng": (lng + rng.uniform(-wide, wide) * 2 + 180) % 360 - 180})

    want = {a["uid"]: min((_metres(a, b), b["uid"]) for b in places if b["bikes"]) for a in places if not a["bikes"]}
    got = {r.station_id: (r.distance_m, r.nearest_id) for r in nearest_with_bikes(_docs(spark, [(1, 0, places)])).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][1] == want[i][1] and abs(got[i][0] - want[i][0]) < 1e-3 for i in want)


def test_nearest_station_broadcasts_no_places(spark):
    places = [{"uid": uid, "bikes": uid % 2, "lat": 52 + uid / 100, "lng": 21.0} for uid in range(20)]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast is an error
    try:
        rows = nearest_with_bikes(_docs(spark, [(1, 0, places), (2, 5, places)])).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(rows) == 20 and all(abs(r.nearest_id - r.station_id) == 1 for r in rows)


def _moves_over_all_pairs(places):
    """The plan of one document, from a sorted list of all its pairs."""
    stations = {}
    for p in places:
        stations.setdefault(p["uid"], []).append(p)
    gives, lacks, at = {}, {}, {}
    for uid, own in stations.items():
        bikes, free, racks = (sum(p[c] for p in own) for c in ("bikes", "free_racks", "bike_racks"))
        at[uid] = {c: sum(p[c] for p in own) / len(own) for c in ("lat", "lng")}
        capacity = bikes + free if bikes + free > 0 else racks if racks > 0 else 10
        if bikes / capacity < 0.1:
            lacks[uid] = capacity // 2 - bikes
        elif bikes > capacity // 2:
            gives[uid] = bikes - capacity // 2
    moves = set()
    for metres, a, b in sorted((round(_metres(at[a], at[b])), a, b) for a in gives for b in lacks):
        moved = min(gives[a], lacks[b])
        gives[a], lacks[b] = gives[a] - moved, lacks[b] - moved
        if moved:
            moves.add((a, b, moved, metres))
    return moves


def test_rebalancing_serves_the_closest_pairs_first(spark):
    """Stations on a coarse grid, so that many distances are equal; some have several places or no racks."""
    rng = random.Random(5)
    want, docs = {}, []
    for doc in range(12):
        places = [
            {"uid": rng.randrange(60), "bikes": rng.choice([0, 0, 1, 9, 20]), "free_racks": rng.choice([0, 3, 12]), "bike_racks": rng.choice([0, 15]),
             "lat": 52 + rng.randrange(5) / 100, "lng": 21 + rng.randrange(5) / 100}
            for _ in range(doc * 10)
        ]
        want[doc] = _moves_over_all_pairs(places)
        docs += [(doc, doc, [*places, {"uid": 99, "bikes": 50, "lat": None, "lng": 21.0}, {"bikes": 50, "lat": 52.0, "lng": 21.0}])] * (1 + doc % 2)
    got = {doc: set() for doc in want}
    rows = rebalancing_plan(_docs(spark, docs)).collect()
    for r in rows:
        got[r.doc_id].add((r.from_id, r.to_id, r.bikes, r.distance_m))
    assert got == want and len(rows) == sum(map(len, want.values())) > 100
    assert rebalancing_plan(_docs(spark, docs).limit(0)).count() == 0
