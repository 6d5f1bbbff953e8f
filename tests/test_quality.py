"""Ordered scans written as chunked prefix aggregates agree with brute force."""

from __future__ import annotations

import datetime
import random

from dockpulse.operators import quality

DAY = 86_400
T0 = 1709251200 - 3 * 3600  # late evening, so runs cross midnight


def _ts(t):
    return datetime.datetime.fromtimestamp(t, datetime.timezone.utc).replace(tzinfo=None)


def test_late_arrivals_across_offset_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for part in (0, 1):
        t = T0
        for off in range(60):
            t += 60
            ts = None if rnd.random() < 0.1 else t - (rnd.choice([0, 0, 0, 900, 1500, 4000]))
            rows.append(("station-readings", part, off, ts))
            if rnd.random() < 0.1:
                rows.append(("station-readings", part, off, ts))  # landed twice
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp bigint")
    want = []
    for tp, p, o, ts in rows:
        before = [x[3] for x in rows if x[0] == tp and x[1] == p and x[2] < o and x[3] is not None]
        mb = max(before) if before else None
        if ts is not None and mb is not None and mb - ts > 600:
            want.append((tp, p, o, ts, mb, mb - ts))
    for chunk in (7, 1 << 20):
        got = [tuple(r) for r in quality.late_arrivals(df, chunk_offsets=chunk).collect()]
        assert sorted(got) == sorted(want)
    assert want


def test_empty_streaks_across_days(spark):
    rnd = random.Random(3)
    rows = []
    for station in (1, 7700):
        for i in range(400):
            ts = T0 + 60 * i
            banks = 3 if station == 7700 else 1
            empty_poll = (i // 17) % 2 == 0 and rnd.random() < 0.9
            for _ in range(banks):
                bikes = 0 if empty_poll else rnd.choice([0, 1, 2])
                rows.append((station, bikes, ts))
    df = spark.createDataFrame(rows, "station_id int, bikes_available int, timestamp bigint")
    polls = {}
    for s, b, t in rows:
        polls.setdefault((s, t), []).append(b)
    want = []
    for s in (1, 7700):
        run = []
        for t in sorted(t for (st, t) in polls if st == s):
            if all(b == 0 for b in polls[(s, t)]):
                run.append(t)
            elif run:
                want.append((s, _ts(run[0]), _ts(run[-1]), len(run)))
                run = []
        if run:
            want.append((s, _ts(run[0]), _ts(run[-1]), len(run)))
    got = [tuple(r) for r in quality.empty_streaks(df).collect()]
    assert sorted(got) == sorted(want)
    assert any(w[1].date() != w[2].date() for w in want)


def test_weather_gaps_across_days(spark):
    times = [T0 + 300 * i for i in range(30)] + [T0 + 300 * 29 + 2000, T0 + DAY + 100, T0 + DAY + 100, T0 + DAY + 400]
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "timestamp bigint")
    distinct = sorted(set(times))
    want = [(_ts(a), _ts(b), b - a) for a, b in zip(distinct, distinct[1:]) if b - a > 900]
    got = [tuple(r) for r in quality.weather_gaps(df).collect()]
    assert sorted(got) == sorted(want) and len(want) == 2


def test_duplicate_messages_by_value(spark):
    rows = [
        ("t", 0, 1, b"a"), ("t", 0, 2, b"a"), ("t", 0, 2, b"a"), ("t", 0, 3, b"b"),
        ("t", 1, 4, b"a"), ("t", 0, 5, b"b"), ("t", 0, 6, b"c"), ("t", 0, 6, b"c"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    got = sorted(tuple(r) for r in quality.duplicate_messages(df).collect())
    assert got == [("t", 0, "a", 2, 1, 2), ("t", 0, "b", 2, 3, 5)]


def test_double_writes_treat_negative_zero_and_nulls_as_equal(spark):
    from dockpulse.operators.reports import history_double_writes

    schema = (
        "id bigint, station_id int, name string, bikes_available int, bike_racks int, free_racks int, "
        "occupancy_rate double, temp double, rain double, event_time timestamp, processed_at timestamp"
    )
    t = _ts(T0)
    rows = [
        (1, 1, "A", 0, 10, 10, 0.0, -0.0, None, t, _ts(T0 + 5)),
        (2, 1, "A", 0, 10, 10, 0.0, 0.0, None, t, _ts(T0 + 9)),
        (3, 1, "a", 0, 10, 10, 0.0, 0.0, None, t, _ts(T0 + 9)),
        (4, None, None, None, 10, None, None, 1.5, 0.0, t, _ts(T0 + 1)),
        (5, None, None, None, 10, None, None, 1.5, 0.0, t, _ts(T0 + 2)),
    ]
    got = history_double_writes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.station_id is None, r.copies, r.first_written, r.last_written) for r in got) == [
        (False, 2, _ts(T0 + 5), _ts(T0 + 9)),
        (True, 2, _ts(T0 + 1), _ts(T0 + 2)),
    ]


def test_downtime_holds_states_for_a_while_and_past_midnight(spark):
    day = 1709251200  # midnight, UTC
    rows = [
        (1, day - 600, 0, 5, 10), (1, day - 599, 2, 0, 10),  # a hub: not all of its places are empty
        (1, day - 300, 0, 5, 10), (1, day - 300, 0, 5, 10),  # holds for 15 minutes, ten of them on the next day
        (1, day + 3600, 9, 0, 0), (1, day + 3660, 9, 0, 9),  # without racks nothing is full; the last poll holds a minute
        (2, day, None, None, 4), (None, day, 0, 0, 4), (2, None, 0, 0, 4),
    ]
    df = spark.createDataFrame(rows, "station_id int, timestamp bigint, bikes_available int, free_racks int, bike_racks int")
    got = {(r[0], r[1].isoformat()): tuple(r[2:]) for r in quality.station_downtime_daily(df).collect()}
    assert got == {(1, "2024-02-29"): (10, 5, 0), (1, "2024-03-01"): (12, 10, 1), (2, "2024-03-01"): (1, 0, 0)}


def test_delivery_audit_pairs_missing_ids_and_counts_copies_once(spark):
    at = _ts(T0)
    stored = [(1, at, 5.0), (1, at + datetime.timedelta(milliseconds=400), 0.0), (None, at, 9.0), (2, at, 10.0), (3, at, None), (4, at, 1.0)]
    sent = [(1, at, 0, 1), (1, at, 0, 1), (None, at, 0, 2), (2, at, 0, 3), (5, None, 1, 1)]
    history = spark.createDataFrame(stored, "station_id int, event_time timestamp, occupancy_rate double")
    alerts = spark.createDataFrame(sent, "station_id int, event_time timestamp, partition int, offset bigint")
    got = {(r.station_id, r.event_time): tuple(r[2:]) for r in quality.alert_delivery_audit(history, alerts).collect()}
    assert got == {
        (1, at): (2, 1, "both"), (None, at): (1, 1, "both"), (2, at): (0, 1, "unstored"), (4, at): (1, 0, "unpublished"), (5, None): (0, 1, "unstored"),
    }
