"""Data-quality and operations views over the topic captures.

Ordered scans (a running maximum along a topic partition, runs of empty polls
along a station's history, gaps between weather times) are written as prefix
aggregates over chunks: an ordered window inside each chunk, plus a small
window over one summary row per chunk. A single topic partition or station can
hold a large share of all rows, and this keeps every sort bounded by the chunk
size instead of by that key's whole history, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.occupancy import is_alert
from dockpulse.functions.time import event_time, utc_date

STATUS = (
    "station_id int, name string, bikes_available int, bike_racks int, free_racks int, event_time timestamp, partition int, offset bigint"
)
_DAY = 86_400


def duplicate_messages(msgs: DataFrame) -> DataFrame:
    """Values sent more than once (distinct offsets) to the same topic partition."""
    return (
        msgs.groupBy("topic", "partition", "value")
        .agg(
            F.count_distinct("offset").alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
        .select("topic", "partition", F.col("value").cast("string").alias("value"), "copies", "first_offset", "last_offset")
    )


def late_arrivals(decoded: DataFrame, max_lag_seconds: int = 600, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Messages more than ``max_lag_seconds`` behind the newest event time already seen on their partition.

    ``decoded`` has topic, partition, offset and timestamp (epoch seconds,
    nullable). max_before is the greatest timestamp among rows with a strictly
    smaller offset; copies of one offset never see each other. Offsets are cut
    into chunks: a range window gives the maximum before each row inside its
    chunk and a window over per-chunk maxima gives the maximum of all earlier
    chunks.
    """
    part = ["topic", "partition"]
    # The chunk key is never null, so no null test is inferred for the join below
    # that would set the two branches apart and stop them sharing one shuffle.
    chunk = F.coalesce(F.floor(F.col("offset") / chunk_offsets), F.lit(0))
    d = decoded.select(*part, "offset", "timestamp").withColumn("_chunk", chunk)
    within = Window.partitionBy(*part, "_chunk").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max("timestamp").over(within))
    # The chunk maximum is taken from the window's output (the running maximum
    # including the row), so both branches keep the same window and share its
    # shuffle: the input is scanned and decoded once.
    chunks = d.groupBy(*part, "_chunk").agg(F.max(F.greatest("_in", "timestamp")).alias("_cmax"))
    earlier = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_prior", F.max("_cmax").over(earlier)).drop("_cmax")
    out = d.join(chunks, [*part, "_chunk"], "inner").withColumn("max_before", F.greatest("_in", "_prior"))
    out = out.withColumn("lag_seconds", F.col("max_before") - F.col("timestamp"))
    return out.where(F.col("timestamp").isNotNull() & (F.col("lag_seconds") > max_lag_seconds)).select(
        *part, "offset", "timestamp", "max_before", "lag_seconds"
    )


def weather_gaps(decoded_weather: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """Consecutive distinct weather times more than ``min_gap_seconds`` apart.

    The predecessor of a time is found inside its UTC day; the first time of a
    day takes the last time of the latest earlier day that has any, from a
    window over one row per day.
    """
    t = decoded_weather.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    t = t.withColumn("_day", F.floor(F.col("timestamp") / _DAY))
    t = t.withColumn("_prev", F.lag("timestamp").over(Window.partitionBy("_day").orderBy("timestamp")))
    days = t.groupBy("_day").agg(F.max("timestamp").alias("_dmax"))
    days = days.withColumn("_prior", F.lag("_dmax").over(Window.orderBy("_day"))).drop("_dmax")
    t = t.join(days, "_day").withColumn("_before", F.coalesce("_prev", "_prior"))
    gaps = t.where(F.col("_before").isNotNull() & (F.col("timestamp") - F.col("_before") > min_gap_seconds))
    return gaps.select(
        event_time(F.col("_before")).alias("gap_start"),
        event_time(F.col("timestamp")).alias("gap_end"),
        (F.col("timestamp") - F.col("_before")).alias("gap_seconds"),
    )


def flag_runs(polls: DataFrame, key: str, ts: str, flag: str, sums: dict[str, str] | None = None, mins: dict[str, str] | None = None) -> DataFrame:
    """Maximal runs of consecutive rows with ``flag`` true, per ``key`` ordered by ``ts``.

    ``polls`` has one row per (key, ts). Each row gets the number of unflagged
    rows up to it, a prefix sum computed per UTC day and carried across days
    from one row per (key, day); flagged rows sharing that number form one run.
    Returns key, run_start, run_end (epoch values of ts), rows, and the
    requested sums and minima over the run.
    """
    sums, mins = sums or {}, mins or {}
    # A never-null day key keeps the optimizer from adding a null test to one
    # branch only, so both branches share the shuffle of ``polls``.
    day = F.coalesce(F.floor(F.col(ts) / _DAY), F.lit(0))
    p = polls.withColumn("_day", day).withColumn("_busy", F.when(F.col(flag), 0).otherwise(1))
    in_day = Window.partitionBy(key, "_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("_local", F.sum("_busy").over(in_day))
    # The day's last prefix sum is found over whole rows, so that both branches need
    # the same columns and share one scan and shuffle of ``polls``.
    day_total = F.max(F.struct("_local", *[c for c in polls.columns if c != key]))["_local"]
    days = p.groupBy(key, "_day").agg(day_total.alias("_n"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prior", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    runs = p.where(F.col(flag)).join(days, [key, "_day"]).withColumn("_run", F.col("_prior") + F.col("_local"))
    return runs.groupBy(key, "_run").agg(
        F.min(ts).alias("run_start"),
        F.max(ts).alias("run_end"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(out) for out, c in sums.items()],
        *[F.min(c).alias(out) for out, c in mins.items()],
    ).drop("_run")


def empty_streaks(decoded_readings: DataFrame) -> DataFrame:
    """Runs of consecutive polls in which a station had no bikes.

    A poll is one (station, timestamp); it is empty when every reading there
    has 0 bikes (a hub sends several).
    """
    polls = (
        decoded_readings.where(
            F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull() & F.col("timestamp").isNotNull()
        )
        .groupBy("station_id", "timestamp")
        .agg(F.bool_and(F.col("bikes_available") == 0).alias("empty"))
    )
    runs = flag_runs(polls, "station_id", "timestamp", "empty")
    return runs.select(
        "station_id",
        event_time(F.col("run_start")).alias("streak_start"),
        event_time(F.col("run_end")).alias("streak_end"),
        F.col("rows").alias("polls"),
    )


def alert_episodes(history: DataFrame, below: float = 10.0) -> DataFrame:
    """Consecutive polls in which a station alerted, collapsed into episodes.

    Alerts fire for every pair and every poll, with no cooldown. Here a poll
    (station, event_time) alerts when any of its history rows is below the
    threshold; a maximal run of such polls in the station's polls is one
    episode, with its alerting rows and lowest occupancy.
    """
    h = history.where(F.col("station_id").isNotNull())
    alert = F.coalesce(F.col("occupancy_rate") < below, F.lit(False))
    polls = h.groupBy("station_id", F.unix_seconds("event_time").alias("t")).agg(
        F.bool_or(alert).alias("alerted"),
        F.count_if(alert).alias("alert_rows"),
        F.min(F.when(alert, F.col("occupancy_rate"))).alias("min_rate"),
    )
    runs = flag_runs(polls, "station_id", "t", "alerted", sums={"alert_rows": "alert_rows"}, mins={"min_occupancy": "min_rate"})
    return runs.select(
        "station_id",
        event_time(F.col("run_start")).alias("episode_start"),
        event_time(F.col("run_end")).alias("episode_end"),
        F.col("rows").alias("polls"),
        "alert_rows",
        "min_occupancy",
    )


def arrival_delay_profile(decoded: DataFrame, watermark_seconds: int = 600, accuracy: int = 10_000) -> DataFrame:
    """Per topic and UTC day of arrival: how far broker time trails event time.

    ``decoded`` has topic, ``timestamp`` (event epoch seconds) and ``arrived``
    (broker time). Returns the message count, approximate median, 95th and 99th
    percentile and maximum delay in seconds, and the share of messages later
    than the watermark delay, which a stream with that watermark would risk.
    """
    d = decoded.where(F.col("timestamp").isNotNull()).withColumn(
        "delay", F.floor(F.unix_micros("arrived") / 1_000_000) - F.col("timestamp")
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (
        d.groupBy("topic", utc_date(F.col("arrived")).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            q.alias("_q"),
            F.max("delay").alias("max_delay"),
            F.avg((F.col("delay") > watermark_seconds).cast("double")).alias("late_share"),
        )
        .select(
            "topic", "arrival_date", "messages",
            F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p95_delay"), F.col("_q")[2].alias("p99_delay"),
            "max_delay", "late_share",
        )
    )


def latest_status(decoded_readings: DataFrame) -> DataFrame:
    """Most recent reading per station: greatest timestamp, then partition, then offset."""
    r = decoded_readings.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    row = F.struct("name", "bikes_available", "bike_racks", "free_racks", "timestamp", "partition", "offset")
    return r.groupBy("station_id").agg(F.max_by(row, order).alias("_r")).select(
        "station_id",
        F.col("_r.name").alias("name"),
        F.col("_r.bikes_available").alias("bikes_available"),
        F.col("_r.bike_racks").alias("bike_racks"),
        F.col("_r.free_racks").alias("free_racks"),
        event_time(F.col("_r.timestamp")).alias("event_time"),
        F.col("_r.partition").alias("partition"),
        F.col("_r.offset").alias("offset"),
    )


def merge_latest_status(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of latest rows into the current status; an older reading never wins."""
    both = current.unionByName(batch).withColumn("timestamp", F.unix_seconds("event_time"))
    return latest_status(both)


def station_poll_coverage(decoded_readings: DataFrame) -> DataFrame:
    """Per station and UTC day: distinct polls, messages, first and last poll."""
    r = decoded_readings.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    return (
        r.withColumn("event_date", utc_date(event_time(F.col("timestamp"))))
        .groupBy("station_id", "event_date")
        .agg(
            F.count_distinct("timestamp").alias("polls"),
            F.count(F.lit(1)).alias("messages"),
            event_time(F.min("timestamp")).alias("first_poll"),
            event_time(F.max("timestamp")).alias("last_poll"),
        )
    )


def fleet_availability_by_poll(decoded_readings: DataFrame) -> DataFrame:
    """Per minute of polling: readings, distinct stations, total bikes and free racks."""
    r = decoded_readings.where(F.col("timestamp").isNotNull())
    minute = event_time(F.floor(F.col("timestamp") / 60) * 60)
    return r.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.sum(F.col("bikes_available").cast("bigint")).alias("bikes"),
        F.sum(F.col("free_racks").cast("bigint")).alias("free_racks"),
    )


def station_downtime_daily(decoded_readings: DataFrame, hold_minutes: int = 15) -> DataFrame:
    """Per station and UTC day: minutes with a known state, without a bike to rent, and without a rack to return one to.

    A poll is all of a station's readings of one minute. Its state lasts until the
    station's next poll, but no longer than ``hold_minutes``; the last poll lasts one
    minute. A station without racks never counts as full. Polls of a day are put in order
    inside one row, and only these rows are compared from day to day, so no task orders
    a station's whole history.
    """
    zero = {c: F.coalesce(F.col(c) == 0, F.lit(False)) for c in ("bikes_available", "free_racks")}
    polls = (
        decoded_readings.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("station_id", F.floor(F.col("timestamp") / 60).alias("minute"))
        .agg(
            F.bool_and(zero["bikes_available"]).alias("empty"),
            (F.bool_and(zero["free_racks"]) & F.coalesce(F.max("bike_racks") > 0, F.lit(False))).alias("full"),
        )
    )
    day_minutes = _DAY // 60
    days = polls.groupBy("station_id", F.floor(F.col("minute") / day_minutes).alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("minute", "empty", "full"))).alias("polls")
    )
    next_day = F.lead(F.col("polls")[0]["minute"]).over(Window.partitionBy("station_id").orderBy("day"))
    def with_next(p, i):
        until = F.coalesce(F.get("polls", i + 1)["minute"], F.col("next_day"))
        return F.struct(p["minute"].alias("minute"), until.alias("until"), p["empty"].alias("empty"), p["full"].alias("full"))

    p = days.withColumn("next_day", next_day).select("station_id", "day", F.explode(F.transform("polls", with_next)).alias("p"))
    until = F.col("p.until")
    held = F.when(until.isNull(), F.lit(1)).otherwise(F.least(until - F.col("p.minute"), F.lit(hold_minutes)))
    today = F.least(held, (F.col("day") + 1) * day_minutes - F.col("p.minute"))
    parts = F.array(F.struct(F.col("day"), today.alias("minutes")), F.struct((F.col("day") + 1).alias("day"), (held - today).alias("minutes")))
    covered = p.select("station_id", "p.empty", "p.full", F.explode(parts).alias("part")).where("part.minutes > 0")
    minutes = F.col("part.minutes")
    return covered.groupBy("station_id", utc_date(event_time(F.col("part.day") * _DAY)).alias("event_date")).agg(
        F.sum(minutes).alias("known_minutes"),
        F.sum(F.when(F.col("empty"), minutes).otherwise(0)).alias("empty_minutes"),
        F.sum(F.when(F.col("full"), minutes).otherwise(0)).alias("full_minutes"),
    )


def alert_delivery_audit(history: DataFrame, decoded_alerts: DataFrame) -> DataFrame:
    """Alerts in the history against alerts on the topic, per station and second.

    The stream writes both separately, so one can lack what the other has. Rows of
    both sides are counted in one grouping, where a missing station or time equals a
    missing one. An alert landed twice, at the same partition and offset, counts once.
    """
    second = F.date_trunc("second", F.col("event_time")).alias("event_time")
    stored = history.where(is_alert(F.col("occupancy_rate"))).select("station_id", second, F.lit(1).alias("stored"), F.lit(0).alias("published"))
    sent = decoded_alerts.select("station_id", second, "partition", "offset").distinct()
    both = stored.unionByName(sent.select("station_id", "event_time", F.lit(0).alias("stored"), F.lit(1).alias("published")))
    counts = both.groupBy("station_id", "event_time").agg(F.sum("stored").alias("stored"), F.sum("published").alias("published"))
    status = F.when(F.col("published") == 0, "unpublished").when(F.col("stored") == 0, "unstored").otherwise("both")
    return counts.withColumn("status", status)
