"""Jobs over the station and weather topic captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.config import JOIN, OCCUPANCY, JoinSettings
from dockpulse.functions.occupancy import is_alert
from dockpulse.functions.time import event_time, utc_date
from dockpulse.operators import quality
from dockpulse.operators.alerts import encode_alerts
from dockpulse.operators.decode import decode_station_msgs as decode_stations
from dockpulse.operators.decode import decode_weather_msgs as decode_weather
from dockpulse.operators.decode import reject_reason
from dockpulse.operators.enrich import alert_log_rows, enrich, low_occupancy, with_capacity
from dockpulse.operators.profile import field_profile
from dockpulse.operators.weather_lookup import nearest_weather
from dockpulse.operators.join import broadcast_is_safe, pair_with_weather, weather_matches_per_timestamp
from dockpulse.plans.sql_json import INTEGER_TYPES, NUMBER_TYPES, json_field
from dockpulse.schemas import ALERT_LOG_TABLE, HISTORY_TABLE
from dockpulse.session import run_folder
from dockpulse.sinks.buckets import BucketedTables
from dockpulse.sinks.row_ids import next_id
from dockpulse.sinks.tables import publish_messages, read_stored, with_audit_columns, write_by_date, write_history
from dockpulse.sources import read_topic, topic_row_count
from dockpulse.streaming.upserts import merge_readings, read_status

READING_FIELDS = ["station_id", "name", "bikes_available", "bike_racks", "free_racks", "timestamp"]


# Jobs of this module, by name.
JOBS = (
    "decode_station_msgs",
    "decode_weather_msgs",
    "message_rejects",
    "weather_join_pairs",
    "weather_join_hourly",
    "weather_join_5min",
    "join_multiplicity",
    "unmatched_readings",
    "reading_capacity",
    "capacity_sources",
    "low_occupancy_alerts",
    "alert_messages_encode",
    "batch_stats_daily",
    "alert_summary_daily",
    "history_backfill",
    "duplicate_messages",
    "late_arrivals",
    "weather_gaps",
    "station_poll_coverage",
    "fleet_availability_by_poll",
    "empty_streaks",
    "station_latest_status",
    "arrival_delay_profile",
    "message_field_profile",
    "readings_nearest_weather",
    "station_downtime_daily",
)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station message of the capture, decoded."""
    return decode_stations(read_topic(spark, data_dir, "station_msgs"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message of the capture, decoded."""
    return decode_weather(read_topic(spark, data_dir, "weather_msgs"))


def weather_broadcast(spark: SparkSession, data_dir: str, settings: JoinSettings = JOIN) -> bool:
    """Whether the weather side may be broadcast: its capture's row count bounds its size."""
    return broadcast_is_safe(topic_row_count(spark, data_dir, "weather_msgs"), settings)


def pairs(spark: SparkSession, data_dir: str, bucket_seconds: int, weather_columns=("temp", "rain", "offset")) -> DataFrame:
    """Reading-weather pairs of the captures with the given bucket length."""
    return pair_with_weather(
        readings(spark, data_dir),
        weather(spark, data_dir),
        bucket_seconds=bucket_seconds,
        weather_columns=weather_columns,
        broadcast=weather_broadcast(spark, data_dir),
    )


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched pairs of the whole capture, in batch."""
    return enrich(pairs(spark, data_dir, JOIN.bucket_seconds, ("temp", "rain")))


# ---- decoding -------------------------------------------------------------


def decode_station_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station message as a typed reading with event time and 15-minute bucket."""
    return readings(spark, data_dir).select("partition", "offset", *READING_FIELDS, "event_time", "bucket")


def decode_weather_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message as a typed row with weather time and 15-minute bucket."""
    return weather(spark, data_dir).select("partition", "offset", "temp", "rain", "timestamp", "weather_time", "bucket")


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station and weather messages that can never join, with the reason."""
    return reject_reason(readings(spark, data_dir)).unionByName(reject_reason(weather(spark, data_dir)))


# ---- pairing --------------------------------------------------------------


def _pair_keys(p: DataFrame) -> DataFrame:
    return p.select(
        F.col("partition").alias("reading_partition"),
        F.col("offset").alias("reading_offset"),
        "weather_offset",
        "bucket",
        (F.col("timestamp") - F.col("weather_ts")).alias("lag_seconds"),
    )


def weather_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading-weather pairs with 15-minute buckets and the 30-minute band."""
    return _pair_keys(pairs(spark, data_dir, 900, ("offset",)))


def weather_join_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with one-hour buckets, where the band removes same-hour pairs over 30 minutes apart."""
    return _pair_keys(pairs(spark, data_dir, 3600, ("offset",)))


def weather_join_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with five-minute buckets: fewer, closer pairs and less join state."""
    return _pair_keys(pairs(spark, data_dir, 300, ("offset",)))


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_matches_per_timestamp(
        readings(spark, data_dir), weather(spark, data_dir), broadcast=weather_broadcast(spark, data_dir)
    )


def join_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings pair with 0, 1, 2, ... weather rows."""
    return _matches(spark, data_dir).groupBy("pairs").agg(F.sum("readings").alias("readings"))


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: readings, those that found a weather row, and those that did not."""
    out = _matches(spark, data_dir).groupBy(utc_date(event_time(F.col("timestamp"))).alias("event_date")).agg(
        F.sum("readings").alias("readings"),
        F.sum(F.when(F.col("pairs") > 0, F.col("readings")).otherwise(0)).alias("matched"),
    )
    return out.withColumn("unmatched", F.col("readings") - F.col("matched"))


# ---- capacity -------------------------------------------------------------


def reading_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed reading's capacity, where it came from, and its occupancy."""
    r = readings(spark, data_dir).where(F.col("timestamp").isNotNull())
    return with_capacity(r, OCCUPANCY, with_source=True).select(
        "partition", "offset", "station_id", "bikes_available", "bike_racks", "free_racks",
        "capacity", "capacity_source", "occupancy_rate",
    )


def capacity_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per capacity source, with over-full and null-rate counts."""
    rc = reading_capacity(spark, data_dir)
    return rc.groupBy("capacity_source").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("occupancy_rate") > 100).alias("over_full"),
        F.count_if(F.col("occupancy_rate").isNull()).alias("null_rate"),
    )


# ---- enrichment outputs in batch ----------------------------------------


def low_occupancy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched pairs strictly below 10 percent occupancy, as stored in the alert log."""
    log = f"{run_folder(spark, 'low_occupancy_alerts')}/alert_log"
    row_id = F.monotonically_increasing_id() + next_id(spark, log)
    rows = with_audit_columns(alert_log_rows(low_occupancy(enriched(spark, data_dir))), "sent_at", row_id)
    write_by_date(rows, log, "event_time", ["event_time"], append=True)
    return read_stored(spark, log, ALERT_LOG_TABLE).drop("event_date")


def alert_messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON messages published to the alert topic, one per alerting pair."""
    topic = f"{run_folder(spark, 'alert_messages_encode')}/alert_topic"
    publish_messages(encode_alerts(low_occupancy(enriched(spark, data_dir))), topic)
    return read_stored(spark, topic, "key string, value string")


def batch_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: pair count and mean occupancy, temperature and bikes."""
    e = enriched(spark, data_dir)
    return e.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.avg("temp").alias("avg_temp"),
        F.avg("bikes_available").alias("avg_bikes"),
    )


def alert_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: pairs, alerting pairs, and whether the day was all clear."""
    e = enriched(spark, data_dir)
    out = e.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_alert(F.col("occupancy_rate"))).alias("alert_rows")
    )
    return out.withColumn("all_clear", F.col("alert_rows") == 0)


def backfill_history(spark: SparkSession, data_dir: str, target: str) -> None:
    """Replay both topic captures in batch into the history table at ``target``.

    Only the event dates present in the captures are replaced, so a rerun over
    the same captures leaves the same table.
    """
    write_history(enrich(pairs(spark, data_dir, JOIN.bucket_seconds, ("temp", "rain"))), target, next_id(spark, target))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rebuilt from the captures, partitioned by event date, as read back."""
    root = run_folder(spark, "history_backfill")
    backfill_history(spark, data_dir, f"{root}/history")
    return read_stored(spark, f"{root}/history", HISTORY_TABLE)


# ---- quality and operations ----------------------------------------------


def _both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "value"]
    return read_topic(spark, data_dir, "station_msgs").select(*cols).unionByName(
        read_topic(spark, data_dir, "weather_msgs").select(*cols)
    )


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values sent more than once to one topic partition."""
    return quality.duplicate_messages(_both_topics(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than ten minutes behind event time already seen on their partition."""
    cols = ["topic", "partition", "offset", "timestamp"]
    d = readings(spark, data_dir).select(*cols).unionByName(weather(spark, data_dir).select(*cols))
    return quality.late_arrivals(d)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far broker time trails event time, per topic and day, against the watermark delay."""
    keep = ["topic", "arrived"]
    r = decode_stations(read_topic(spark, data_dir, "station_msgs").withColumnRenamed("timestamp", "arrived"), keep=keep)
    w = decode_weather(read_topic(spark, data_dir, "weather_msgs").withColumnRenamed("timestamp", "arrived"), keep=keep)
    cols = ["topic", "timestamp", "arrived"]
    return quality.arrival_delay_profile(r.select(*cols).unionByName(w.select(*cols)))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that the messages of each topic carry per day, to notice format changes."""
    topics = [read_topic(spark, data_dir, t).select("topic", "timestamp", "value") for t in ("station_msgs", "weather_msgs", "alert_msgs")]
    return field_profile(topics[0].unionByName(topics[1]).unionByName(topics[2]))


def readings_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed reading once, with the weather nearest in time."""
    rated = with_capacity(readings(spark, data_dir), OCCUPANCY).select(
        "partition", "offset", "station_id", "name", "bikes_available", "occupancy_rate", "timestamp"
    )
    return nearest_weather(rated, weather(spark, data_dir)).select(
        "partition", "offset", "station_id", "name", "bikes_available", "occupancy_rate", "temp", "rain",
        event_time(F.col("timestamp")).alias("event_time"), "weather_time",
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of the weather feed longer than one bucket."""
    return quality.weather_gaps(weather(spark, data_dir))


def station_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and messages per station and day."""
    return quality.station_poll_coverage(readings(spark, data_dir))


def fleet_availability_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """System-wide bikes and free racks per minute of polling."""
    return quality.fleet_availability_by_poll(readings(spark, data_dir))


def empty_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive polls in which a station had no bikes."""
    return quality.empty_streaks(readings(spark, data_dir))


def station_downtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per station and day in which riders found no bike, or no rack to return one to."""
    return quality.station_downtime_daily(readings(spark, data_dir))


def station_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest reading of every station, from the current-status table after merging the capture into it."""
    root = run_folder(spark, "station_latest_status")
    merge_readings(BucketedTables(spark, root), read_topic(spark, data_dir, "station_msgs"))
    return read_status(spark, root)


# ---- reference SQL (DuckDB) ----------------------------------------------
# Decoding follows the same rules as the Spark jobs: only JSON integers count
# as INT/BIGINT, integers and decimals as DOUBLE, strings as text; anything
# else, and every field of a value that is not a JSON object, is null.


def _field(path: str, sql_type: str, json_types: tuple[str, ...]) -> str:
    return json_field(path, sql_type, json_types, guard="ok")


_INT = INTEGER_TYPES
_NUM = NUMBER_TYPES

_OBJECT_TEST = "CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok"

STATION_DECODED_CTE = f"""
station_text AS (
  SELECT topic, partition, "offset", decode(value) AS v FROM station_msgs
), station_decoded AS (
  SELECT topic, partition, "offset", v, ok,
         {_field('station_id', 'INTEGER', _INT)},
         {_field('name', 'VARCHAR', ('VARCHAR',))},
         {_field('bikes_available', 'INTEGER', _INT)},
         {_field('bike_racks', 'INTEGER', _INT)},
         {_field('free_racks', 'INTEGER', _INT)},
         {_field('timestamp', 'BIGINT', _INT)}
  FROM (SELECT *, {_OBJECT_TEST} FROM station_text)
)"""

WEATHER_DECODED_CTE = f"""
weather_text AS (
  SELECT topic, partition, "offset", decode(value) AS v FROM weather_msgs
), weather_decoded AS (
  SELECT topic, partition, "offset", v, ok,
         {_field('temp', 'DOUBLE', _NUM)},
         {_field('rain', 'DOUBLE', _NUM)},
         {_field('timestamp', 'BIGINT', _INT)}
  FROM (SELECT *, {_OBJECT_TEST} FROM weather_text)
)"""

_TS = "make_timestamp({} * 1000000)"
_DATE = "DATE '1970-01-01' + CAST(floor({} / 86400) AS INTEGER)"

DECODE_STATION_MSGS_SQL = f"""
WITH {STATION_DECODED_CTE}
SELECT partition, "offset", station_id, name, bikes_available, bike_racks, free_racks, timestamp,
       {_TS.format('timestamp')} AS event_time, CAST(floor(timestamp / 900) AS BIGINT) AS bucket
FROM station_decoded
"""

DECODE_WEATHER_MSGS_SQL = f"""
WITH {WEATHER_DECODED_CTE}
SELECT partition, "offset", temp, rain, timestamp,
       {_TS.format('timestamp')} AS weather_time, CAST(floor(timestamp / 900) AS BIGINT) AS bucket
FROM weather_decoded
"""

MESSAGE_REJECTS_SQL = f"""
WITH {STATION_DECODED_CTE}, {WEATHER_DECODED_CTE}
SELECT topic, partition, "offset", CASE WHEN NOT ok THEN 'unparseable' ELSE 'no_timestamp' END AS reason, v AS value
FROM station_decoded WHERE NOT ok OR timestamp IS NULL
UNION ALL
SELECT topic, partition, "offset", CASE WHEN NOT ok THEN 'unparseable' ELSE 'no_timestamp' END AS reason, v AS value
FROM weather_decoded WHERE NOT ok OR timestamp IS NULL
"""


def _pairs_sql(seconds: int) -> str:
    return f"""
WITH {STATION_DECODED_CTE}, {WEATHER_DECODED_CTE}
SELECT r.partition AS reading_partition, r."offset" AS reading_offset, w."offset" AS weather_offset,
       CAST(floor(r.timestamp / {seconds}) AS BIGINT) AS bucket, r.timestamp - w.timestamp AS lag_seconds
FROM station_decoded r
JOIN weather_decoded w
  ON floor(r.timestamp / {seconds}) = floor(w.timestamp / {seconds})
 AND abs(r.timestamp - w.timestamp) <= 1800
"""


WEATHER_JOIN_PAIRS_SQL = _pairs_sql(900)
WEATHER_JOIN_HOURLY_SQL = _pairs_sql(3600)
WEATHER_JOIN_5MIN_SQL = _pairs_sql(300)

_CAPACITY = """
  CASE WHEN bikes_available::BIGINT + free_racks::BIGINT BETWEEN 1 AND 2147483647
       THEN bikes_available + free_racks
       WHEN bike_racks > 0 THEN bike_racks ELSE 10 END"""

_CAPACITY_SOURCE = """
  CASE WHEN bikes_available::BIGINT + free_racks::BIGINT BETWEEN 1 AND 2147483647 THEN 'sum'
       WHEN bike_racks > 0 THEN 'racks' ELSE 'default' END"""

ENRICHED_CTE = f"""
{STATION_DECODED_CTE}, {WEATHER_DECODED_CTE},
paired AS (
  SELECT r.station_id, r.name, r.bikes_available, r.bike_racks, r.free_racks, r.timestamp,
         w.temp, w.rain
  FROM station_decoded r
  JOIN weather_decoded w
    ON floor(r.timestamp / 900) = floor(w.timestamp / 900) AND abs(r.timestamp - w.timestamp) <= 1800
), capacity AS (
  SELECT *, CAST({_CAPACITY} AS INTEGER) AS capacity FROM paired
), enriched AS (
  SELECT station_id, name, bikes_available, bike_racks, free_racks, capacity,
         (bikes_available::DOUBLE / capacity::DOUBLE) * 100.0::DOUBLE AS occupancy_rate,
         temp, rain, {_TS.format('timestamp')} AS event_time, timestamp
  FROM capacity
)"""

LOW_OCCUPANCY_ALERTS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT station_id, name, bikes_available, bike_racks, occupancy_rate, temp, rain, event_time
FROM enriched WHERE occupancy_rate < 10
"""

BATCH_STATS_DAILY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT {_DATE.format('timestamp')} AS event_date, count(*) AS rows, avg(occupancy_rate) AS avg_occupancy,
       avg(temp) AS avg_temp, avg(bikes_available) AS avg_bikes
FROM enriched GROUP BY 1
"""

ALERT_SUMMARY_DAILY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT {_DATE.format('timestamp')} AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE occupancy_rate < 10) AS alert_rows,
       count(*) FILTER (WHERE occupancy_rate < 10) = 0 AS all_clear
FROM enriched GROUP BY 1
"""

READING_CAPACITY_SQL = f"""
WITH {STATION_DECODED_CTE},
c AS (SELECT *, CAST({_CAPACITY} AS INTEGER) AS capacity, {_CAPACITY_SOURCE} AS capacity_source
      FROM station_decoded WHERE timestamp IS NOT NULL)
SELECT partition, "offset", station_id, bikes_available, bike_racks, free_racks, capacity, capacity_source,
       (bikes_available::DOUBLE / capacity::DOUBLE) * 100.0::DOUBLE AS occupancy_rate
FROM c
"""

CAPACITY_SOURCES_SQL = f"""
WITH rc AS ({READING_CAPACITY_SQL})
SELECT capacity_source, count(*) AS readings,
       count(*) FILTER (WHERE occupancy_rate > 100) AS over_full,
       count(*) FILTER (WHERE occupancy_rate IS NULL) AS null_rate
FROM rc GROUP BY capacity_source
"""

_MATCHES = f"""
{STATION_DECODED_CTE}, {WEATHER_DECODED_CTE},
per_reading AS (
  SELECT r.timestamp,
         (SELECT count(*) FROM weather_decoded w
          WHERE floor(w.timestamp / 900) = floor(r.timestamp / 900)
            AND abs(r.timestamp - w.timestamp) <= 1800) AS pairs
  FROM station_decoded r WHERE r.timestamp IS NOT NULL
)"""

JOIN_MULTIPLICITY_SQL = f"""
WITH {_MATCHES}
SELECT pairs, count(*) AS readings FROM per_reading GROUP BY pairs
"""

UNMATCHED_READINGS_SQL = f"""
WITH {_MATCHES}
SELECT {_DATE.format('timestamp')} AS event_date, count(*) AS readings,
       count(*) FILTER (WHERE pairs > 0) AS matched, count(*) FILTER (WHERE pairs = 0) AS unmatched
FROM per_reading GROUP BY 1
"""

DUPLICATE_MESSAGES_SQL = """
WITH m AS (
  SELECT topic, partition, "offset", value FROM station_msgs
  UNION ALL
  SELECT topic, partition, "offset", value FROM weather_msgs
)
SELECT topic, partition, decode(value) AS value, count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM m GROUP BY topic, partition, value
HAVING count(DISTINCT "offset") >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH {STATION_DECODED_CTE}, {WEATHER_DECODED_CTE},
m AS (
  SELECT topic, partition, "offset", timestamp FROM station_decoded
  UNION ALL
  SELECT topic, partition, "offset", timestamp FROM weather_decoded
), b AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM m
)
SELECT topic, partition, "offset", timestamp, max_before, max_before - timestamp AS lag_seconds
FROM b WHERE timestamp IS NOT NULL AND max_before - timestamp > 600
"""

WEATHER_GAPS_SQL = f"""
WITH {WEATHER_DECODED_CTE},
t AS (SELECT DISTINCT timestamp FROM weather_decoded WHERE timestamp IS NOT NULL),
p AS (SELECT timestamp, lag(timestamp) OVER (ORDER BY timestamp) AS prev FROM t)
SELECT {_TS.format('prev')} AS gap_start, {_TS.format('timestamp')} AS gap_end, timestamp - prev AS gap_seconds
FROM p WHERE timestamp - prev > 900
"""

STATION_POLL_COVERAGE_SQL = f"""
WITH {STATION_DECODED_CTE}
SELECT station_id, {_DATE.format('timestamp')} AS event_date, count(DISTINCT timestamp) AS polls,
       count(*) AS messages, {_TS.format('min(timestamp)')} AS first_poll, {_TS.format('max(timestamp)')} AS last_poll
FROM station_decoded WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

STATION_DOWNTIME_DAILY_SQL = f"""
WITH {STATION_DECODED_CTE},
p AS (
  SELECT station_id, CAST(floor(timestamp / 60) AS BIGINT) AS m,
         bool_and(coalesce(bikes_available = 0, false)) AS is_empty,
         bool_and(coalesce(free_racks = 0, false)) AND bool_or(coalesce(bike_racks > 0, false)) AS is_full
  FROM station_decoded WHERE station_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
), n AS (SELECT *, coalesce(lead(m) OVER (PARTITION BY station_id ORDER BY m), m + 1) AS until FROM p),
covered AS (SELECT station_id, is_empty, is_full, unnest(range(m, least(until, m + 15))) AS minute FROM n)
SELECT station_id, {_DATE.format('minute * 60')} AS event_date, count(*) AS known_minutes,
       count(*) FILTER (WHERE is_empty) AS empty_minutes, count(*) FILTER (WHERE is_full) AS full_minutes
FROM covered GROUP BY 1, 2
"""

FLEET_AVAILABILITY_BY_POLL_SQL = f"""
WITH {STATION_DECODED_CTE}
SELECT {_TS.format('(floor(timestamp / 60) * 60)::BIGINT')} AS minute, count(*) AS readings,
       count(DISTINCT station_id) AS stations, sum(bikes_available)::BIGINT AS bikes,
       sum(free_racks)::BIGINT AS free_racks
FROM station_decoded WHERE timestamp IS NOT NULL
GROUP BY 1
"""

EMPTY_STREAKS_SQL = f"""
WITH {STATION_DECODED_CTE},
polls AS (
  SELECT station_id, timestamp, bool_and(bikes_available = 0) AS empty
  FROM station_decoded
  WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY station_id, timestamp
), g AS (
  SELECT *, sum(CASE WHEN empty THEN 0 ELSE 1 END) OVER (PARTITION BY station_id ORDER BY timestamp
                                                          ROWS UNBOUNDED PRECEDING) AS grp
  FROM polls
)
SELECT station_id, {_TS.format('min(timestamp)')} AS streak_start, {_TS.format('max(timestamp)')} AS streak_end,
       count(*) AS polls
FROM g WHERE empty GROUP BY station_id, grp
"""

STATION_LATEST_STATUS_SQL = f"""
WITH {STATION_DECODED_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM station_decoded WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT station_id, name, bikes_available, bike_racks, free_racks, {_TS.format('timestamp')} AS event_time,
       partition, "offset"
FROM r WHERE rn = 1
"""

ENRICH_STREAM_SQL = f"""
WITH {ENRICHED_CTE}
SELECT station_id, name, bikes_available, bike_racks, free_racks, capacity, occupancy_rate, temp, rain, event_time
FROM enriched
"""

READINGS_STREAM_LANDING_SQL = f"""
WITH {STATION_DECODED_CTE}
SELECT partition, "offset", station_id, name, bikes_available, bike_racks, free_racks, timestamp,
       {_TS.format('timestamp')} AS event_time
FROM station_decoded
"""

HISTORY_BACKFILL_SQL = f"""
WITH {ENRICHED_CTE}
SELECT station_id, name, bikes_available, bike_racks, free_racks, occupancy_rate, temp, rain, event_time,
       {_DATE.format('timestamp')} AS event_date
FROM enriched
"""

BUCKET_OCCUPANCY_STREAM_SQL = f"""
WITH {ENRICHED_CTE}
SELECT {_TS.format('CAST(floor(timestamp / 900) AS BIGINT) * 900')} AS bucket_start, count(*) AS rows,
       count(*) FILTER (WHERE occupancy_rate < 10) AS alert_rows, avg(occupancy_rate) AS avg_occupancy
FROM enriched GROUP BY 1
"""

# JSON text built field by field so that null fields are left out, in the
# column order of the enriched row, with UTC millisecond timestamps.
ALERT_MESSAGES_ENCODE_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CAST(station_id AS VARCHAR) AS key,
       '{{' || concat_ws(',',
         CASE WHEN station_id IS NOT NULL THEN '"station_id":' || station_id END,
         CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
         CASE WHEN bikes_available IS NOT NULL THEN '"bikes_available":' || bikes_available END,
         CASE WHEN bike_racks IS NOT NULL THEN '"bike_racks":' || bike_racks END,
         CASE WHEN free_racks IS NOT NULL THEN '"free_racks":' || free_racks END,
         '"capacity":' || capacity,
         CASE WHEN occupancy_rate IS NOT NULL THEN '"occupancy_rate":' || CAST(occupancy_rate AS VARCHAR) END,
         CASE WHEN temp IS NOT NULL THEN '"temp":' || CAST(temp AS VARCHAR) END,
         CASE WHEN rain IS NOT NULL THEN '"rain":' || CAST(rain AS VARCHAR) END,
         '"event_time":"' || strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') || '"'
       ) || '}}' AS value
FROM enriched WHERE occupancy_rate < 10
"""

_FIELDS_OF = """
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, v, unnest(list_distinct(json_keys(v))) AS field
  FROM (SELECT topic, "timestamp", decode(value) AS v FROM {table})
  WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END"""

MESSAGE_FIELD_PROFILE_SQL = f"""
WITH f AS ({" UNION ALL ".join(_FIELDS_OF.format(table=t) for t in ("station_msgs", "weather_msgs", "alert_msgs"))}),
t AS (SELECT *, json_type(json_extract(v, '$."' || field || '"')) AS kind FROM f)
SELECT topic, event_date, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type, count(*) AS messages
FROM t GROUP BY ALL
"""

READINGS_NEAREST_WEATHER_SQL = f"""
WITH {STATION_DECODED_CTE}, {WEATHER_DECODED_CTE},
r AS (SELECT DISTINCT partition, "offset", station_id, name, bikes_available, bike_racks, free_racks, timestamp
      FROM station_decoded WHERE timestamp IS NOT NULL),
t AS (SELECT DISTINCT timestamp FROM r),
n AS (
  SELECT t.timestamp, w.timestamp AS wt, w.temp, w.rain,
         row_number() OVER (PARTITION BY t.timestamp
                            ORDER BY abs(t.timestamp - w.timestamp), w.timestamp, w.partition, w."offset") AS rn
  FROM t JOIN weather_decoded w ON w.timestamp BETWEEN t.timestamp - 1800 AND t.timestamp + 1800
), c AS (SELECT *, CAST({_CAPACITY} AS INTEGER) AS capacity FROM r)
SELECT partition, "offset", station_id, name, bikes_available,
       (bikes_available::DOUBLE / capacity::DOUBLE) * 100.0::DOUBLE AS occupancy_rate, n.temp, n.rain,
       {_TS.format('c.timestamp')} AS event_time, {_TS.format('n.wt')} AS weather_time
FROM c LEFT JOIN n ON n.timestamp = c.timestamp AND n.rn = 1
"""

HISTORY_COMPACTION_SQL = "SELECT *, CAST(event_time AS DATE) AS event_date FROM status_history"
