"""Jobs over the alert topic capture (``alert_msgs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.config import AlertDefaults
from dockpulse.operators import alerts
from dockpulse.operators.decode import decode_alert_msgs, decode_alert_values
from dockpulse.operators.quality import alert_delivery_audit as delivery_audit
from dockpulse.plans.sql_json import INTEGER_TYPES, NUMBER_TYPES, json_field
from dockpulse.schemas import ALERT_LOG_TABLE
from dockpulse.session import run_folder
from dockpulse.sinks.tables import read_stored, write_recovered_alerts
from dockpulse.sources import read_history, read_topic

ALERT_FIELDS = [
    "station_id", "name", "bikes_available", "bike_racks", "free_racks", "capacity",
    "occupancy_rate", "temp", "rain", "event_time",
]


# Jobs of this module, by name.
JOBS = (
    "alert_decode",
    "alert_defaults",
    "console_messages",
    "discord_payloads",
    "telegram_payloads",
    "alert_log_recovery",
    "alert_delivery_audit",
)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_alert_msgs(read_topic(spark, data_dir, "alert_msgs"))


def split_alerts(msgs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode the topic once and store alerts apart from the values that aren't JSON objects; returns both.

    The values set aside keep their text in ``value``.
    """
    keyed = msgs.withColumn("key_text", F.col("key").cast("string"))
    decoded = decode_alert_values(keyed, ["topic", "partition", "offset", "key_text"])
    decoded = decoded.withColumn("value", F.when(~F.col("is_object"), F.col("value_text"))).drop("value_text")
    decoded.write.partitionBy("is_object").parquet(path)
    stored = read_stored(msgs.sparkSession, path, decoded.schema)
    return stored.where("is_object").drop("is_object", "value"), stored.where("NOT is_object").select("topic", "partition", "offset", "value")


def alert_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages that are JSON objects, as typed alert rows with the key text; other values are set aside."""
    alerts, _ = split_alerts(read_topic(spark, data_dir, "alert_msgs"), f"{run_folder(spark, 'alert_decode')}/messages")
    return alerts.select("partition", "offset", "key_text", *ALERT_FIELDS)


def alert_defaults(spark: SparkSession, data_dir: str, unknown_name: str = "unknown") -> DataFrame:
    """Decoded alerts with absent fields replaced by the notifier's defaults."""
    filled = alerts.fill_alert_defaults(_decoded(spark, data_dir), AlertDefaults(name=unknown_name))
    return filled.select("partition", "offset", *ALERT_FIELDS)


def _defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.fill_alert_defaults(_decoded(spark, data_dir))


def console_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console text block per alert."""
    return alerts.console_messages(_defaulted(spark, data_dir))


def discord_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-webhook embed payload per alert."""
    return alerts.discord_payloads(_defaulted(spark, data_dir))


def telegram_payloads(spark: SparkSession, data_dir: str, chat_id: str = "alerts") -> DataFrame:
    """Chat-bot Markdown message payload per alert."""
    return alerts.telegram_payloads(_defaulted(spark, data_dir), chat_id)


def alert_log_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert log rebuilt from the alert topic, stored by day; other values are set aside."""
    root = run_folder(spark, "alert_log_recovery")
    msgs = read_topic(spark, data_dir, "alert_msgs").dropDuplicates(["partition", "offset"])
    found, _ = split_alerts(msgs, f"{root}/messages")
    write_recovered_alerts(found, f"{root}/alert_log")
    return read_stored(spark, f"{root}/alert_log", f"partition int, offset bigint, {ALERT_LOG_TABLE}")


def alert_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the history that were never published, and published ones whose history row is missing."""
    return delivery_audit(read_history(spark, data_dir), _decoded(spark, data_dir))


# ---- reference SQL (DuckDB) ----------------------------------------------


_field = json_field
_INT = INTEGER_TYPES
_NUM = NUMBER_TYPES

ALERT_DECODE_SQL = f"""
WITH t AS (SELECT partition, "offset", decode(key) AS key_text, decode(value) AS v FROM alert_msgs),
o AS (SELECT * FROM t WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
SELECT partition, "offset", key_text,
       {_field('station_id', 'INTEGER', _INT)},
       {_field('name', 'VARCHAR', ('VARCHAR',))},
       {_field('bikes_available', 'INTEGER', _INT)},
       {_field('bike_racks', 'INTEGER', _INT)},
       {_field('free_racks', 'INTEGER', _INT)},
       {_field('capacity', 'INTEGER', _INT)},
       {_field('occupancy_rate', 'DOUBLE', _NUM)},
       {_field('temp', 'DOUBLE', _NUM)},
       {_field('rain', 'DOUBLE', _NUM)},
       CASE WHEN json_type(v, '$.event_time') = 'VARCHAR'
            THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.event_time') AS TIMESTAMPTZ)) END AS event_time
FROM o
"""

ALERT_DEFAULTS_SQL = f"""
WITH d AS ({ALERT_DECODE_SQL})
SELECT partition, "offset", station_id, coalesce(name, 'unknown') AS name,
       coalesce(bikes_available, 0) AS bikes_available, bike_racks, free_racks,
       coalesce(capacity, 10) AS capacity, coalesce(occupancy_rate, 0.0::DOUBLE) AS occupancy_rate,
       coalesce(temp, 20.0::DOUBLE) AS temp, coalesce(rain, 0.0::DOUBLE) AS rain, event_time
FROM d
"""

ALERT_LOG_RECOVERY_SQL = f"""
SELECT DISTINCT partition, "offset", station_id, name, bikes_available, bike_racks, occupancy_rate, temp, rain, event_time,
       CAST(event_time AS DATE) AS event_date
FROM ({ALERT_DECODE_SQL})
"""

ALERT_DELIVERY_AUDIT_SQL = f"""
WITH s AS (SELECT station_id, date_trunc('second', timezone('UTC', event_time)) AS t, count(*) AS n
           FROM status_history WHERE occupancy_rate < 10 GROUP BY 1, 2),
p AS (SELECT station_id, date_trunc('second', event_time) AS t, count(DISTINCT (partition, "offset")) AS n
      FROM ({ALERT_DECODE_SQL}) GROUP BY 1, 2)
SELECT coalesce(s.station_id, p.station_id) AS station_id, coalesce(s.t, p.t) AS event_time,
       coalesce(s.n, 0) AS stored, coalesce(p.n, 0) AS published,
       CASE WHEN p.n IS NULL THEN 'unpublished' WHEN s.n IS NULL THEN 'unstored' ELSE 'both' END AS status
FROM s FULL JOIN p ON s.station_id IS NOT DISTINCT FROM p.station_id AND s.t IS NOT DISTINCT FROM p.t
"""

_TEXTS = f"""
WITH a AS ({ALERT_DEFAULTS_SQL}),
x AS (SELECT *, printf('%.1f', occupancy_rate) AS rate_text, printf('%.1f', temp) AS temp_text,
             printf('%.1f', rain) AS rain_text, coalesce(CAST(station_id AS VARCHAR), 'None') AS station_text
      FROM a)"""

_CONSOLE_BODY = """repeat('=', 60) || chr(10) || 'ALERT: station almost empty' || chr(10)
       || 'Station: ' || name || ' (ID: ' || station_text || ')' || chr(10)
       || 'Bikes: ' || bikes_available || ' of ' || capacity || ' available (' || rate_text || '% full)' || chr(10)
       || 'Weather: ' || temp_text || '°C, rain: ' || rain_text || ' mm' || chr(10)
       || repeat('=', 60)"""

CONSOLE_MESSAGES_SQL = f"""
{_TEXTS}
SELECT partition, "offset", station_text, rate_text, temp_text, rain_text, {_CONSOLE_BODY} AS body
FROM x
"""

DISCORD_PAYLOADS_SQL = f"""
{_TEXTS}
SELECT partition, "offset", rate_text, 15158332 AS color,
       json_object('embeds', json_array(json_object(
         'title', 'Refill request',
         'description', name || ' is due for a delivery of bikes.',
         'color', 15158332,
         'fields', json_array(
            json_object('name', 'Docked', 'value', bikes_available || '/' || capacity, 'inline', true),
            json_object('name', 'Level', 'value', rate_text || '%', 'inline', true),
            json_object('name', 'Outside', 'value', temp_text || ' °C, ' || rain_text || ' mm/h', 'inline', false)),
         'footer', json_object('text', 'dockpulse'))))::VARCHAR AS payload
FROM x
"""

_TELEGRAM_TEXT = """'Refill request' || chr(10)
       || name || ' is due for a delivery of bikes.' || chr(10)
       || 'Docked ' || bikes_available || '/' || capacity || ', level ' || rate_text || '%' || chr(10)
       || 'Outside ' || temp_text || ' °C, ' || rain_text || ' mm/h' || chr(10)
       || 'dockpulse'"""

TELEGRAM_PAYLOADS_SQL = f"""
{_TEXTS},
t AS (SELECT *, 'alerts' AS chat_id, 'Markdown' AS parse_mode, {_TELEGRAM_TEXT} AS text FROM x)
SELECT partition, "offset", chat_id, parse_mode, text,
       json_object('chat_id', chat_id, 'text', text, 'parse_mode', parse_mode)::VARCHAR AS payload
FROM t
"""

ALERT_NOTIFIER_SQL = f"""
{_TEXTS}
SELECT partition, "offset", 'console' AS channel, station_id, rate_text, {_CONSOLE_BODY} AS body
FROM x
"""

ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT partition, "offset", station_id, event_time FROM ({ALERT_DECODE_SQL})),
timed AS (SELECT * FROM a WHERE station_id IS NOT NULL AND event_time IS NOT NULL),
sent AS (
  SELECT station_id, min(event_time) AS t FROM timed GROUP BY station_id
  UNION ALL
  SELECT s.station_id, min(n.event_time) FROM sent s
  JOIN timed n ON n.station_id = s.station_id AND n.event_time >= s.t + INTERVAL 3600 SECOND GROUP BY s.station_id
),
spans AS (SELECT station_id, t, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS next_t FROM sent)
SELECT f.place.p AS partition, f.place.o AS "offset", f.station_id, f.event_time, f.held_back
FROM (SELECT min({{'t': n.event_time, 'p': n.partition, 'o': n."offset"}}) AS place, s.station_id, s.t AS event_time, count(*) - 1 AS held_back
      FROM spans s JOIN timed n ON n.station_id = s.station_id AND n.event_time >= s.t AND (s.next_t IS NULL OR n.event_time < s.next_t)
      GROUP BY s.station_id, s.t) f
UNION ALL
SELECT partition, "offset", station_id, event_time, 0 FROM a WHERE station_id IS NULL OR event_time IS NULL
"""
