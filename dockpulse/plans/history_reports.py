"""Jobs over the enriched history table (``status_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import quality, reports
from dockpulse.sources import read_history


# Jobs of this module, by name.
JOBS = (
    "station_summary",
    "emptiest_stations",
    "weather_vs_occupancy",
    "weather_report_daily",
    "alert_share_by_weather",
    "alert_counts_by_station",
    "approx_distinct_stations_daily",
    "occupancy_percentiles_by_station",
    "occupancy_weather_regression",
    "weather_occupancy_correlation",
    "rain_effect_by_station",
    "station_daily_occupancy",
    "station_hourly_profile",
    "most_often_empty_stations",
    "station_renames",
    "history_double_writes",
    "alert_episodes",
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir)


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (station, name) group: rounded mean occupancy, bike range, record count."""
    return reports.station_summary(_history(spark, data_dir))


def emptiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (station, name) groups with the lowest mean occupancy."""
    return reports.emptiest_stations(_history(spark, data_dir))


def weather_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy and bikes per rain and temperature class."""
    return reports.weather_vs_occupancy(_history(spark, data_dir))


def weather_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather comparison broken down by UTC day."""
    return reports.weather_report_daily(_history(spark, data_dir))


def alert_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often rows fall below the alert threshold per weather class pair."""
    return reports.alert_share_by_weather(_history(spark, data_dir))


def alert_counts_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting rows per station with first and last alert time."""
    return reports.alert_counts_by_station(_history(spark, data_dir))


def approx_distinct_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations per UTC day."""
    return reports.approx_distinct_stations_daily(_history(spark, data_dir))


def occupancy_percentiles_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile occupancy per station."""
    return reports.occupancy_percentiles_by_station(_history(spark, data_dir))


def occupancy_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of occupancy on temperature and rain."""
    return reports.occupancy_weather_regression(_history(spark, data_dir))


def weather_occupancy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of occupancy with temperature and with rain."""
    return reports.weather_occupancy_correlation(_history(spark, data_dir))


def rain_effect_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy per station in dry and rainy conditions."""
    return reports.rain_effect_by_station(_history(spark, data_dir))


def station_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy and bike range per station and day."""
    return reports.station_daily_occupancy(_history(spark, data_dir))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy profile per station and UTC hour of day."""
    return reports.station_hourly_profile(_history(spark, data_dir))


def most_often_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stations most often completely empty."""
    return reports.most_often_empty_stations(_history(spark, data_dir))


def station_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reported under more than one spelling."""
    return reports.station_renames(_history(spark, data_dir))


def history_double_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows stored more than once with identical content."""
    return reports.history_double_writes(_history(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting polls per station, one row per episode."""
    return quality.alert_episodes(_history(spark, data_dir))


# Reference SQL (DuckDB) over the same tables, registered as views by name.
# Dates and hours are taken from epoch seconds so they are UTC whatever the
# time zone setting; instants are returned as UTC wall-clock timestamps.

STATION_SUMMARY_SQL = """
SELECT station_id, name,
       round(avg(occupancy_rate)::DECIMAL(38,10), 2)::DOUBLE AS avg_occupancy_pct,
       min(bikes_available) AS min_bikes,
       max(bikes_available) AS max_bikes,
       count(*) AS number_of_records
FROM status_history
GROUP BY station_id, name
"""

EMPTIEST_STATIONS_SQL = STATION_SUMMARY_SQL + """
ORDER BY avg_occupancy_pct ASC NULLS LAST, station_id ASC NULLS LAST, name ASC NULLS LAST
LIMIT 10
"""

_CLASSES = """
       CASE WHEN rain > 0 THEN 'rainy' ELSE 'dry' END AS weather_condition,
       CASE WHEN temp < 10 THEN 'cold' WHEN temp BETWEEN 10 AND 20 THEN 'mild' ELSE 'warm' END AS temperature_range"""

WEATHER_VS_OCCUPANCY_SQL = f"""
WITH c AS (SELECT *, {_CLASSES} FROM status_history)
SELECT weather_condition, temperature_range,
       round(avg(occupancy_rate)::DECIMAL(38,10), 2)::DOUBLE AS avg_occupancy_pct,
       round(avg(bikes_available)::DECIMAL(38,10), 2)::DOUBLE AS avg_bikes_available,
       count(*) AS number_of_samples
FROM c
GROUP BY weather_condition, temperature_range
ORDER BY avg_occupancy_pct DESC NULLS FIRST, weather_condition, temperature_range
"""

WEATHER_REPORT_DAILY_SQL = f"""
WITH c AS (SELECT *, {_CLASSES},
                  DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS event_date
           FROM status_history)
SELECT event_date, weather_condition, temperature_range,
       avg(occupancy_rate) AS avg_occupancy, count(*) AS samples
FROM c
GROUP BY event_date, weather_condition, temperature_range
"""

ALERT_SHARE_BY_WEATHER_SQL = f"""
WITH c AS (SELECT *, {_CLASSES} FROM status_history)
SELECT weather_condition, temperature_range, count(*) AS rows,
       count(*) FILTER (WHERE occupancy_rate < 10) AS alert_rows,
       (count(*) FILTER (WHERE occupancy_rate < 10))::DOUBLE / count(*) AS alert_share
FROM c
GROUP BY weather_condition, temperature_range
"""

ALERT_COUNTS_BY_STATION_SQL = """
SELECT station_id, count(*) AS alert_rows, count(DISTINCT event_time) AS alert_polls,
       timezone('UTC', min(event_time)) AS first_alert, timezone('UTC', max(event_time)) AS last_alert
FROM status_history
WHERE occupancy_rate < 10
GROUP BY station_id
"""

APPROX_DISTINCT_STATIONS_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS event_date,
       count(DISTINCT station_id)::DOUBLE AS approx_stations, count(*) AS rows
FROM status_history
WHERE station_id IS NOT NULL
GROUP BY 1
"""

OCCUPANCY_WEATHER_REGRESSION_SQL = """
WITH m AS (
  SELECT count(*) AS rows, avg(temp) AS m1, avg(rain) AS m2, avg(occupancy_rate) AS my,
         var_pop(temp) AS s11, var_pop(rain) AS s22, covar_pop(temp, rain) AS s12,
         covar_pop(temp, occupancy_rate) AS s1y, covar_pop(rain, occupancy_rate) AS s2y,
         var_pop(occupancy_rate) AS syy
  FROM status_history
  WHERE temp IS NOT NULL AND rain IS NOT NULL AND occupancy_rate IS NOT NULL
), f AS (
  SELECT *, s11 * s22 - s12 * s12 AS det FROM m
), b AS (
  SELECT *, (rows >= 3 AND det > 1e-12 * s11 * s22 AND det > 0) AS ok,
         (s22 * s1y - s12 * s2y) / nullif(det, 0) AS b1,
         (s11 * s2y - s12 * s1y) / nullif(det, 0) AS b2
  FROM f
)
SELECT rows,
       CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN ok THEN b1 END AS coef_temp,
       CASE WHEN ok THEN b2 END AS coef_rain,
       CASE WHEN ok AND syy > 0 THEN 1 - (syy - b1 * s1y - b2 * s2y) / syy END AS r2
FROM b
"""

WEATHER_OCCUPANCY_CORRELATION_SQL = """
SELECT count(*) FILTER (WHERE occupancy_rate IS NOT NULL AND temp IS NOT NULL) AS rows_temp,
       CASE WHEN count(*) FILTER (WHERE occupancy_rate IS NOT NULL AND temp IS NOT NULL) >= 2
             AND var_pop(occupancy_rate) FILTER (WHERE temp IS NOT NULL) > 0
             AND var_pop(temp) FILTER (WHERE occupancy_rate IS NOT NULL) > 0
            THEN corr(occupancy_rate, temp) END AS corr_temp,
       count(*) FILTER (WHERE occupancy_rate IS NOT NULL AND rain IS NOT NULL) AS rows_rain,
       CASE WHEN count(*) FILTER (WHERE occupancy_rate IS NOT NULL AND rain IS NOT NULL) >= 2
             AND var_pop(occupancy_rate) FILTER (WHERE rain IS NOT NULL) > 0
             AND var_pop(rain) FILTER (WHERE occupancy_rate IS NOT NULL) > 0
            THEN corr(occupancy_rate, rain) END AS corr_rain
FROM status_history
"""

RAIN_EFFECT_BY_STATION_SQL = """
WITH c AS (SELECT *, coalesce(rain > 0, false) AS rainy FROM status_history WHERE station_id IS NOT NULL)
SELECT station_id,
       count(*) FILTER (WHERE NOT rainy) AS dry_rows,
       count(*) FILTER (WHERE rainy) AS rainy_rows,
       avg(occupancy_rate) FILTER (WHERE NOT rainy) AS dry_avg,
       avg(occupancy_rate) FILTER (WHERE rainy) AS rainy_avg,
       avg(occupancy_rate) FILTER (WHERE rainy) - avg(occupancy_rate) FILTER (WHERE NOT rainy) AS rain_gap
FROM c
GROUP BY station_id
"""

STATION_DAILY_OCCUPANCY_SQL = """
SELECT station_id,
       DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS event_date,
       avg(occupancy_rate) AS avg_occupancy,
       min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
       count(*) AS rows
FROM status_history
GROUP BY 1, 2
"""

STATION_HOURLY_PROFILE_SQL = """
SELECT station_id,
       CAST(CAST(floor(epoch(event_time) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour_utc,
       avg(occupancy_rate) AS avg_occupancy,
       CASE WHEN count(bikes_available) > 0
            THEN (count(*) FILTER (WHERE bikes_available = 0))::DOUBLE / count(bikes_available) END AS empty_share,
       count(*) AS rows
FROM status_history
GROUP BY 1, 2
"""

MOST_OFTEN_EMPTY_STATIONS_SQL = """
SELECT station_id, count(*) AS rows,
       count(*) FILTER (WHERE bikes_available = 0) AS empty_rows,
       (count(*) FILTER (WHERE bikes_available = 0))::DOUBLE / count(*) AS empty_share
FROM status_history
WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL
GROUP BY station_id
ORDER BY empty_share DESC, station_id
LIMIT 10
"""

STATION_RENAMES_SQL = """
WITH n AS (
  SELECT station_id, name, timezone('UTC', min(event_time)) AS first_seen,
         timezone('UTC', max(event_time)) AS last_seen, count(*) AS rows
  FROM status_history
  WHERE station_id IS NOT NULL AND name IS NOT NULL
  GROUP BY station_id, name
)
SELECT * FROM n
WHERE station_id IN (SELECT station_id FROM n GROUP BY station_id HAVING count(*) >= 2)
"""

HISTORY_DOUBLE_WRITES_SQL = """
SELECT station_id, name, bikes_available, bike_racks, free_racks, occupancy_rate, temp, rain,
       timezone('UTC', event_time) AS event_time, count(*) AS copies,
       timezone('UTC', min(processed_at)) AS first_written, timezone('UTC', max(processed_at)) AS last_written
FROM status_history
GROUP BY station_id, name, bikes_available, bike_racks, free_racks, occupancy_rate, temp, rain, event_time
HAVING count(*) >= 2
"""

ALERT_EPISODES_SQL = """
WITH polls AS (
  SELECT station_id, event_time,
         coalesce(bool_or(occupancy_rate < 10), false) AS alerted,
         count(*) FILTER (WHERE occupancy_rate < 10) AS alert_rows,
         min(occupancy_rate) FILTER (WHERE occupancy_rate < 10) AS min_rate
  FROM status_history WHERE station_id IS NOT NULL
  GROUP BY station_id, event_time
), g AS (
  SELECT *, sum(CASE WHEN alerted THEN 0 ELSE 1 END)
              OVER (PARTITION BY station_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS grp
  FROM polls
)
SELECT station_id, timezone('UTC', min(event_time)) AS episode_start, timezone('UTC', max(event_time)) AS episode_end,
       count(*) AS polls, sum(alert_rows) AS alert_rows, min(min_rate) AS min_occupancy
FROM g WHERE alerted GROUP BY station_id, grp
"""

# Exact nearest-rank percentiles: the smallest value whose rank reaches
# ceil(q * n). The quantile sketch keeps every value while a station's rows fit
# its buffer, so it returns exactly these; beyond that it stays within n / 10000
# ranks of them.
OCCUPANCY_PERCENTILES_BY_STATION_SQL = """
WITH r AS (
  SELECT station_id, occupancy_rate AS v,
         row_number() OVER (PARTITION BY station_id ORDER BY occupancy_rate) AS rn,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM status_history
  WHERE station_id IS NOT NULL AND occupancy_rate IS NOT NULL
)
SELECT station_id, max(n) AS rows,
       min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(v) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90
FROM r GROUP BY station_id
"""

REPORT_ROLLUP_DAILY_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, station_id, name,
       CASE WHEN rain > 0 THEN 'rainy' ELSE 'dry' END AS weather_condition,
       CASE WHEN temp < 10 THEN 'cold' WHEN temp <= 20 THEN 'mild' ELSE 'warm' END AS temperature_range,
       count(*) AS rows, count(occupancy_rate) AS rate_rows, sum(occupancy_rate) AS rate_sum,
       count(bikes_available) AS bikes_rows, CAST(sum(bikes_available) AS BIGINT) AS bikes_sum,
       min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes
FROM status_history GROUP BY ALL
"""
