"""Reports over the enriched history table.

History rows are (reading, weather row) pairs, so every count and mean here is
weighted by that multiplicity, repeats and double writes included, as stored.
All reports are hash aggregations: Spark combines rows inside each task before
the shuffle, so a station that holds a large share of the rows never reaches one
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.config import CLASSES, OCCUPANCY, WeatherClasses
from dockpulse.functions.classes import rain_class, round_half_up, temperature_class
from dockpulse.functions.occupancy import is_alert
from dockpulse.functions.time import utc_date, utc_hour



def _rate() -> Column:
    return F.col("occupancy_rate")


def _bikes() -> Column:
    return F.col("bikes_available")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def station_summary(history: DataFrame) -> DataFrame:
    """Per (station_id, name) group: rounded mean occupancy, bike range and record count.

    Names compare exactly, so a renamed station forms a second group; nulls form
    their own group.
    """
    return history.groupBy("station_id", "name").agg(
        round_half_up(F.avg(_rate())).alias("avg_occupancy_pct"),
        F.min(_bikes()).alias("min_bikes"),
        F.max(_bikes()).alias("max_bikes"),
        F.count(F.lit(1)).alias("number_of_records"),
    )


def emptiest_stations(history: DataFrame, k: int = 10) -> DataFrame:
    """The k (station_id, name) groups with the lowest rounded mean occupancy.

    Nulls sort last; ties break by station_id then name. The sort and limit run
    as one top-k, so only k rows per task reach the final merge.
    """
    return station_summary(history).orderBy(
        F.asc_nulls_last("avg_occupancy_pct"), F.asc_nulls_last("station_id"), F.asc_nulls_last("name")
    ).limit(k)


def with_weather_classes(history: DataFrame, classes: WeatherClasses = CLASSES) -> DataFrame:
    return history.withColumn("weather_condition", rain_class(F.col("rain"), classes)).withColumn(
        "temperature_range", temperature_class(F.col("temp"), classes)
    )


def weather_vs_occupancy(history: DataFrame, classes: WeatherClasses = CLASSES) -> DataFrame:
    """Mean occupancy and bikes per (rain class, temperature class), at most six rows.

    Sorted by mean occupancy descending with nulls first, then by the classes.
    """
    return (
        with_weather_classes(history, classes)
        .groupBy("weather_condition", "temperature_range")
        .agg(
            round_half_up(F.avg(_rate())).alias("avg_occupancy_pct"),
            round_half_up(F.avg(_bikes())).alias("avg_bikes_available"),
            F.count(F.lit(1)).alias("number_of_samples"),
        )
        .orderBy(F.desc_nulls_first("avg_occupancy_pct"), F.asc("weather_condition"), F.asc("temperature_range"))
    )


def weather_report_daily(history: DataFrame, classes: WeatherClasses = CLASSES) -> DataFrame:
    """The weather comparison per UTC day: unrounded mean occupancy and sample count."""
    return (
        with_weather_classes(history, classes)
        .withColumn("event_date", utc_date(F.col("event_time")))
        .groupBy("event_date", "weather_condition", "temperature_range")
        .agg(F.avg(_rate()).alias("avg_occupancy"), F.count(F.lit(1)).alias("samples"))
    )


def alert_share_by_weather(history: DataFrame, classes: WeatherClasses = CLASSES, below: float = OCCUPANCY.alert_below) -> DataFrame:
    """Share of rows below the alert threshold per weather class pair."""
    alert = is_alert(_rate(), below)
    return (
        with_weather_classes(history, classes)
        .groupBy("weather_condition", "temperature_range")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(alert).alias("alert_rows"))
        .withColumn("alert_share", _ratio(F.col("alert_rows"), F.col("rows")))
    )


def alert_counts_by_station(history: DataFrame, below: float = OCCUPANCY.alert_below) -> DataFrame:
    """Alerting rows per station, distinct alerting polls, first and last alert time."""
    alerts = history.where(is_alert(_rate(), below))
    return alerts.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.count_distinct("event_time").alias("alert_polls"),
        F.min("event_time").alias("first_alert"),
        F.max("event_time").alias("last_alert"),
    )


def approx_distinct_stations_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct stations and the exact row count.

    The sketch is merged across tasks, so its memory per day stays fixed however
    many rows a day holds; ``rsd`` 0.01 keeps the estimate well inside 5%.
    """
    return (
        history.where(F.col("station_id").isNotNull())
        .withColumn("event_date", utc_date(F.col("event_time")))
        .groupBy("event_date")
        .agg(
            F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def occupancy_percentiles_by_station(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: row count, median and 90th-percentile occupancy.

    ``percentile_approx`` keeps a mergeable quantile sketch per station, with
    rank error at most n / accuracy, and returns values that occur in the data.
    """
    pct = F.percentile_approx(_rate(), [0.5, 0.9], accuracy)
    return (
        history.where(F.col("station_id").isNotNull() & _rate().isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p"))
        .select("station_id", "rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def occupancy_weather_regression(history: DataFrame, min_rows: int = 3) -> DataFrame:
    """Least-squares fit occupancy = intercept + a * temp + b * rain, as one row.

    Built from population moments, which Spark aggregates with a numerically
    stable merge, so the fit is one pass with partial aggregation. The
    coefficients and r2 are null when fewer than ``min_rows`` rows qualify or the
    two predictors are collinear (the fit is not unique).
    """
    x1, x2, y = F.col("temp"), F.col("rain"), _rate()
    m = (
        history.where(x1.isNotNull() & x2.isNotNull() & y.isNotNull())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(x1).alias("m1"),
            F.avg(x2).alias("m2"),
            F.avg(y).alias("my"),
            F.var_pop(x1).alias("s11"),
            F.var_pop(x2).alias("s22"),
            F.covar_pop(x1, x2).alias("s12"),
            F.covar_pop(x1, y).alias("s1y"),
            F.covar_pop(x2, y).alias("s2y"),
            F.var_pop(y).alias("syy"),
        )
    )
    c = F.col
    det = c("s11") * c("s22") - c("s12") * c("s12")
    scale = c("s11") * c("s22")
    unique = (c("rows") >= min_rows) & (det > F.lit(1e-12) * scale) & (det > 0)
    b1 = (c("s22") * c("s1y") - c("s12") * c("s2y")) / det
    b2 = (c("s11") * c("s2y") - c("s12") * c("s1y")) / det
    fitted = m.select(
        "rows",
        F.when(unique, c("my") - b1 * c("m1") - b2 * c("m2")).alias("intercept"),
        F.when(unique, b1).alias("coef_temp"),
        F.when(unique, b2).alias("coef_rain"),
        F.when(unique & (c("syy") > 0), 1 - (c("syy") - b1 * c("s1y") - b2 * c("s2y")) / c("syy")).alias("r2"),
    )
    return fitted


def _corr(x: Column, y: Column) -> tuple[Column, Column]:
    """Row count and Pearson correlation over rows where both are known.

    Written from population moments rather than ``corr`` so that a constant
    variable gives null instead of a division by zero under ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    return n, F.when(ok, F.covar_pop(xs, ys) / F.sqrt(vx * vy))


def weather_occupancy_correlation(history: DataFrame) -> DataFrame:
    """Pearson correlation of occupancy with temperature and with rain, as one row.

    Each correlation uses the rows where both of its variables are known; it is
    null with fewer than two rows or a constant variable.
    """
    n_t, c_t = _corr(_rate(), F.col("temp"))
    n_r, c_r = _corr(_rate(), F.col("rain"))
    return history.agg(
        n_t.alias("rows_temp"), c_t.alias("corr_temp"), n_r.alias("rows_rain"), c_r.alias("corr_rain")
    )


def rain_effect_by_station(history: DataFrame) -> DataFrame:
    """Per station: rows and mean occupancy in dry and in rainy conditions, and the gap."""
    rainy = F.coalesce(F.col("rain") > 0, F.lit(False))
    out = (
        history.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count_if(~rainy).alias("dry_rows"),
            F.count_if(rainy).alias("rainy_rows"),
            F.avg(F.when(~rainy, _rate())).alias("dry_avg"),
            F.avg(F.when(rainy, _rate())).alias("rainy_avg"),
        )
    )
    return out.withColumn("rain_gap", F.col("rainy_avg") - F.col("dry_avg"))


def station_daily_occupancy(history: DataFrame) -> DataFrame:
    """Per station and UTC day: mean occupancy, bike range and rows."""
    return (
        history.withColumn("event_date", utc_date(F.col("event_time")))
        .groupBy("station_id", "event_date")
        .agg(
            F.avg(_rate()).alias("avg_occupancy"),
            F.min(_bikes()).alias("min_bikes"),
            F.max(_bikes()).alias("max_bikes"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def station_hourly_profile(history: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: mean occupancy, share of empty readings, rows."""
    return (
        history.withColumn("hour_utc", utc_hour(F.col("event_time")))
        .groupBy("station_id", "hour_utc")
        .agg(
            F.avg(_rate()).alias("avg_occupancy"),
            _ratio(F.count_if(_bikes() == 0), F.count(_bikes())).alias("empty_share"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def most_often_empty_stations(history: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with the highest share of rows with no bikes; ties by station_id."""
    return (
        history.where(F.col("station_id").isNotNull() & _bikes().isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_bikes() == 0).alias("empty_rows"))
        .withColumn("empty_share", _ratio(F.col("empty_rows"), F.col("rows")))
        .orderBy(F.desc("empty_share"), F.asc("station_id"))
        .limit(k)
    )


def station_renames(history: DataFrame) -> DataFrame:
    """Stations seen under two or more exact spellings, one row per spelling.

    The per-spelling aggregate is small, so counting spellings per station over it
    is cheap whatever the size of the history.
    """
    per_name = (
        history.where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("station_id", "name")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


CONTENT_COLUMNS = [
    "station_id",
    "name",
    "bikes_available",
    "bike_racks",
    "free_racks",
    "occupancy_rate",
    "temp",
    "rain",
    "event_time",
]


def history_double_writes(history: DataFrame) -> DataFrame:
    """Groups of history rows equal in every column but id and write time, two or more rows.

    Null equals null and names compare exactly. Identical weather rows in one
    bucket also form such groups; the report makes no judgment.
    """
    return (
        history.groupBy(*CONTENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("processed_at").alias("first_written"),
            F.max("processed_at").alias("last_written"),
        )
        .where(F.col("copies") >= 2)
    )
