"""Declared schemas. Nothing in the jobs is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# A captured message-bus topic: the columns a Kafka source produces.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# JSON value of a station reading message; timestamp is epoch seconds.
# Text fields are parsed as VARIANT and kept only when the JSON value is a
# string, since the JSON reader would otherwise turn any value into text.
STATION_READING = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("name", T.VariantType()),
        T.StructField("bikes_available", T.IntegerType()),
        T.StructField("bike_racks", T.IntegerType()),
        T.StructField("free_racks", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# JSON value of a weather message; one city, no location key.
WEATHER_READING = T.StructType(
    [
        T.StructField("temp", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# JSON value of an alert message: the ten enriched columns; event_time is ISO-8601 text.
ALERT_VALUE = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("name", T.VariantType()),
        T.StructField("bikes_available", T.IntegerType()),
        T.StructField("bike_racks", T.IntegerType()),
        T.StructField("free_racks", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("occupancy_rate", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("event_time", T.VariantType()),
    ]
)

ENRICHED_COLUMNS = [
    "station_id",
    "name",
    "bikes_available",
    "bike_racks",
    "free_racks",
    "capacity",
    "occupancy_rate",
    "temp",
    "rain",
    "event_time",
]

# The history table keeps every enriched column except capacity.
HISTORY_COLUMNS = [c for c in ENRICHED_COLUMNS if c != "capacity"]

# The alert log also drops free_racks.
ALERT_LOG_COLUMNS = [c for c in HISTORY_COLUMNS if c != "free_racks"]

# Stored tables as they are read back, without row ids and write times.
_STORED_TYPES = {
    "station_id": "int", "name": "string", "bikes_available": "int", "bike_racks": "int", "free_racks": "int",
    "occupancy_rate": "double", "temp": "double", "rain": "double", "event_time": "timestamp",
}
HISTORY_TABLE = ", ".join(f"{c} {_STORED_TYPES[c]}" for c in HISTORY_COLUMNS) + ", event_date date"
ALERT_LOG_TABLE = ", ".join(f"{c} {_STORED_TYPES[c]}" for c in ALERT_LOG_COLUMNS) + ", event_date date"

BATCH_METRICS_TABLE = (
    "batch bigint, rows bigint, alert_rows bigint, all_clear boolean, avg_occupancy double, avg_temp double, avg_bikes double"
)

# A landed feed document.
FEED_DOC = "doc_id bigint, source string, fetched_at timestamp, payload string"

# Station feed document. Counts and the id are VARIANT so that an absent key
# (SQL null) can be told from an explicit JSON null, and so that digit strings
# and fractional numbers can be coerced the way the feed producer does.
_PLACE = "struct<uid: variant, name: string, bikes: variant, bike_racks: variant, free_racks: variant, lat: variant, lng: variant>"
STATION_FEED = f"struct<countries: array<struct<cities: array<struct<places: array<{_PLACE}>>>>>>"

# Weather feed document: main.temp and rain.1h, kept as VARIANT for the same reason.
WEATHER_FEED = "struct<main: variant, rain: variant>"
