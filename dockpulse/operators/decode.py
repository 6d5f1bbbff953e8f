"""Message decoding: topic bytes to typed rows.

An absent, null or wrongly typed field is null (``"5"`` or ``1.5`` for an
integer), unknown fields are ignored and escapes are decoded. A value that is not
exactly one JSON object gives all nulls. Every message gives a row, so repeats
count. ``is_object`` tells whether the value is a JSON object, which is what sets
rejects aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse import schemas
from dockpulse.functions.parsing import explode_object, iso_instant, json_string
from dockpulse.functions.time import event_time, time_bucket


def value_text(col: str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return F.col(col).cast("string")


def decode_value(msgs: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Parse the message value once into the schema's fields, next to the ``keep`` columns.

    Adds ``value_text``, the value as text, and ``is_object``. VARIANT fields come
    out as text when the message holds a JSON string there, else null.
    """
    text = value_text()
    parsed = msgs.select(*keep, text.alias("value_text"), explode_object(text, schema.simpleString()).alias("_value"))
    fields = [
        (json_string(F.col("_value")[f.name]) if isinstance(f.dataType, T.VariantType) else F.col("_value")[f.name]).alias(f.name)
        for f in schema.fields
    ]
    return parsed.select(*keep, "value_text", *fields, F.col("_value").isNotNull().alias("is_object"))


def decode_station_msgs(msgs: DataFrame, bucket_seconds: int = 900, keep: list[str] | None = None) -> DataFrame:
    """Station readings: partition, offset, the six reading fields, event_time and bucket."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    df = decode_value(msgs, schemas.STATION_READING, keep)
    return df.withColumn("event_time", event_time(F.col("timestamp"))).withColumn(
        "bucket", time_bucket(F.col("timestamp"), bucket_seconds)
    )


def decode_weather_msgs(msgs: DataFrame, bucket_seconds: int = 900, keep: list[str] | None = None) -> DataFrame:
    """Weather rows: partition, offset, temp, rain, timestamp, weather_time and bucket."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    df = decode_value(msgs, schemas.WEATHER_READING, keep)
    return df.withColumn("weather_time", event_time(F.col("timestamp"))).withColumn(
        "bucket", time_bucket(F.col("timestamp"), bucket_seconds)
    )


def decode_alert_values(msgs: DataFrame, keep: list[str]) -> DataFrame:
    """Every alert message with its typed fields; event_time is read from ISO-8601 text in UTC."""
    return decode_value(msgs, schemas.ALERT_VALUE, keep).withColumn("event_time", iso_instant(F.col("event_time")))


def decode_alert_msgs(msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Alert messages that are JSON objects, typed; :func:`alert_msg_rejects` has the other values.

    ``key_text`` is the key as UTF-8 text.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    df = decode_alert_values(msgs.withColumn("key_text", F.col("key").cast("string")), [*keep, "key_text"])
    return df.where(F.col("is_object")).drop("is_object", "value_text")


def alert_msg_rejects(msgs: DataFrame) -> DataFrame:
    """Alert messages whose value is not a JSON object, kept for inspection."""
    df = decode_alert_values(msgs, ["topic", "partition", "offset"])
    return df.where(~F.col("is_object")).select("topic", "partition", "offset", F.col("value_text").alias("value"))


def reject_reason(decoded: DataFrame) -> DataFrame:
    """Rows of a decoded topic that cannot join, with the reason.

    'unparseable': the value is not a JSON object; 'no_timestamp': it is, but its
    timestamp is absent, null or not an integer. Other null fields are not rejects.
    """
    reason = F.when(~F.col("is_object"), F.lit("unparseable")).when(
        F.col("timestamp").isNull(), F.lit("no_timestamp")
    )
    return decoded.select(
        "topic", "partition", "offset", reason.alias("reason"), F.col("value_text").alias("value")
    ).where(F.col("reason").isNotNull())
