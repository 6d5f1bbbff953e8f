"""Which fields and JSON types the messages of a topic carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.parsing import explode_object
from dockpulse.functions.time import utc_date
from dockpulse.operators.decode import value_text


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def field_profile(msgs: DataFrame) -> DataFrame:
    """Messages per topic, UTC day of the broker time, top-level field and JSON type.

    Fields are found in the messages. Values that are not JSON objects don't
    count; a field that an object repeats counts once, with its first value.
    """
    objects = msgs.select(
        "topic", utc_date(F.col("timestamp")).alias("event_date"), explode_object(value_text(), "map<string,variant>").alias("_o")
    )
    fields = objects.select("topic", "event_date", "_o", F.explode(F.array_distinct(F.map_keys("_o"))).alias("field"))
    typed = fields.withColumn("json_type", json_type(F.element_at("_o", F.col("field"))))
    return typed.groupBy("topic", "event_date", "field", "json_type").agg(F.count(F.lit(1)).alias("messages"))
