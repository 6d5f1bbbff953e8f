"""Column expressions: pure functions from Columns to a Column, all JVM-side."""

from dockpulse.functions.classes import rain_class, round_half_up, temperature_class
from dockpulse.functions.text import id_text, one_decimal
from dockpulse.functions.time import bucket_start, event_time, time_bucket, utc_date, utc_hour

__all__ = [
    "bucket_start",
    "event_time",
    "id_text",
    "one_decimal",
    "rain_class",
    "round_half_up",
    "temperature_class",
    "time_bucket",
    "utc_date",
    "utc_hour",
]
