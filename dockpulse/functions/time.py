"""Event-time helpers. All of them are exact and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_FIRST_AND_LAST_SECOND = (-62_135_596_800, 253_402_300_799)


def event_time(epoch_seconds: Column) -> Column:
    """Epoch seconds to an instant, with no local-time round trip; null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(epoch_seconds.between(*_FIRST_AND_LAST_SECOND), epoch_seconds))


def time_bucket(epoch_seconds: Column, seconds: int) -> Column:
    """Index of the epoch-aligned tumbling bucket; rounds down for negatives too."""
    return F.floor(epoch_seconds / F.lit(seconds)).cast("bigint")


def bucket_start(bucket: Column, seconds: int) -> Column:
    """First instant of a bucket index."""
    return F.timestamp_seconds(bucket * F.lit(seconds))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")
