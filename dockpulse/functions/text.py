"""Text rendering of figures for notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column) -> Column:
    """One decimal, rounding the exact binary value half to even: 6.25 gives '6.2', 0.05 gives '0.1'.

    ``format_number`` with a pattern uses Java's DecimalFormat, which rounds the
    exact binary value and never inserts grouping separators for this pattern.
    """
    return F.call_function("format_number", x, F.lit("0.0"))


def id_text(station_id: Column, null_text: str = "None") -> Column:
    """Station id as decimal text, with explicit text for a missing id."""
    return F.coalesce(station_id.cast("string"), F.lit(null_text))
