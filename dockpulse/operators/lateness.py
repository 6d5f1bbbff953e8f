"""Messages that a stream drops because they come after its watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_rows(readings: DataFrame, weather: DataFrame, batch_seconds: int = 600, delay_seconds: int = 600) -> DataFrame:
    """Decoded messages that the enrichment stream drops if each of its batches takes ``batch_seconds`` of broker time.

    Both inputs need ``topic``, ``partition``, ``offset``, ``timestamp`` (seconds) and
    ``arrived``, the broker time. A batch is judged by the watermark of the batch before
    it, which both topics had reached in the batches before that one: the lesser of
    their newest timestamps, less the delay, and 0 as long as one of them has none.
    Messages without a broker time are in the first batch.

    The level of a batch needs one row for each batch, so messages are never sorted or
    replayed. Returns the message's place, ``event_time``, ``arrived``, ``batch`` and ``watermark``.
    """
    columns = ["topic", "partition", "offset", "timestamp", "arrived"]
    sides = [df.where("timestamp IS NOT NULL").select(*columns, F.lit(side).alias("side")) for side, df in enumerate((readings, weather))]
    both = sides[0].unionByName(sides[1])
    first = both.agg(F.min(F.unix_seconds("arrived"))).first()[0] or 0
    batch = F.coalesce(F.floor((F.unix_seconds("arrived") - first) / batch_seconds), F.lit(0))
    dealt = both.withColumn("batch", batch.cast("long"))

    newest = dealt.groupBy("batch").agg(*[F.max(F.when(F.col("side") == side, F.col("timestamp"))).alias(f"top{side}") for side in (0, 1)])
    earlier = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -2)
    levels = [F.coalesce(F.max(f"top{side}").over(earlier) - delay_seconds, F.lit(0)) for side in (0, 1)]
    marks = newest.select("batch", F.greatest(F.least(*levels), F.lit(0)).alias("mark"))
    late = dealt.join(marks, "batch").where(F.col("timestamp") <= F.col("mark"))
    return late.select(
        "topic", "partition", "offset", F.timestamp_seconds("timestamp").alias("event_time"), "arrived", "batch",
        F.timestamp_seconds("mark").alias("watermark"),
    )
