"""Per-bucket statistics of the enrichment stream, each bucket emitted once.

A tumbling event-time window of the bucket length (epoch-aligned, so it is
exactly the join bucket) is aggregated in append mode: a bucket is written once
the watermark passes its end and its state is then dropped. Spark combines rows
inside each task before the shuffle, so the one live bucket is not gathered
row by row into one task.

When the replay of a closed capture ends, no later message moves the watermark past
the last buckets. An end marker on each topic does: a message with nothing but a time
far ahead. The two lie in different buckets, so they never pair and leave no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.config import JOIN, OCCUPANCY
from dockpulse.functions.occupancy import is_alert
from dockpulse.schemas import TOPIC
from dockpulse.sources import stream_topic

#: Event times of the end markers, in the year 9000.
END_TIMES = {"station_msgs": 221_845_392_000, "weather_msgs": 221_845_478_400}


def bucket_occupancy(enriched: DataFrame, bucket_seconds: int = JOIN.bucket_seconds, below: float = OCCUPANCY.alert_below) -> DataFrame:
    window = F.window("event_time", f"{bucket_seconds} seconds")
    return enriched.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_alert(F.col("occupancy_rate"), below)).alias("alert_rows"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
    ).select(F.col("w.start").alias("bucket_start"), "rows", "alert_rows", "avg_occupancy")


def start_bucket_stats(enriched: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    return (
        bucket_occupancy(enriched)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def land_markers(spark: SparkSession, folder: str, ended: bool) -> None:
    """Land the end marker of each topic, or a file without messages to begin with."""
    for name, seconds in END_TIMES.items():
        rows = [(None, f'{{"timestamp": {seconds}}}'.encode(), name, -1, 0, None)] if ended else []
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(f"{folder}/{name}_{'end' if ended else 'begin'}.parquet")


def with_markers(spark: SparkSession, source: str, folder: str, name: str) -> DataFrame:
    """A topic as a stream that also reads its end marker."""
    return stream_topic(spark, source, name).unionByName(stream_topic(spark, folder, name))
