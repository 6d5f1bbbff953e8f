"""Replaying topic captures as a stream, in several micro-batches with known ends.

A capture is stored as a whole, and a stream would read it as one batch. Here both
topics are landed in slices that end at the same broker times. Each micro-batch reads
one slice of each topic, so two replays see the same batches and drop the same late rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse import schemas
from dockpulse.config import JOIN, JoinSettings
from dockpulse.sources import stream_topic
from dockpulse.sources.tables import read_topic
from dockpulse.streaming.enrich import EnrichmentSinks, start_enrichment

TOPICS = ("station_msgs", "weather_msgs")
SHUFFLE_KEY = "spark.sql.shuffle.partitions"
#: Messages in one landed file, about; a slice with more is written by several tasks.
FILE_ROWS = 100_000


def slice_ends(msgs: DataFrame, slices: int) -> list[int]:
    """Broker times, in microseconds, that cut the messages into slices of about the same number."""
    shares = [i / slices for i in range(1, slices)]
    return msgs.agg(F.percentile_approx(F.unix_micros("timestamp"), shares, 1000)).first()[0] or [0] * (slices - 1)


def land_slices(msgs: DataFrame, path: str, ends: list[int]) -> int:
    """Write each slice into the same number of files, in order, and return that number.

    Messages without a broker time are in the first slice. A slice without messages
    has an empty file, so that it makes a batch of its own all the same.
    """
    number = F.lit(0)
    for end in ends:
        number += F.coalesce(F.unix_micros("timestamp") > end, F.lit(False)).cast("int")
    counts = {r["slice"]: r["count"] for r in msgs.groupBy(number.alias("slice")).count().collect()}
    files = max(1, min(counts.get(i, 0) for i in range(len(ends) + 1)) // FILE_ROWS)
    for i in range(len(ends) + 1):
        msgs.where(number == i).repartition(files).write.parquet(f"{path}/{i:06d}.parquet")
    return files


def land_captures(spark: SparkSession, data_dir: str, landing: str, slices: int = 4) -> dict[str, int]:
    """Land both topics in slices up to the same broker times; the number of files per slice of each topic."""
    captures = {name: read_topic(spark, data_dir, name) for name in TOPICS}
    ends = slice_ends(captures["station_msgs"], slices)
    return {name: land_slices(msgs.select(schemas.TOPIC.names), f"{landing}/{name}", ends) for name, msgs in captures.items()}


def replay_enrichment(spark: SparkSession, landing: str, files: dict[str, int], out: str, trigger: dict, join: JoinSettings = JOIN) -> StreamingQuery:
    """The enrichment stream over landed slices, one per micro-batch; it goes on from the checkpoint in ``out``.

    Every batch opens and stores the join state of every shuffle partition, however
    little it holds, so there are no more partitions than a slice has work for.
    """
    topics = [stream_topic(spark, f"{landing}/{name}", "", max_files_per_trigger=files[name]) for name in TOPICS]
    width = spark.conf.get(SHUFFLE_KEY)
    enough = max(spark.sparkContext.defaultParallelism, files["station_msgs"])
    spark.conf.set(SHUFFLE_KEY, str(min(int(width), enough)))  # a stream keeps the settings of its start
    try:
        return start_enrichment(*topics, EnrichmentSinks.under(out), f"{out}/checkpoint", trigger=trigger, join=join)
    finally:
        spark.conf.set(SHUFFLE_KEY, width)


def replay_with_stops(spark: SparkSession, landing: str, files: dict[str, int], out: str, stops: int = 2) -> None:
    """Replay, but stop the stream after each of the first batches and start it again from its checkpoint."""
    for _ in range(stops):
        # The first batch of a start runs at once, the next one would follow after an hour.
        query = replay_enrichment(spark, landing, files, out, {"processingTime": "1 hour"})
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        query.stop()
        if query.exception():
            raise query.exception()
    replay_enrichment(spark, landing, files, out, {"availableNow": True}).awaitTermination()


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one side has more often than the other, with the surplus of the left one as ``surplus``."""
    both = left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def stored_outputs(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """History, alert log and alert topic of an enrichment run, without row ids and write times."""
    sinks = EnrichmentSinks.under(out)
    own = ["run", "batch_id", "id", "processed_at", "sent_at"]
    return {name: spark.read.parquet(getattr(sinks, name)).drop(*own) for name in ("history", "alert_log", "alert_topic")}
