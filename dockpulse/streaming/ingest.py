"""Feed ingest: landed documents in, topic messages and quarantine out.

Runs over a table of landed documents or over a stream of newly landed ones.
Readings are published as unkeyed JSON messages with every field written, nulls
included; rejected places and documents that give no reading go to a
quarantine table with the reason. Stream outputs are written per micro-batch
with overwrite, so restarts neither lose nor double messages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockpulse.operators import feeds
from dockpulse.sinks.tables import publish_messages, read_stored, write_batch

STATION_FIELDS = ["station_id", "name", "bikes_available", "bike_racks", "free_racks", "timestamp"]
WEATHER_FIELDS = ["temp", "rain", "timestamp"]


@dataclass(frozen=True)
class Feed:
    """How one kind of document becomes readings and quarantined rows, which have a ``reason``."""

    outcomes: Callable[[DataFrame], DataFrame]
    quarantined: list[str]
    fields: list[str]


FEEDS = {
    "station": Feed(feeds.station_outcomes, ["doc_id", "fetched_at", "reason", "place_index"], STATION_FIELDS),
    "weather": Feed(feeds.weather_outcomes, ["doc_id", "fetched_at", "reason"], WEATHER_FIELDS),
}


def ingest(docs: DataFrame, kind: str, root: str, *, topic: str | None = None, kafka_bootstrap: str | None = None) -> DataFrame:
    """Batch ingest of a table of landed documents into ``root``, a new folder for each run; returns the stored readings.

    Documents are read and parsed once; messages and quarantine are made from what is stored then.
    """
    feed = FEEDS[kind]
    outcomes = feed.outcomes(docs)
    outcomes.write.parquet(f"{root}/outcomes")
    stored = read_stored(docs.sparkSession, f"{root}/outcomes", outcomes.schema)
    readings = stored.where("reason IS NULL").select("doc_id", *feed.fields)
    publish_messages(feeds.reading_messages(readings, feed.fields), f"{root}/messages", topic=topic, kafka_bootstrap=kafka_bootstrap)
    stored.where("reason IS NOT NULL").select(*feed.quarantined).write.parquet(f"{root}/quarantine")
    return readings


def start_ingest(
    docs: DataFrame,
    kind: str,
    messages_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    topic: str | None = None,
    kafka_bootstrap: str | None = None,
) -> StreamingQuery:
    """Streaming ingest of newly landed documents."""
    feed = FEEDS[kind]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            messages = feeds.reading_messages(batch.where("reason IS NULL"), feed.fields)
            publish_messages(messages, messages_path, topic=topic, kafka_bootstrap=kafka_bootstrap, batch_id=batch_id)
            write_batch(batch.where("reason IS NOT NULL").select(*feed.quarantined), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return (
        feed.outcomes(docs).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )
