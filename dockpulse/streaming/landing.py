"""Continuous landing of the station topic into an append-only readings table.

Every message becomes a readings row (an unparseable value gives a row of
nulls, so the table accounts for every offset); values that are not JSON
objects are also written to a rejects table. Both writes go to the batch's own
folder with overwrite, so restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.operators.decode import decode_station_msgs
from dockpulse.sinks.tables import write_batch

READINGS_COLUMNS = [
    "partition", "offset", "station_id", "name", "bikes_available", "bike_racks", "free_racks", "timestamp", "event_time",
]


def landed_rows(station_msgs: DataFrame) -> DataFrame:
    """Each message as a readings row, with its text as ``value`` only where it is rejected.

    A batch is kept while it is written; the text would be most of what a task then holds.
    """
    text = F.when(~F.col("is_object"), F.col("value_text")).alias("value")
    return decode_station_msgs(station_msgs).select(*READINGS_COLUMNS, "topic", text, "is_object")


def start_landing(station_msgs: DataFrame, readings_path: str, rejects_path: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.select(*READINGS_COLUMNS), readings_path, batch_id)
            rejects = batch.where(~F.col("is_object")).select("topic", "partition", "offset", "value")
            write_batch(rejects, rejects_path, batch_id)
        finally:
            batch.unpersist()

    return (
        landed_rows(station_msgs).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
