"""Keyed current-state tables kept up to date from streams.

The station directory merges each batch of landed station documents; the
current status merges each batch of station readings. Both merges keep the
newest observation per station by an explicit ordering, so an older record
never replaces a newer one, and applying batches in any order or grouping
gives the same table as a rebuild from all input. A merge rewrites only the
buckets of stations that the batch has something new for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockpulse.operators import feeds, quality
from dockpulse.operators.decode import decode_station_msgs
from dockpulse.sinks.buckets import BucketedTables, touched


def merge_documents(tables: BucketedTables, docs: DataFrame) -> None:
    """Merge landed station documents into the table ``directory``.

    The table ``documents`` has the ids merged so far, in a bucket for each day of
    fetching, so that a document counts once and a batch looks only into its own days.
    """
    spark = docs.sparkSession
    day = F.coalesce(F.floor(F.unix_seconds("fetched_at") / 86_400), F.lit(0)).cast("int")
    places = feeds.station_places(docs).where(~F.col("rejected") & F.col("station_id").isNotNull())
    places = places.select("doc_id", "fetched_at", "station_id", "name", "bike_racks", day.alias("bucket")).persist()
    merged = tables.read(spark, "documents", touched(places))
    fresh = places if merged is None else places.join(merged, "doc_id", "left_anti")
    fresh = fresh.withColumn("day", F.col("bucket")).withColumn("bucket", tables.bucket_of("station_id")).persist()
    stations = touched(fresh)
    if stations:
        known = tables.read(spark, "directory", stations)
        directory, _ = feeds.merge_directory(None if known is None else known.drop("bucket"), None, fresh)
        ids = fresh.select("doc_id", F.col("day").alias("bucket")).distinct()
        if merged is not None:
            ids = ids.unionByName(merged.where(F.col("bucket").isin(touched(ids))))
        tables.replace(spark, {"directory": directory.withColumn("bucket", tables.bucket_of("station_id")), "documents": ids})
    fresh.unpersist()
    places.unpersist()


def merge_readings(tables: BucketedTables, msgs: DataFrame) -> None:
    """Merge station messages into the table ``status``; stations without a newer reading keep their row."""
    spark = msgs.sparkSession
    latest = quality.latest_status(decode_station_msgs(msgs)).withColumn("bucket", tables.bucket_of("station_id")).persist()
    newer, changed = latest, touched(latest)
    known = tables.read(spark, "status", changed)
    if known is not None:
        order = F.struct("event_time", "partition", "offset")
        before = known.select("station_id", order.alias("before"))
        newer = latest.join(before, "station_id", "left").where(F.col("before").isNull() | (order > F.col("before"))).drop("before")
        changed = touched(newer)
        known = tables.read(spark, "status", changed)
    if changed:
        rows = newer if known is None else quality.merge_latest_status(known.drop("bucket"), newer.drop("bucket"))
        tables.replace(spark, {"status": rows.withColumn("bucket", tables.bucket_of("station_id"))})
    latest.unpersist()


def read_directory(spark: SparkSession, root: str) -> DataFrame:
    """The current station directory."""
    stored = BucketedTables(spark, root).read(spark, "directory")
    return spark.createDataFrame([], feeds.DIRECTORY) if stored is None else stored.drop("bucket", "newest_fetch")


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of every station."""
    stored = BucketedTables(spark, root).read(spark, "status")
    return spark.createDataFrame([], quality.STATUS) if stored is None else stored.drop("bucket")


def start_directory_upsert(docs: DataFrame, root: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of landed station documents into the directory at ``root``."""
    tables = BucketedTables(docs.sparkSession, root)
    return (
        docs.writeStream.foreachBatch(lambda df, _: merge_documents(tables, df))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


def start_status_upsert(station_msgs: DataFrame, root: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of station messages into the current status at ``root``."""
    tables = BucketedTables(station_msgs.sparkSession, root)
    return (
        station_msgs.writeStream.foreachBatch(lambda df, _: merge_readings(tables, df))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
