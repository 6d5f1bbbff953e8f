"""Batch and streaming readers.

Tables are Parquet files named ``<name>.parquet`` inside a data folder. Topic
captures have the columns of a message-bus source (key, value, topic, partition,
offset, timestamp), so the same decoders run over a capture, a file stream of
new captures, or a live Kafka subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; projections and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A captured topic in batch."""
    return read_table(spark, data_dir, name)


def topic_row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Row count of a capture; answered from Parquet footers without reading values."""
    return read_table(spark, data_dir, name).count()


def read_history(spark: SparkSession, data_dir: str, name: str = "status_history") -> DataFrame:
    """The enriched history table."""
    return read_table(spark, data_dir, name)


def read_docs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Landed feed documents: doc_id, source, fetched_at, payload."""
    return read_table(spark, data_dir, name)


def stream_topic(
    spark: SparkSession,
    source: str,
    name: str,
    *,
    kafka_bootstrap: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream.

    With ``kafka_bootstrap`` it subscribes to topic ``name`` on that broker (the
    Kafka connector must be on the class path). Otherwise ``source`` is a folder
    into which captures named ``<name>*.parquet`` are landed, each a Parquet file
    or a folder of part files, read as a file stream with the topic schema.
    """
    if kafka_bootstrap:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_bootstrap)
            .option("subscribe", name)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    reader = spark.readStream.schema(schemas.TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source.rstrip('/')}/{name}*.parquet")


def stream_docs(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed feed documents as a stream: Parquet files named ``<name>*.parquet`` in the folder ``source``."""
    reader = spark.readStream.schema(schemas.FEED_DOC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source.rstrip('/')}/{name}*.parquet")


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    *,
    num_partitions: int = 64,
) -> DataFrame:
    """The history table from a relational database, read in parallel ranges of ``id``.

    The id bounds are read first (one small query), then ``num_partitions``
    tasks each read one range, so the scan is not a single connection. Needs
    the database's JDBC driver on the class path.
    """
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b", properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
