"""Table and topic writers.

Stored tables are Parquet. Stream outputs are written per micro-batch into the
folder ``run=<stream id>/batch_id=<n>`` of the table with overwrite, so a batch
replayed after a failure or restart replaces its own earlier attempt instead of
adding to it. The stream id is kept in the checkpoint: a stream that starts with
a new checkpoint counts its batches from 0 again, but adds to what is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dockpulse.functions.time import utc_date
from dockpulse.schemas import ALERT_LOG_COLUMNS, HISTORY_COLUMNS

#: Rows that a task of a batch writes at least, and at most once every core is busy.
SMALL_FILE_ROWS, FILE_ROWS = 50_000, 1_000_000


def with_audit_columns(df: DataFrame, stamp_name: str, row_id: Column) -> DataFrame:
    """Adds the row ``id``, a BIGINT, and a write time named ``stamp_name``."""
    return df.withColumn("id", row_id.cast("bigint")).withColumn(stamp_name, F.current_timestamp())


def stream_run(df: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to; ``direct`` for a batch written outside a stream."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def write_tasks(df: DataFrame, rows: int) -> int:
    """Tasks to write a batch of so many rows with: few for a small batch, every core for a large one."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(rows // SMALL_FILE_ROWS, max(cores, rows // FILE_ROWS)))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None, tasks: int | None = None) -> None:
    """Overwrite the batch's own folder of a table: idempotent under replay.

    Each task leaves a file per table partition. A stream runs without adaptive
    execution, which would merge the small partitions of a batch, so a caller that
    knows the batch's size names the number of ``tasks``.
    """
    merged = df.coalesce(tasks) if tasks else df.hint("rebalance", *(partition_by or []))
    writer = merged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/run={stream_run(df)}/batch_id={batch_id}")


def write_by_date(rows: DataFrame, path: str, time_column: str, order: list[str], append: bool = False) -> None:
    """Write rows partitioned by the UTC ``event_date`` of ``time_column``, replacing only the dates present, or adding to them.

    Rows are rebalanced on the event date: adaptive execution sizes the output
    partitions from the measured shuffle, splitting a large or skewed day over
    many tasks and merging small ones, in one shuffle with no sampling pass over
    the input. Each file is sorted by date and ``order`` for pruning.
    """
    dated = rows.withColumn("event_date", utc_date(F.col(time_column)))
    (
        dated.hint("rebalance", "event_date").sortWithinPartitions("event_date", *order)
        .write.mode("append" if append else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def write_history(enriched: DataFrame, path: str, first_id: int = 1) -> None:
    """Write enriched rows to the history table by date, with ids from ``first_id`` on; capacity is not stored."""
    rows = with_audit_columns(enriched.select(*HISTORY_COLUMNS), "processed_at", F.monotonically_increasing_id() + first_id)
    write_by_date(rows, path, "event_time", ["station_id", "event_time"])


def write_recovered_alerts(alerts: DataFrame, path: str) -> None:
    """Write decoded alert messages as the alert log, in time order within each date.

    A message's place in the topic gives its row id, so a rerun leaves the same log.
    """
    rows = alerts.select("partition", "offset", *ALERT_LOG_COLUMNS)
    row_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    write_by_date(rows.withColumn("id", row_id).withColumn("sent_at", F.current_timestamp()), path, "event_time", ["event_time"])


def publish_messages(messages: DataFrame, target: str, *, topic: str | None = None, kafka_bootstrap: str | None = None, batch_id: int | None = None, tasks: int | None = None) -> None:
    """Publish (key, value) messages.

    With ``kafka_bootstrap`` they go to ``topic`` on that broker (Kafka appends
    are at-least-once). Otherwise they are written as Parquet files under
    ``target``, per batch when ``batch_id`` is given, then by so many ``tasks``.
    """
    if kafka_bootstrap:
        (
            messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_bootstrap)
            .option("topic", topic)
            .save()
        )
        return
    if batch_id is None:
        messages.write.mode("append").parquet(target)
    else:
        write_batch(messages, target, batch_id, tasks=tasks)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that a job wrote, with its declared schema; empty if no row was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a relational table; the database fills id and write-time defaults.

    Appends are at-least-once under stream replays. Needs the database's JDBC
    driver on the class path.
    """
    df.write.jdbc(url, table, mode="append", properties=properties)
