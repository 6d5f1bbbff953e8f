"""Merging the many small files of a streamed table into few files per day.

A stream leaves new files with every batch, under ``run=/batch_id=/event_date=``.
A merge writes all rows of a day into a folder of its own and then records, in one
small file, which batches that folder holds. The record decides what readers see:
before it exists they read the batches, afterwards the merged day. So a stop at any
point loses and doubles nothing, and what it leaves behind is never read.

Rows that arrive later for a merged day lie in newer batches. They are read from there
until the next merge writes the day again. Replaced files aren't deleted here;
:func:`covered_batches` lists the batches that can go. One merge may run at a time.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.time import utc_date
from dockpulse.sinks.tables import read_stored

_PLACE = ["run", "batch_id"]
_RECORD = "number int, before date, batches map<string,bigint>, folder string, days array<date>"


@dataclass
class Merged:
    """What the merges so far hold."""

    number: int = 0
    #: Batches that are merged: of this run, up to this batch, for days before this date.
    covers: list[tuple[str, int, datetime.date]] = field(default_factory=list)
    #: The folder that holds each merged day.
    days: dict[datetime.date, str] = field(default_factory=dict)
    #: The folders of all records, in order.
    folders: list[str] = field(default_factory=list)

    def covered(self) -> Column:
        """True for the batch folders whose rows are merged; a condition on folder names alone."""
        known = F.lit(False)
        for run, upto, before in self.covers:
            known |= (F.col("run") == run) & (F.col("batch_id") <= upto) & (F.col("event_date") < before)
        return F.coalesce(known, F.lit(False))


def read_record(spark: SparkSession, merged: str) -> Merged:
    """Put the records of all merges together; there is one row for each merge."""
    state = Merged()
    for r in read_stored(spark, f"{merged}/record", _RECORD).orderBy("number").collect():
        # A later merge of the same run reaches further; keep an earlier one only for days that this one left out.
        state.covers = [c for c in state.covers if not (c[0] in r["batches"] and c[2] <= r["before"])]
        state.covers += [(run, upto, r["before"]) for run, upto in r["batches"].items()]
        state.days.update(dict.fromkeys(r["days"], r["folder"]))
        state.folders.append(r["folder"])
        state.number = r["number"]
    return state


def _merged_rows(spark: SparkSession, merged: str, state: Merged, columns: DataFrame, days: list[datetime.date]) -> DataFrame:
    """Rows of merged days, read from the folders of these days only."""
    paths = [f"{merged}/days/merge={state.days[d]}/event_date={d}" for d in days if d in state.days]
    if not paths:
        return columns.limit(0)
    return spark.read.schema(columns.schema).option("basePath", f"{merged}/days").parquet(*paths).select(*columns.columns)


def read_merged(spark: SparkSession, landed: str, merged: str) -> DataFrame:
    """The whole table: merged days, and what batches hold besides."""
    state, batches = read_record(spark, merged), spark.read.parquet(landed)
    rest = batches.where(~state.covered()).drop(*_PLACE)
    return rest.unionByName(_merged_rows(spark, merged, state, batches.drop(*_PLACE), list(state.days)))


def adopt_table(rows: DataFrame, landed: str, run: str = "adopted", written: str = "processed_at", time: str = "event_time") -> None:
    """Lay out a stored table as a stream leaves it: a batch for each hour in which rows were written."""
    hour = F.floor(F.unix_seconds(F.col(written)) / 3600)
    placed = rows.withColumn("run", F.lit(run)).withColumn("batch_id", hour).withColumn("event_date", utc_date(F.col(time)))
    placed.hint("rebalance", "batch_id").write.partitionBy(*_PLACE, "event_date").parquet(landed)


def write_days(rows: DataFrame, path: str, order: list[str]) -> None:
    """Few files per day, each sorted by ``order``; large days are split by size."""
    ranked = rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", *order)
    ranked.write.partitionBy("event_date").parquet(path)


def write_record(spark: SparkSession, merged: str, record: tuple) -> None:
    """Add the record of a merge as one file, which appears at once."""
    spark.createDataFrame([record], _RECORD).coalesce(1).write.mode("append").parquet(f"{merged}/record")


def new_batches(batches: DataFrame, state: Merged, before: datetime.date, stream_ended: bool) -> tuple[Column, list[datetime.date], dict[str, int]]:
    """Finished batches that aren't recorded yet: a condition for their rows, the days they have, and the last batch of each run.

    Only folder names are read for this.
    """
    folders = batches.select(*_PLACE, "event_date").distinct().persist()
    newest = {r["run"]: r["upto"] for r in folders.groupBy("run").agg(F.max("batch_id").alias("upto")).collect()}
    upto = {run: batch if stream_ended else batch - 1 for run, batch in newest.items()}
    fresh = Merged(covers=[(run, batch, before) for run, batch in upto.items()]).covered() & ~state.covered()
    days = sorted(r[0] for r in folders.where(fresh).select("event_date").distinct().collect())
    folders.unpersist()
    return fresh, days, upto


def merge_days(
    spark: SparkSession,
    landed: str,
    merged: str,
    before: datetime.date | None = None,
    stream_ended: bool = False,
    order: tuple[str, ...] = ("station_id", "event_time"),
) -> list[datetime.date]:
    """Merge the days before a date (all, by default) that have rows in unmerged batches; returns these days.

    The newest batch of each run may still be being written, so it waits for the next
    merge unless the stream has ended. Without new rows nothing is written. Rows
    without an event date stay where they are.
    """
    before = before or datetime.date.max
    state, batches = read_record(spark, merged), spark.read.parquet(landed)
    fresh, days, upto = new_batches(batches, state, before, stream_ended)
    if days:
        columns = batches.drop(*_PLACE)
        rows = batches.where(fresh).drop(*_PLACE).unionByName(_merged_rows(spark, merged, state, columns, days))
        folder = uuid.uuid4().hex
        write_days(rows, f"{merged}/days/merge={folder}", list(order))
        write_record(spark, merged, (state.number + 1, before, upto, folder, days))
    return days


def covered_batches(spark: SparkSession, landed: str, merged: str) -> DataFrame:
    """Batch folders that :func:`read_merged` no longer reads: ``run``, ``batch_id`` and ``event_date``."""
    return spark.read.parquet(landed).where(read_record(spark, merged).covered()).select(*_PLACE, "event_date").distinct()
