"""Keyed tables in buckets, of which a merge rewrites only those that it touches.

A merge reads the buckets that its rows fall into, writes them into folders of its own,
and then records, in one small file, which folder holds each bucket. The record decides
what readers see: before it exists they read the old buckets, afterwards the new
ones. So a stop at any point changes nothing for them, and tables of one root that are written
together change together. Replaced folders are kept. One writer may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.sinks.tables import read_stored

_RECORD = "number int, hashed int, tables map<string,map<int,string>>"


class BucketedTables:
    """The keyed tables at ``root``. Keys are spread over ``hashed`` buckets; a root keeps the number that it began with.

    The writer remembers the state between merges and reads the record only once.
    """

    def __init__(self, spark: SparkSession, root: str, hashed: int = 16):
        last = read_stored(spark, f"{root}/record", _RECORD).orderBy(F.desc("number")).first()
        self.root = root
        self.number, self.hashed, self.folders = last or (0, hashed, {})

    def bucket_of(self, *key: str) -> Column:
        """The bucket of a row by its key."""
        return F.pmod(F.xxhash64(*key), F.lit(self.hashed)).cast("int")

    def read(self, spark: SparkSession, table: str, buckets: list[int] | None = None) -> DataFrame | None:
        """A table, or some of its buckets, with the column ``bucket``; None if there is nothing in them yet."""
        stored = self.folders.get(table, {})
        wanted = stored if buckets is None else [b for b in buckets if b in stored]
        paths = [f"{self.root}/{table}/merge={stored[b]}/bucket={b}" for b in wanted]
        return spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths).drop("merge") if paths else None

    def replace(self, spark: SparkSession, tables: dict[str, DataFrame]) -> None:
        """Replace the buckets that the given rows have, in all these tables at once; other buckets stay as they are."""
        merge = f"m{uuid.uuid4().hex}"
        folders = {table: dict(known) for table, known in self.folders.items()}
        for table, rows in tables.items():
            path = f"{self.root}/{table}/merge={merge}"
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
            written = read_stored(spark, path, rows.schema).select("bucket").distinct().collect()
            folders.setdefault(table, {}).update({r["bucket"]: merge for r in written})
        record = spark.createDataFrame([(self.number + 1, self.hashed, folders)], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/record")
        self.number, self.folders = self.number + 1, folders


def touched(rows: DataFrame) -> list[int]:
    """The buckets that rows fall into."""
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]
