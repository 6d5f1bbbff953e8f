"""Stream upserts into keyed tables end equal to a rebuild from all input."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse import schemas
from dockpulse.plans import feed_queries as fq
from dockpulse.plans import topic_queries as tq
from dockpulse.streaming.upserts import read_directory, read_status, start_directory_upsert, start_status_upsert

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _land_newest_first(df, ts, landing, slices=3):
    """Land a table as slices written newest first, so merges see newer rows before older ones."""
    lo, hi = df.agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts))).first()
    width = (hi - lo) // slices + 1
    part = F.floor((F.unix_micros(ts) - F.lit(lo)) / F.lit(width))
    for i in reversed(range(slices)):
        df.where(part == i).coalesce(1).write.parquet(f"{landing}/{slices - 1 - i:04d}")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_directory_upsert_stream_equals_rebuild(spark, sf001, tmp_path):
    landing = str(tmp_path / "docs")
    docs = spark.read.parquet(f"{sf001}/station_docs.parquet")
    _land_newest_first(docs, "fetched_at", landing)
    # The oldest slice is landed twice, as a replayed delivery would.
    docs.where(F.col("doc_id") <= 5).coalesce(1).write.parquet(f"{landing}/0003")
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
    q = start_directory_upsert(stream, str(tmp_path / "dir"), str(tmp_path / "cp"), trigger={"availableNow": True})
    q.awaitTermination()
    got = read_directory(spark, str(tmp_path / "dir"))
    assert _same(got, fq.station_directory_upsert(spark, sf001))


def test_status_upsert_stream_equals_rebuild(spark, sf001, tmp_path):
    landing = str(tmp_path / "msgs")
    _land_newest_first(spark.read.parquet(f"{sf001}/station_msgs.parquet"), "timestamp", landing)
    stream = spark.readStream.schema(schemas.TOPIC).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
    q = start_status_upsert(stream, str(tmp_path / "status"), str(tmp_path / "cp"), trigger={"availableNow": True})
    q.awaitTermination()
    got = read_status(spark, str(tmp_path / "status"))
    assert _same(got, tq.station_latest_status(spark, sf001))
