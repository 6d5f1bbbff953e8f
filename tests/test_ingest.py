"""Feed ingest publishes every kept reading once and quarantines the rest."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.operators import decode, feeds
from dockpulse.plans import feed_queries as fq
from dockpulse.streaming.ingest import ingest, start_ingest

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def test_station_messages_round_trip_through_the_decoder(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/station_docs.parquet")
    ingest(docs, "station", str(tmp_path / "run"))
    msgs = spark.read.parquet(str(tmp_path / "run/messages"))
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    first = json.loads(msgs.first().value)
    assert set(first) == {"station_id", "name", "bikes_available", "bike_racks", "free_racks", "timestamp"}
    as_topic = msgs.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    back = decode.decode_station_msgs(as_topic).select(*fq.READING_FIELDS)
    want = fq.station_feed_ingest(spark, sf001).select(*fq.READING_FIELDS)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    q = spark.read.parquet(str(tmp_path / "run/quarantine"))
    validation = feeds.station_doc_validation(docs)
    assert q.where(F.col("reason") == "rejected_place").count() == validation.agg(F.sum("rejected")).first()[0]
    assert q.where(F.col("reason") != "rejected_place").count() == validation.where(F.col("status") != "ok").count()


def test_weather_stream_ingest_with_restart(spark, sf001, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        stream = spark.readStream.schema(DOCS).option("pathGlobFilter", "weather_docs*.parquet").parquet(sf001)
        q = start_ingest(stream, "weather", f"{out}/msgs", f"{out}/q", f"{out}/cp", trigger={"availableNow": True})
        q.awaitTermination()
    msgs = spark.read.parquet(f"{out}/msgs")
    assert msgs.count() == fq.weather_feed_ingest(spark, sf001).count()
    nulls = msgs.where(F.col("value").contains('"rain":null')).count()
    assert nulls == fq.weather_feed_ingest(spark, sf001).where(F.col("rain").isNull()).count()
