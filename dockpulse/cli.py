"""Command line: list jobs, run one over a data folder, or run a live job.

    python -m dockpulse list
    python -m dockpulse run emptiest_stations /data/telemetry [--out /data/reports/emptiest]
    python -m dockpulse enrich --source /data/landing --out /data/enriched
    python -m dockpulse enrich --kafka broker:9092 --start latest --out /data/enriched --trigger "10 seconds"
    python -m dockpulse notify --source /data/landing --out /data/outbox --trigger available-now

A live job keeps its checkpoint in its output folder and goes on from there when
it starts again. It runs until interrupted, or, with the trigger available-now,
until everything that has arrived is processed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockpulse.jobs import catalogue
from dockpulse.session import build_session
from dockpulse.sources import stream_docs, stream_topic
from dockpulse.streaming.buckets import start_bucket_stats
from dockpulse.streaming.enrich import EnrichmentSinks, enriched_stream, start_enrichment
from dockpulse.streaming.ingest import start_ingest
from dockpulse.streaming.landing import start_landing
from dockpulse.streaming.notifier import start_notifier
from dockpulse.streaming.upserts import start_directory_upsert, start_status_upsert

LIVE = {
    "enrich": "pair readings with weather and write history, alerts and batch metrics",
    "buckets": "write statistics of every 15-minute bucket once it is complete",
    "land": "store every station message as a typed reading",
    "status": "keep the newest reading of every station",
    "notify": "render alert messages into a notification outbox",
    "ingest-stations": "publish readings from landed station documents",
    "ingest-weather": "publish readings from landed weather documents",
    "directory": "keep the station directory from landed station documents",
}


def start_live(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the live job that the arguments name."""
    out, job = args.out.rstrip("/"), args.command
    checkpoint = f"{out}/_checkpoint"
    trigger = {"availableNow": True} if args.trigger == "available-now" else {"processingTime": args.trigger}

    def topic(name: str) -> DataFrame:
        return stream_topic(
            spark, args.source or "", name, kafka_bootstrap=args.kafka, starting_offsets=args.start, max_files_per_trigger=args.max_files
        )

    if job in ("enrich", "buckets"):
        stations, weather = topic(args.station_topic), topic(args.weather_topic)
        if job == "enrich":
            return start_enrichment(stations, weather, EnrichmentSinks.under(out, args.kafka), checkpoint, trigger=trigger)
        return start_bucket_stats(enriched_stream(stations, weather), f"{out}/buckets", checkpoint, trigger=trigger)
    if job == "land":
        return start_landing(topic(args.station_topic), f"{out}/readings", f"{out}/rejects", checkpoint, trigger=trigger)
    if job == "status":
        return start_status_upsert(topic(args.station_topic), out, checkpoint, trigger=trigger)
    if job == "notify":
        return start_notifier(topic(args.alert_topic), f"{out}/outbox", f"{out}/rejects", checkpoint, trigger=trigger)
    kind = "weather" if job == "ingest-weather" else "station"
    docs = stream_docs(spark, args.source, f"{kind}_docs", args.max_files)
    if job == "directory":
        return start_directory_upsert(docs, out, checkpoint, trigger=trigger)
    name = args.weather_topic if kind == "weather" else args.station_topic
    return start_ingest(
        docs, kind, f"{out}/messages", f"{out}/quarantine", checkpoint, trigger=trigger, topic=name, kafka_bootstrap=args.kafka
    )


def parse_arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="dockpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    for name, purpose in LIVE.items():
        live = sub.add_parser(name, help=purpose)
        live.add_argument("--source", help="folder where captures or documents are landed")
        live.add_argument("--kafka", help="Kafka bootstrap servers, for topics read and written (needs the Kafka connector)")
        live.add_argument("--start", default="earliest", help="where a new Kafka subscription starts: earliest or latest")
        live.add_argument("--max-files", type=int, help="most landed files to read in one batch")
        live.add_argument("--station-topic", default="station_msgs")
        live.add_argument("--weather-topic", default="weather_msgs")
        live.add_argument("--alert-topic", default="alert_msgs")
        live.add_argument("--out", required=True, help="folder of the job's tables and checkpoint")
        live.add_argument("--trigger", default="10 seconds", help='processing-time interval, or "available-now"')
    args = parser.parse_args(argv)
    needs_folder = args.command in ("ingest-stations", "ingest-weather", "directory")
    if args.command in LIVE and not args.source and (needs_folder or not args.kafka):
        parser.error("--source is required" if needs_folder else "one of --source and --kafka is required")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_arguments(argv)
    jobs = catalogue()
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    spark = build_session("dockpulse", rocksdb_state=args.command in LIVE)
    if args.command == "run":
        df = jobs[args.job](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    query = start_live(spark, args)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
