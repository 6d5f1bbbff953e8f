"""Landed feed documents to readings.

The station feed nests ``countries[].cities[].places[]``; only the places of the
first city of the first country are used. The weather feed carries ``main.temp``
and an optional ``rain.1h``. Payloads are parsed once against a declared schema
in which counts, ids and the weather fields are VARIANT, so an absent key (SQL
null) is told from an explicit JSON null, and digit strings and fractional
numbers are coerced like Python's ``int()``: "12" gives 12, 3.9 gives 3, while
null, "x" or "3.9" reject the place. A bad place never aborts the rest of its
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.functions.parsing import explode_object

DIRECTORY = "station_id int, name string, bike_racks int, first_seen timestamp, last_seen timestamp, documents bigint"
_COUNTS = {"bikes": "bikes_available", "bike_racks": "bike_racks", "free_racks": "free_racks"}


def _epoch_floor(ts: Column) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def _as_int(v: Column) -> Column:
    return F.try_variant_get(v, "$", "int")


def _parse_once(docs: DataFrame, struct_type: str) -> DataFrame:
    """Each payload as the struct ``_doc``, null when it is not a JSON object."""
    return docs.select(*docs.columns, explode_object(F.col("payload"), struct_type).alias("_doc"))


def parse_station_docs(docs: DataFrame) -> DataFrame:
    """Adds ``status`` ('unparseable', 'no_city', 'ok'), the first city's places and the ignored cities."""
    parsed = _parse_once(docs, schemas.STATION_FEED)
    countries = F.col("_doc.countries")
    first_city = F.get(F.get(countries, 0)["cities"], 0)
    total_cities = F.aggregate(
        F.transform(countries, lambda c: F.coalesce(F.array_size(c["cities"]), F.lit(0))), F.lit(0), lambda a, b: a + b
    )
    status = (
        F.when(F.col("_doc").isNull(), F.lit("unparseable"))
        .when(first_city.isNull(), F.lit("no_city"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        *[c for c in docs.columns],
        status.alias("status"),
        F.when(status == "ok", F.coalesce(first_city["places"], F.array())).alias("places"),
        F.when(status == "ok", total_cities - 1).otherwise(F.lit(0)).alias("ignored_cities"),
    )


def _place_columns(p: Column) -> list[Column]:
    uid = p["uid"]
    station_id = _as_int(uid)
    uid_bad = uid.isNotNull() & ~F.is_variant_null(uid) & station_id.isNull()
    bad = uid_bad
    cols = [station_id.alias("station_id"), p["name"].alias("name")]
    for key, out in _COUNTS.items():
        v = p[key]
        val = _as_int(v)
        bad = bad | (v.isNotNull() & (F.is_variant_null(v) | val.isNull()))
        cols.append(F.when(v.isNull(), F.lit(0)).otherwise(val).alias(out))
    return [*cols, bad.alias("rejected")]


def _coordinate(v: Column) -> Column:
    """A VARIANT holding a JSON number as DOUBLE; null for any other JSON type."""
    return F.when(F.schema_of_variant(v).rlike("INT$|^FLOAT$|^DOUBLE$|^DECIMAL"), F.try_variant_get(v, "$", "double"))


def station_places(docs: DataFrame, keep: list[str] | None = None, located: bool = False) -> DataFrame:
    """One row per place of the first city, with the normalised reading and a ``rejected`` flag.

    ``keep`` names further document columns to carry; ``located`` adds lat and lng.
    """
    carried = ["doc_id", "fetched_at", *(keep or [])]
    parsed = parse_station_docs(docs).where(F.col("status") == "ok")
    exploded = parsed.select(*carried, F.posexplode("places").alias("place_index", "_p"))
    return exploded.select(
        *carried,
        "place_index",
        *_place_columns(F.col("_p")),
        _epoch_floor(F.col("fetched_at")).alias("timestamp"),
        *([_coordinate(F.col("_p")[c]).alias(c) for c in ("lat", "lng")] if located else []),
    )


def station_readings(docs: DataFrame) -> DataFrame:
    """Kept places as readings: doc_id and the six reading fields, stamped with the fetch time."""
    return station_places(docs).where(~F.col("rejected")).select(
        "doc_id", "station_id", "name", "bikes_available", "bike_racks", "free_racks", "timestamp"
    )


def station_outcomes(docs: DataFrame) -> DataFrame:
    """What each document gives, in one pass: its places as readings, with a ``reason`` on rejected ones.

    A document without a usable city has one row without a place, and its status as the reason.
    """
    parsed = parse_station_docs(docs).select("doc_id", "fetched_at", "status", F.posexplode_outer("places").alias("place_index", "_p"))
    rows = parsed.where("place_index IS NOT NULL OR status <> 'ok'").select(
        "doc_id", "fetched_at", "status", "place_index", *_place_columns(F.col("_p")), _epoch_floor(F.col("fetched_at")).alias("timestamp")
    )
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("rejected"), F.lit("rejected_place"))
    return rows.withColumn("reason", reason).drop("status", "rejected")


def station_doc_validation(docs: DataFrame) -> DataFrame:
    """Per document: status, places in the first city, kept, rejected, ignored cities."""
    parsed = parse_station_docs(docs)
    p = F.col("places")
    flags = F.transform(p, lambda x: _place_columns(x)[-1])
    rejected = F.coalesce(F.array_size(F.filter(flags, lambda b: b)), F.lit(0))
    places = F.coalesce(F.array_size(p), F.lit(0))
    return parsed.select(
        "doc_id",
        "fetched_at",
        "status",
        places.cast("int").alias("places"),
        (places - rejected).cast("int").alias("kept"),
        rejected.cast("int").alias("rejected"),
        F.col("ignored_cities").cast("int").alias("ignored_cities"),
    )


def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_weather_docs(docs: DataFrame) -> DataFrame:
    """Adds status ('unparseable', 'no_temp', 'null_rain', 'bad_rain', 'ok'), temp, rain and has_rain_1h."""
    parsed = _parse_once(docs, schemas.WEATHER_FEED)
    main, rain = F.col("_doc.main"), F.col("_doc.rain")
    main_is_obj = main.isNotNull() & _variant_kind(main).startswith("OBJECT")
    temp_v = F.variant_get(main, "$.temp", "variant")
    rain_is_obj = rain.isNotNull() & _variant_kind(rain).startswith("OBJECT")
    rain_1h = F.variant_get(rain, "$.1h", "variant")
    status = (
        F.when(F.col("_doc").isNull(), F.lit("unparseable"))
        .when(~main_is_obj | temp_v.isNull(), F.lit("no_temp"))
        .when(rain.isNotNull() & F.is_variant_null(rain), F.lit("null_rain"))
        .when(rain.isNotNull() & ~rain_is_obj, F.lit("bad_rain"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    temp = F.try_variant_get(temp_v, "$", "double")
    rain_val = F.when(rain.isNull() | rain_1h.isNull(), F.lit(0.0)).otherwise(F.try_variant_get(rain_1h, "$", "double"))
    return parsed.select(
        *docs.columns,
        status.alias("status"),
        F.when(ok, temp).alias("temp"),
        F.when(ok, rain_val).alias("rain"),
        F.when(ok, rain_is_obj & rain_1h.isNotNull()).alias("has_rain_1h"),
    )


def weather_readings(docs: DataFrame) -> DataFrame:
    """One weather reading per usable document: doc_id, temp, rain, timestamp."""
    return parse_weather_docs(docs).where(F.col("status") == "ok").select(
        "doc_id", "temp", "rain", _epoch_floor(F.col("fetched_at")).alias("timestamp")
    )


def weather_outcomes(docs: DataFrame) -> DataFrame:
    """One row per document: its reading, or the ``reason`` for having none."""
    return parse_weather_docs(docs).select(
        "doc_id", "fetched_at", "temp", "rain", _epoch_floor(F.col("fetched_at")).alias("timestamp"),
        F.when(F.col("status") != "ok", F.col("status")).alias("reason"),
    )


def weather_doc_validation(docs: DataFrame) -> DataFrame:
    return parse_weather_docs(docs).select("doc_id", "fetched_at", "status", "has_rain_1h")


def reading_messages(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Unkeyed JSON messages of readings with nulls written out, ready to publish."""
    return readings.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"),
    )


def station_directory(observations: DataFrame) -> DataFrame:
    """Current directory row per station from kept places with a station id.

    name and bike_racks come from the newest observation (latest fetched_at, then
    larger doc_id); first_seen and last_seen bound the fetch times; documents
    counts distinct fetches. Every aggregate is commutative and associative, so
    Spark combines observations inside each task first.
    """
    obs = observations.where(F.col("station_id").isNotNull())
    newest = F.max_by(F.struct("name", "bike_racks"), F.struct("fetched_at", "doc_id"))
    return obs.groupBy("station_id").agg(
        newest.alias("_n"),
        F.max(F.struct("fetched_at", "doc_id")).alias("newest_fetch"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("doc_id").alias("documents"),
    ).select(
        "station_id",
        F.col("_n.name").alias("name"),
        F.col("_n.bike_racks").alias("bike_racks"),
        "first_seen",
        "last_seen",
        "documents",
        "newest_fetch",
    )


def merge_directory(current: DataFrame | None, merged_docs: DataFrame | None, batch_observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of observations into a directory; returns (directory, merged doc ids).

    Fetches already merged (a document landed twice, or a batch replayed) are
    skipped by their doc_id, and the newest observation wins by (fetched_at,
    doc_id), so merging fetches in any order or grouping gives the same table as
    a full rebuild, and an older fetch never overwrites a newer one.
    """
    obs = batch_observations.where(F.col("station_id").isNotNull())
    if merged_docs is not None:
        obs = obs.join(merged_docs, "doc_id", "left_anti")
    update = station_directory(obs)
    new_docs = obs.select("doc_id").distinct()
    if current is None:
        return update, new_docs
    both = current.unionByName(update)
    directory = both.groupBy("station_id").agg(
        F.max_by(F.struct("name", "bike_racks"), F.col("newest_fetch")).alias("_n"),
        F.max("newest_fetch").alias("newest_fetch"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("documents").alias("documents"),
    ).select(
        "station_id",
        F.col("_n.name").alias("name"),
        F.col("_n.bike_racks").alias("bike_racks"),
        "first_seen",
        "last_seen",
        "documents",
        "newest_fetch",
    )
    docs = new_docs if merged_docs is None else merged_docs.unionByName(new_docs).distinct()
    return directory, docs
