"""Reports over successive snapshots of the station feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators.feeds import station_places
from dockpulse.session import run_folder

EARTH_RADIUS_M = 6_371_000.0
_HOUR = 3600


def bike_flow(docs: DataFrame) -> DataFrame:
    """Bikes that left and reached each station per hour, from one document to the next.

    A station's bikes in a document are summed over its places there. Changes are
    taken inside each hour first; the change from one hour to the next comes from
    one row per station and hour, so no task orders a station's whole history.
    """
    places = station_places(docs, ["source"]).where(~F.col("rejected") & F.col("station_id").isNotNull())
    # Copies of a document repeat its places, each with the same index.
    places = places.dropDuplicates(["doc_id", "place_index"])
    seen = places.groupBy("source", "station_id", "fetched_at", "doc_id").agg(F.sum("bikes_available").alias("bikes"))
    seen = seen.withColumn("hour", F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / _HOUR) * _HOUR))
    order = F.struct("fetched_at", "doc_id")
    in_hour = Window.partitionBy("source", "station_id", "hour").orderBy("fetched_at", "doc_id")
    change = F.col("bikes") - F.lag("bikes").over(in_hour)
    hours = seen.withColumn("change", change).groupBy("source", "station_id", "hour").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("departures"),
        F.sum(F.greatest(F.col("change"), F.lit(0))).alias("arrivals"),
        F.min_by("bikes", order).alias("first_bikes"),
        F.max_by("bikes", order).alias("last_bikes"),
    )
    by_hour = Window.partitionBy("source", "station_id").orderBy("hour")
    step = F.coalesce(F.col("first_bikes") - F.lag("last_bikes").over(by_hour), F.lit(0))
    return hours.withColumn("step", step).select(
        "source", "station_id", "hour", "snapshots",
        (F.col("departures") + F.greatest(-F.col("step"), F.lit(0))).alias("departures"),
        (F.col("arrivals") + F.greatest(F.col("step"), F.lit(0))).alias("arrivals"),
    )


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in metres on a sphere, by the haversine formula."""
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lng2 - lng1) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cells(size: float, spread: int = 0) -> Column:
    """The grid cell of a place, and those up to ``spread`` cells away, as an array."""
    at = [F.floor(F.col(c) / size).cast("long") for c in ("x", "y", "z")]
    steps = range(-spread, spread + 1)
    return F.array(*[F.struct((at[0] + i).alias("x"), (at[1] + j).alias("y"), (at[2] + k).alias("z")) for i in steps for j in steps for k in steps])


def nearest_with_bikes(docs: DataFrame, first_cell_m: float = 500.0) -> DataFrame:
    """For every empty place of every document, the nearest other station there that has bikes.

    Only places with a station id and numeric coordinates take part. Places lie in a
    grid of cubes around the globe, so that neither poles nor the date line matter. An
    empty place looks into its own cell and those around it. Whatever is nearer than a
    cell is wide must lie there; places that find nothing so near look again in a grid
    of four times the width. In a city most are done after the first grids.

    All joins are merge joins: stored places are small as files but many times larger
    once spread over cells, so a join that broadcasts by file size would fill the driver.
    """
    spark = docs.sparkSession
    root = run_folder(spark, "nearest_with_bikes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    lat, lng = F.radians("lat"), F.radians("lng")
    located = F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    places = station_places(docs, located=True).where(~F.col("rejected") & located).dropDuplicates(["doc_id", "place_index"]).select(
        "doc_id", "fetched_at", "place_index", "station_id", "bikes_available", "lat", "lng",
        (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"),
    )
    places = stored(places, "places")
    stocked = places.where("bikes_available > 0")
    empty = places.where("bikes_available = 0")
    waiting = empty.join(stocked.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    key = ["doc_id", "place_index"]
    found, width, turn = [], first_cell_m / EARTH_RADIUS_M, 0
    while not waiting.isEmpty():
        near = stocked.select("doc_id", F.explode(_cells(width)).alias("cell"), F.struct("station_id", "lat", "lng").alias("s"))
        around = waiting.select(*key, "station_id", "lat", "lng", F.explode(_cells(width, 1)).alias("cell"))
        pairs = around.join(near.hint("merge"), ["doc_id", "cell"]).where("s.station_id <> station_id")
        distance = great_circle_m(F.col("lat"), F.col("lng"), F.col("s.lat"), F.col("s.lng"))
        best = pairs.groupBy(*key).agg(F.min(F.struct(distance.alias("distance_m"), F.col("s.station_id").alias("id"))).alias("best"))
        last = width > 2  # these cells hold the whole globe
        # A straight line of the cell's width is a little shorter than the way along the ground.
        settled = stored(best if last else best.where(F.col("best.distance_m") <= width * EARTH_RADIUS_M), f"found{turn}")
        found.append(settled)
        if last:
            break
        waiting = stored(waiting.join(settled.hint("merge"), key, "left_anti"), f"waiting{turn}")
        width, turn = width * 4, turn + 1
    nearest = reduce(DataFrame.unionByName, found) if found else empty.select(*key, F.lit(None).cast("struct<distance_m: double, id: int>").alias("best")).limit(0)
    return empty.join(nearest.hint("merge"), key, "left").select(
        "doc_id", "fetched_at", "station_id", F.col("best.id").alias("nearest_id"), F.col("best.distance_m").alias("distance_m")
    )
