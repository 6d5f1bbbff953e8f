"""Jobs over the landed feed documents (``station_docs``, ``weather_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import feeds, rebalancing, snapshots
from dockpulse.session import run_folder
from dockpulse.sinks.buckets import BucketedTables
from dockpulse.sources import read_docs
from dockpulse.streaming.ingest import ingest
from dockpulse.streaming.upserts import merge_documents, read_directory

READING_FIELDS = ["station_id", "name", "bikes_available", "bike_racks", "free_racks", "timestamp"]


# Jobs of this module, by name.
JOBS = (
    "station_feed_ingest",
    "weather_feed_ingest",
    "station_feed_validation",
    "weather_feed_validation",
    "station_directory_upsert",
    "station_bike_flow",
    "nearest_station_with_bikes",
    "rebalancing_plan",
)


def station_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed reading per kept place of the first city of each landed document, stored and published."""
    return ingest(read_docs(spark, data_dir, "station_docs"), "station", run_folder(spark, "station_feed_ingest"))


def weather_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather reading per usable landed weather document, stored and published."""
    return ingest(read_docs(spark, data_dir, "weather_docs"), "weather", run_folder(spark, "weather_feed_ingest"))


def station_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station document: parse status and places kept or rejected."""
    return feeds.station_doc_validation(read_docs(spark, data_dir, "station_docs"))


def weather_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather document: whether it yields a reading, and why not."""
    return feeds.weather_doc_validation(read_docs(spark, data_dir, "weather_docs"))


def station_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station directory after merging every landed station document into it."""
    root = run_folder(spark, "station_directory_upsert")
    merge_documents(BucketedTables(spark, root), read_docs(spark, data_dir, "station_docs"))
    return read_directory(spark, root)


def station_bike_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that left and reached each station per hour, from successive feed documents."""
    return snapshots.bike_flow(read_docs(spark, data_dir, "station_docs"))


def nearest_station_with_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every empty station of every feed document, the nearest station that has bikes."""
    return snapshots.nearest_with_bikes(read_docs(spark, data_dir, "station_docs"))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to move to nearly empty stations over short distances, for every feed document."""
    return rebalancing.rebalancing_plan(read_docs(spark, data_dir, "station_docs"))


# ---- reference SQL (DuckDB) ----------------------------------------------
# A count or id converts like Python's int(): JSON integers as they are,
# decimals truncated toward zero, digit strings parsed, booleans as 1 and 0.
# An explicit null count, or a value that does not convert, rejects the place.


def _py_int(expr: str) -> str:
    t = f"json_type({expr})"
    text = f"json_extract_string({expr}, '$')"
    s = f"trim({text})"
    return f"""(CASE
      WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INTEGER)
      WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(CAST({text} AS DOUBLE)) AS INTEGER)
      WHEN {t} = 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN 1 ELSE 0 END
      WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER)
    END)"""


_PLACES_CTE = f"""
d AS (
  SELECT row_number() OVER () AS rid, doc_id, fetched_at, payload AS v,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM station_docs
), s AS (
  SELECT *, CASE WHEN NOT ok THEN 'unparseable'
                 WHEN json_type(v, '$.countries[0].cities[0]') IS NULL THEN 'no_city'
                 ELSE 'ok' END AS status
  FROM d
), pl AS (
  SELECT rid, doc_id, fetched_at, unnest(json_extract(v, '$.countries[0].cities[0].places[*]')) AS p
  FROM s WHERE status = 'ok'
), conv AS (
  SELECT rid, doc_id, fetched_at, p,
         {_py_int("json_extract(p, '$.uid')")} AS uid_i,
         {_py_int("json_extract(p, '$.bikes')")} AS bikes_i,
         {_py_int("json_extract(p, '$.bike_racks')")} AS racks_i,
         {_py_int("json_extract(p, '$.free_racks')")} AS free_i
  FROM pl
), places AS (
  SELECT rid, doc_id, fetched_at,
         uid_i AS station_id,
         CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN json_extract_string(p, '$.name') END AS name,
         CASE WHEN json_type(p, '$.bikes') IS NULL THEN 0 ELSE bikes_i END AS bikes_available,
         CASE WHEN json_type(p, '$.bike_racks') IS NULL THEN 0 ELSE racks_i END AS bike_racks,
         CASE WHEN json_type(p, '$.free_racks') IS NULL THEN 0 ELSE free_i END AS free_racks,
         (json_type(p, '$.uid') IS NOT NULL AND json_type(p, '$.uid') <> 'NULL' AND uid_i IS NULL)
         OR (json_type(p, '$.bikes') IS NOT NULL AND bikes_i IS NULL)
         OR (json_type(p, '$.bike_racks') IS NOT NULL AND racks_i IS NULL)
         OR (json_type(p, '$.free_racks') IS NOT NULL AND free_i IS NULL) AS rejected
  FROM conv
)"""

STATION_FEED_INGEST_SQL = f"""
WITH {_PLACES_CTE}
SELECT doc_id, station_id, name, bikes_available, bike_racks, free_racks,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS timestamp
FROM places WHERE NOT rejected
"""

STATION_FEED_VALIDATION_SQL = f"""
WITH {_PLACES_CTE},
counts AS (
  SELECT rid, count(*) FILTER (WHERE rejected) AS r FROM places GROUP BY rid
), cities AS (
  SELECT rid, sum(coalesce(json_array_length(c, '$.cities'), 0)) - 1 AS ignored
  FROM (SELECT rid, unnest(json_extract(v, '$.countries[*]')) AS c FROM s WHERE status = 'ok')
  GROUP BY rid
)
SELECT s.doc_id, timezone('UTC', s.fetched_at) AS fetched_at, s.status,
       CAST(CASE WHEN s.status = 'ok' THEN coalesce(json_array_length(s.v, '$.countries[0].cities[0].places'), 0) ELSE 0 END AS INTEGER) AS places,
       CAST(CASE WHEN s.status = 'ok' THEN coalesce(json_array_length(s.v, '$.countries[0].cities[0].places'), 0) - coalesce(counts.r, 0) ELSE 0 END AS INTEGER) AS kept,
       CAST(CASE WHEN s.status = 'ok' THEN coalesce(counts.r, 0) ELSE 0 END AS INTEGER) AS rejected,
       CAST(CASE WHEN s.status = 'ok' THEN coalesce(cities.ignored, 0) ELSE 0 END AS INTEGER) AS ignored_cities
FROM s
LEFT JOIN counts ON counts.rid = s.rid
LEFT JOIN cities ON cities.rid = s.rid
"""

STATION_DIRECTORY_UPSERT_SQL = f"""
WITH {_PLACES_CTE},
k AS (SELECT * FROM places WHERE NOT rejected AND station_id IS NOT NULL),
newest AS (
  SELECT station_id, name, bike_racks,
         row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM k
)
SELECT n.station_id, n.name, n.bike_racks,
       timezone('UTC', a.first_seen) AS first_seen, timezone('UTC', a.last_seen) AS last_seen, a.documents
FROM newest n
JOIN (SELECT station_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
             count(DISTINCT doc_id) AS documents FROM k GROUP BY station_id) a
  ON a.station_id = n.station_id
WHERE n.rn = 1
"""

STATION_BIKE_FLOW_SQL = f"""
WITH {_PLACES_CTE},
once AS (SELECT doc_id, min(rid) AS rid, any_value(source) AS source
         FROM (SELECT row_number() OVER () AS rid, doc_id, source FROM station_docs) GROUP BY doc_id),
b AS (SELECT source, station_id, p.fetched_at, p.doc_id, sum(bikes_available) AS bikes
      FROM places p JOIN once USING (rid) WHERE NOT rejected AND station_id IS NOT NULL GROUP BY ALL),
c AS (SELECT *, bikes - lag(bikes) OVER (PARTITION BY source, station_id ORDER BY fetched_at, doc_id) AS change FROM b)
SELECT source, station_id, date_trunc('hour', timezone('UTC', fetched_at)) AS hour, count(*) AS snapshots,
       coalesce(sum(-change) FILTER (WHERE change < 0), 0)::BIGINT AS departures,
       coalesce(sum(change) FILTER (WHERE change > 0), 0)::BIGINT AS arrivals
FROM c GROUP BY ALL
"""

NEAREST_STATION_WITH_BIKES_SQL = f"""
WITH {_PLACES_CTE},
k AS (SELECT doc_id, fetched_at, station_id, bikes_available, row_number() OVER () AS pid,
             CASE WHEN json_type(p, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(p, '$.lat')::DOUBLE END AS lat,
             CASE WHEN json_type(p, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(p, '$.lng')::DOUBLE END AS lng
      FROM (SELECT c.p, places.* FROM conv c POSITIONAL JOIN places)
      WHERE NOT rejected AND station_id IS NOT NULL AND rid IN (SELECT min(rid) FROM d GROUP BY doc_id)),
l AS (SELECT * FROM k WHERE lat IS NOT NULL AND lng IS NOT NULL),
m AS (
  SELECT e.doc_id, e.fetched_at, e.station_id, e.pid, s.station_id AS nearest_id,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(s.lat - e.lat) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - e.lng) / 2), 2)))) AS distance_m
  FROM l e LEFT JOIN l s ON s.doc_id = e.doc_id AND s.station_id <> e.station_id AND s.bikes_available > 0
  WHERE e.bikes_available = 0
)
SELECT doc_id, timezone('UTC', fetched_at) AS fetched_at, station_id, nearest_id, distance_m
FROM m QUALIFY row_number() OVER (PARTITION BY pid ORDER BY distance_m, nearest_id) = 1
"""

_WEATHER_CTE = """
d AS (
  SELECT doc_id, fetched_at, payload AS v,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM weather_docs
), s AS (
  SELECT *,
         CASE WHEN NOT ok THEN 'unparseable'
              WHEN coalesce(json_type(v, '$.main'), '') <> 'OBJECT' OR json_type(v, '$.main.temp') IS NULL THEN 'no_temp'
              WHEN json_type(v, '$.rain') = 'NULL' THEN 'null_rain'
              WHEN json_type(v, '$.rain') IS NOT NULL AND json_type(v, '$.rain') <> 'OBJECT' THEN 'bad_rain'
              ELSE 'ok' END AS status
  FROM d
)"""

WEATHER_FEED_INGEST_SQL = f"""
WITH {_WEATHER_CTE}
SELECT doc_id,
       CASE WHEN json_type(v, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(v, '$.main.temp') AS DOUBLE)
            WHEN json_type(v, '$.main.temp') = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$.main.temp') AS DOUBLE) END AS temp,
       CASE WHEN json_type(v, '$.rain."1h"') IS NULL THEN 0.0::DOUBLE
            WHEN json_type(v, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$.rain."1h"') AS DOUBLE)
            WHEN json_type(v, '$.rain."1h"') = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$.rain."1h"') AS DOUBLE) END AS rain,
       CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS timestamp
FROM s WHERE status = 'ok'
"""

WEATHER_FEED_VALIDATION_SQL = f"""
WITH {_WEATHER_CTE}
SELECT doc_id, timezone('UTC', fetched_at) AS fetched_at, status,
       CASE WHEN status = 'ok' THEN json_type(v, '$.rain."1h"') IS NOT NULL END AS has_rain_1h
FROM s
"""
