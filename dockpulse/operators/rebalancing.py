"""Which stations hand bikes to nearly empty ones, planned for every snapshot of the feed."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.config import OCCUPANCY
from dockpulse.operators.feeds import station_places
from dockpulse.operators.snapshots import EARTH_RADIUS_M

MOVES = "doc_id bigint, from_id int, to_id int, bikes bigint, distance_m bigint"


def station_needs(docs: DataFrame, default_capacity: int = OCCUPANCY.default_capacity, below: int = 10) -> DataFrame:
    """Stations of each document that can give bikes or lack them: ``spare`` is positive or negative.

    A station's places are summed and its coordinates averaged. The goal is to be half
    full. Stations below ``below`` percent lack what is missing to it; others give
    what they hold beyond it.
    """
    located = F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    # Copies of a document repeat its places, each with the same index.
    places = station_places(docs, located=True).where(~F.col("rejected") & located).dropDuplicates(["doc_id", "place_index"])
    # The sums below and the plan of each document then need no further shuffle.
    stations = places.repartition("doc_id").groupBy("doc_id", "station_id").agg(
        F.sum("bikes_available").alias("bikes"), F.sum("free_racks").alias("free"), F.sum("bike_racks").alias("racks"),
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
    )
    total = F.col("bikes") + F.col("free")
    capacity = F.when(total > 0, total).when(F.col("racks") > 0, F.col("racks")).otherwise(F.lit(default_capacity))
    spare = F.col("bikes") - F.floor(F.col("capacity") / 2)
    taker = F.col("bikes") * 100 < F.col("capacity") * below
    return stations.withColumn("capacity", capacity).withColumn("spare", spare).where(
        F.when(taker, F.col("spare") < 0).otherwise(F.col("spare") > 0)
    ).select("doc_id", "station_id", "lat", "lng", "spare")


def _closest_first(givers: pd.DataFrame, takers: pd.DataFrame) -> Iterator[tuple[int, int, int, int]]:
    """Moves between the closest stations first: (from, to, bikes, metres).

    Each taker waits with the closest giver that still has bikes. Givers only ever run
    out, so the closest waiting pair is the closest of all that are left, and no list of all
    pairs is needed.
    """
    givers, takers = givers.sort_values("station_id"), takers.sort_values("station_id")
    from_id, left = givers["station_id"].to_numpy(), givers["spare"].to_numpy(copy=True)
    lat, lng = np.radians(givers["lat"].to_numpy()), np.radians(givers["lng"].to_numpy())
    to_id, lacks = takers["station_id"].to_numpy(), -takers["spare"].to_numpy()
    at = np.radians(takers[["lat", "lng"]].to_numpy())

    def closest(taker: int) -> tuple[int, int, int, int, int] | None:
        open_ = np.flatnonzero(left)
        if not len(open_):
            return None
        y, x = at[taker]
        a = np.sin((lat[open_] - y) / 2) ** 2 + np.cos(y) * np.cos(lat[open_]) * np.sin((lng[open_] - x) / 2) ** 2
        metres = np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1))) + 0.5)
        best = int(np.argmin(metres))  # the first of equals has the smallest id
        giver = int(open_[best])
        return int(metres[best]), int(from_id[giver]), int(to_id[taker]), giver, taker

    waiting = [pair for pair in map(closest, range(len(to_id))) if pair]
    heapq.heapify(waiting)
    while waiting:
        metres, source, target, giver, taker = heapq.heappop(waiting)
        moved = min(int(left[giver]), int(lacks[taker]))
        if moved:
            left[giver] -= moved
            lacks[taker] -= moved
            yield source, target, moved, metres
        if lacks[taker]:
            pair = closest(taker)
            if pair:
                heapq.heappush(waiting, pair)


def rebalancing_plan(docs: DataFrame) -> DataFrame:
    """Bikes to move between stations of each document, over the shortest distances first.

    Pairs of a giving and a lacking station are served in order of distance, then of the
    ids, each with as many bikes as one still has and the other still lacks. A document
    is one snapshot, read from one row, so a task plans whole documents.
    """

    def plan(stations: pd.DataFrame) -> pd.DataFrame:
        gives = stations["spare"] > 0
        moves = pd.DataFrame(_closest_first(stations[gives], stations[~gives]), columns=["from_id", "to_id", "bikes", "distance_m"])
        moves.insert(0, "doc_id", stations["doc_id"].iloc[0])
        return moves

    return station_needs(docs).groupBy("doc_id").applyInPandas(plan, MOVES)
