"""K-means over whole numbers, in which only vectors whose bounds expire are compared again.

For each vector the gap between its distance to the second nearest centroid and to
its own is known from its last exact comparison. When centroids move, the gap shrinks
by no more than its own centroid's movement plus the largest movement of the others.
Each cluster adds these up as its drift. A vector enters its cluster's heap with the
key gap + drift so far; while the key is above the drift, the vector can't have
changed its cluster and isn't looked at.

The heaps are stored runs sorted by cluster and key. Popping is a range filter, which
the Parquet reader answers from its page statistics; popped vectors are compared with
all centroids and written as a new run. Drifts never fall, so a popped row stays below
its cluster's drift and no run is ever rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import column, stored
from dockpulse.llm.vectors import to_matrix, usable

#: Components beyond this are set to it, so that squared distances of 64 components fit in 64 bits.
MOST = 1 << 26
#: Allowance of the bounds for rounding, relative to the distances. Distances themselves are exact.
SLACK = 1e-9

RUN = "vec_id long, vector array<int>, old int, cluster int, expiry double"


def whole_vectors(vectors: DataFrame, width: int, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Vectors with exactly ``width`` finite components, as ``vec_id`` and ``vector`` of floor(scale * component)."""
    fit = (F.size(column(vector)) == width) & usable(column(vector))
    whole = F.transform(column(vector), lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(MOST))), F.lit(-float(MOST)))).cast("int"))
    return vectors.where(fit).select(column(key).cast("long").alias("vec_id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:id``, in that order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def compare(rows: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Assign rows to their nearest centroid, ties to the smaller number, and give each its key in that cluster's heap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch.column("vector"), np.int64).reshape(batch.num_rows, centroids.shape[1])
            far = np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)
            cluster = far.argmin(axis=1)
            near, second = np.sqrt(np.partition(np.column_stack([far, np.full(len(far), np.iinfo(np.int64).max)]), 1, axis=1)[:, :2]).T
            key = second - near - SLACK * (second + near) + drift[cluster]
            # A tie expires with the next movement of any centroid.
            key = np.maximum(key, np.nextafter(drift, np.inf)[cluster])
            columns = [batch.column("vec_id"), batch.column("vector"), batch.column("old"), pa.array(cluster.astype(np.int32)), pa.array(key)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "old", "cluster", "expiry"])

    return rows.select("vec_id", "vector", "old").mapInArrow(run, RUN)


def moved_sums(run: DataFrame, k: int, width: int) -> np.ndarray:
    """What the vectors of a new run add to each cluster: the sum of each component and, last, their number.

    A vector that came from another cluster is taken away there. Each task adds up its
    own vectors, so that the driver gets one number for each component of a cluster.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            old, new = (batch.column(c).to_numpy() for c in ("old", "cluster"))
            rows = np.column_stack([to_matrix(batch.column("vector"), np.int64).reshape(len(old), width), np.ones(len(old), np.int64)])
            for c in range(k):
                sums[c] += rows[new == c].sum(axis=0) - rows[old == c].sum(axis=0)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "amount"])

    parts = run.where("old <> cluster").select("old", "cluster", "vector").mapInArrow(add, "cell long, amount long")
    sums = np.zeros(k * (width + 1), np.int64)
    for cell, amount in parts.groupBy("cell").agg(F.sum("amount")).collect():
        sums[cell] = amount
    return sums.reshape(k, width + 1)


def between(runs: list[DataFrame], above: np.ndarray, upto: np.ndarray) -> DataFrame:
    """Rows of all runs whose key lies above one drift of their cluster and not above another."""
    inside = reduce(or_, [(F.col("cluster") == c) & (F.col("expiry") > float(a)) & (F.col("expiry") <= float(b)) for c, (a, b) in enumerate(zip(above, upto))])
    return reduce(DataFrame.unionByName, [run.where(inside) for run in runs])


def measure(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector's cluster and its squared distance to that cluster's centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch.column("vector"), np.int64).reshape(batch.num_rows, centroids.shape[1])
            distance = np.square(vectors - centroids[batch.column("cluster").to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return rows.select("vec_id", "cluster", "vector").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Cluster vectors of ``width`` components, each taken as floor(scale * component).

    The first centroids are chosen by hashed ids. Each round assigns all vectors and
    moves every centroid to the floor of its vectors' mean; a centroid without vectors
    stays. A last assignment follows. Returns, for each vector, ``vec_id``, ``cluster``,
    its squared ``distance``, the sums of those over the cluster and over all
    (``cluster_inertia``, ``inertia``; null beyond 64 bits) and ``centroid_sha256``.

    Vectors that are null, of another width or with null or infinite components are
    left out. Rows with the same id are clustered each by itself. With fewer than ``k``
    vectors there are fewer clusters, and none for an empty table.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, width, scale, key, vector), "clusters")
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    drift = np.zeros(len(centroids))
    sums = np.zeros((len(centroids), width + 1), np.int64)
    runs: list[DataFrame] = []
    expired = whole.withColumn("old", F.lit(-1))
    for turn in range(rounds + 1):
        runs.append(stored(compare(expired, centroids, drift).sortWithinPartitions("cluster", "expiry"), "clusters"))
        if turn == rounds:
            break
        sums += moved_sums(runs[-1], len(centroids), width)
        full = sums[:, -1] > 0
        moved = centroids.copy()
        moved[full] = sums[full, :-1] // sums[full, -1:]
        steps = np.sqrt(np.square(moved - centroids).sum(axis=1)) * (1 + SLACK)
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
        before, drift, centroids = drift, drift + steps + others, moved
        expired = between(runs, before, drift).withColumn("old", F.col("cluster"))

    found = stored(measure(between(runs, drift, np.full(len(drift), np.inf)), centroids), "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    names = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    totals = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole_sum = found.agg(F.try_sum("distance").alias("inertia"))
    described = names.join(totals, "cluster").crossJoin(whole_sum)
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
