"""Centroid clustering against a plain full comparison in every round."""

from __future__ import annotations

import hashlib

import numpy as np

from dockpulse.llm import centroids
from dockpulse.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain(ids, x, k, rounds):
    x = np.floor(64 * x.astype(np.float64)).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    c = x[order[:k]]
    for turn in range(rounds + 1):
        far = np.square(x[:, None] - c[None]).sum(axis=2)
        own = far.argmin(axis=1)
        if turn < rounds:
            c = np.array([x[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else c[j] for j in range(len(c))])
    return own, far.min(axis=1), c


def table(n, seed):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(9, 64))
    x = (middle[rng.integers(0, 9, n)] + rng.normal(size=(n, 64)) * 0.3).astype(np.float32)
    x[: n // 3] = x[5]
    x[-40:] = np.round(x[-40:])
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] * 64, [float("nan")] * 64, [float("-inf")] + [1.0] * 63]
    rows = [(i * 3, [float(v) for v in r], 9) for i, r in enumerate(x)]
    return x, rows + [(n * 3 + i, v, 9) for i, v in enumerate(odd)]


def test_matches_full_comparison(spark, monkeypatch):
    x, rows = table(900, 3)
    compared = []
    compare = centroids.compare
    monkeypatch.setattr(centroids, "compare", lambda rows, *rest: compared.append(rows.count()) or compare(rows, *rest))
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), rounds=6).orderBy("vec_id").collect()
    own, distance, c = plain(range(0, 2700, 3), x, 16, 6)
    assert [r["vec_id"] for r in got] == list(range(0, 2700, 3))
    assert [r["cluster"] for r in got] == own.tolist() and [r["distance"] for r in got] == distance.tolist()
    assert {r["inertia"] for r in got} == {distance.sum()}
    for r in got:
        assert r["cluster_inertia"] == distance[own == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, c[r["cluster"]])).encode()).hexdigest()
    # Vectors whose bounds hold aren't compared again.
    assert compared[0] == 900 and compared[-1] < 600


def test_few_or_no_vectors(spark):
    _, rows = table(60, 4)
    df = spark.createDataFrame(rows, SCHEMA)
    assert {(r["cluster"], r["distance"]) for r in cluster_vectors(df.where("vec_id = 180 - 3")).collect()} == {(0, 0)}
    assert cluster_vectors(df.where("vec_id >= 180")).count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 64, 0), (2, [-3e38] * 64, 0), (2, [0.0] * 64, 0)], SCHEMA)
    assert cluster_vectors(huge, k=2).count() == 3
