"""Vector search and near-duplicate vectors against full comparisons."""

from __future__ import annotations

import numpy as np

from dockpulse.llm import vector_dedup, vector_search
from dockpulse.llm.vector_dedup import near_duplicate_vectors
from dockpulse.llm.vector_search import top_k


def rows(n, seed, width=16):
    """Clusters of close vectors, exact copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(n // 6 + 1, width))
    x = (centers[rng.integers(0, len(centers), n)] + rng.normal(size=(n, width)) * 0.22).astype(np.float32)
    x[10:20] = x[3]
    table = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1)]
    return x, table + [(n + i, v, 1) for i, v in enumerate(odd)]


SCHEMA = "vec_id long, embedding array<float>, score int"


def test_top_k_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 30)
    monkeypatch.setattr(vector_search, "LOOK_EVERY", 16)
    x, table = rows(500, 1)
    df = spark.createDataFrame(table, SCHEMA)
    got = {}
    for r in top_k(df.where("vec_id % 7 = 3"), df, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(1024 * x.astype(np.float64)).astype(np.int64)
    want = {}
    for q in range(3, 500, 7):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        want[q] = [(n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert got == want
    assert top_k(df.where("vec_id = 3"), df.where("vec_id < 5")).count() == 4
    assert top_k(df, df.limit(0)).count() == 0 and top_k(df.limit(0), df).count() == 0


def test_vector_groups_match_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 90)
    monkeypatch.setattr(vector_dedup, "STRIP_ROWS", 32)
    x, table = rows(500, 2)
    table.append((504, [0.0] * 16, 1))
    got = near_duplicate_vectors(spark.createDataFrame(table, SCHEMA)).orderBy("vec_id").collect()
    unit = x.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(500)
    for _ in range(500):
        group = np.array([group[row].min() for row in near])
    assert [r["n_links"] for r in got] == [*(near.sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0]
    assert [r["component_id"] for r in got] == [*group.tolist(), 500, 501, 502, 503, 504]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got) and len(set(group)) < 450
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tiles_of_far_vectors_never_meet(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 50)
    rng = np.random.default_rng(5)
    x = np.repeat(np.eye(16)[:8], 100, axis=0) + rng.normal(size=(800, 16)) * 0.08
    df = spark.createDataFrame([(i, [float(v) for v in row], 1) for i, row in enumerate(x)], "id long, vector array<double>, copies long")
    tiles, _ = vector_dedup.vector_tiles(df)
    held = [r["ids"] for r in tiles.select("ids").collect()]
    assert sorted(i for ids in held for i in ids) == list(range(800)) and max(map(len, held)) <= 50
    pairs = {(r["i"], r["j"]) for r in vector_dedup.tile_pairs(tiles).selectExpr("a.ids[0] i", "b.ids[0] j").collect()}
    assert len(held) <= len(pairs) < len(held) * (len(held) + 1) / 2 / 3
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = near_duplicate_vectors(df, "id", "vector").orderBy("id").collect()
    assert [r["n_links"] for r in got] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_short_forms_never_lose_a_pair(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 24)) * np.linspace(3, 0.2, 24)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    layout = vector_dedup.fit_layout(x, 4, 0.9)
    short = layout.shorten(unit)
    assert (short @ short.T >= unit @ unit.T - 1e-5).all()
    apart = np.linalg.norm(short[:, None] - short[None], axis=2)
    assert (apart <= np.linalg.norm(unit[:, None] - unit[None], axis=2) + 1e-5).all()


def test_links_of_huge_and_tiny_vectors(spark):
    df = spark.createDataFrame([(1, [1e200, 0.0]), (2, [1e-200, 1e-202]), (3, [0.0, 1.0]), (4, [3.0])], "vec_id long, embedding array<double>")
    got = near_duplicate_vectors(df).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(2, 1), (2, 1), (0, 3), (2, 1)]
