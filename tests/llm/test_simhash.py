"""Fingerprints and their groups against a plain computation over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from dockpulse.llm import simhash
from dockpulse.llm.components import connected_components
from dockpulse.llm.simhash import block_keys, fingerprint, near_duplicates, walk_tries
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def near_copies(rng, n):
    """Fingerprints in clusters, so that many distances lie around the limit."""
    base = rng.integers(0, 2**63, max(1, n // 8), dtype=np.uint64)
    out = rng.choice(base, n)
    for _ in range(5):
        out = out ^ (np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64)) * rng.integers(0, 2, n, dtype=np.uint64)
    return np.unique(out)


def test_trie_walk_finds_every_pair():
    rng = np.random.default_rng(3)
    a, b = near_copies(rng, 700), near_copies(rng, 500)
    far = np.bitwise_count(a[:, None] ^ a[None, :])
    assert set(zip(*walk_tries(a, None, 4))) == {(i, j) for i, j in zip(*np.nonzero(far <= 4)) if i < j}
    mixed = np.sort(np.concatenate([b, a[:50] ^ np.uint64(5)]))
    far = np.bitwise_count(a[:, None] ^ mixed[None, :])
    assert set(zip(*walk_tries(a, mixed, 4))) == set(zip(*np.nonzero(far <= 4)))


@pytest.mark.parametrize("rows", [10, 10**7, 10**10])
def test_close_fingerprints_share_a_key(rows):
    masks = block_keys(4, rows)
    rng = np.random.default_rng(0)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flipped & m == 0 for m in masks)


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "WALK_ROWS", 4)  # so that keys are dealt out in parts
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{k}" for k in rng.integers(0, 5000, 300)) for _ in range(6)]
    texts = [*ODD_TEXTS, "One two", "one TWO", *base, *base[:2]]
    for text in base[:4]:
        for _ in range(6):
            words = text.split()
            words[int(rng.integers(len(words)))] = "changed"
            texts.append(" ".join(words))
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    got = near_duplicates(documents(spark, texts, first_id=3)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in got] == [f"{plain_fingerprint(t):016x}" for t in texts]
    assert [r["component_id"] - 3 for r in got] == plain_groups([plain_fingerprint(t) for t in texts])
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4), (8, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: v for k, v in got.items() if k != v} == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}}
