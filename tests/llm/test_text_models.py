"""Language and toxicity models on small made-up texts, and their inner scans against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm import language
from dockpulse.llm.language import chain_gradient, chain_marginals, fit_language, identify_language
from dockpulse.llm.toxicity import chance_of, fit_toxicity, maximal_segments, score_toxicity
from tests.llm.rows import ODD_TEXTS, documents

ENGLISH = "the water under this bridge runs with great speed when winter snow has gone from those hills".split()
GERMAN = "das wasser unter dieser schönen brücke fließt sehr schnell wenn der schnee im frühling geschmolzen ist".split()


def sentences(words, n, seed, length=12):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, length)) for _ in range(n)]


def test_chain_marginals_match_enumeration(monkeypatch):
    monkeypatch.setattr(language, "STRETCH", 3)
    rng = np.random.default_rng(1)
    moves, first = rng.dirichlet([1, 1], 2), np.array([0.3, 0.7])
    evidence, starts = rng.random((10, 2)) + 0.01, np.array([0, 4, 5])
    got = chain_marginals(evidence, starts, moves, first)
    for a, b in itertools.pairwise([*starts, 10]):
        want = np.zeros((b - a, 2))
        for path in itertools.product((0, 1), repeat=b - a):
            p = first[path[0]] * np.prod([evidence[a + i, s] for i, s in enumerate(path)]) * np.prod([moves[s, t] for s, t in itertools.pairwise(path)])
            for i, s in enumerate(path):
                want[i, s] += p
        assert np.allclose(got[a:b], want / want.sum(axis=1, keepdims=True))


def test_chain_gradient_matches_enumeration():
    rng = np.random.default_rng(2)
    scores, labels, moves, first = rng.normal(size=(2, 4, 3)), rng.integers(0, 3, (2, 4)), rng.normal(size=(3, 3)), rng.normal(size=3)

    def likelihood(scores, moves, first):
        """The logarithm of each chain's own path over the sum of all paths."""
        total = 0.0
        for s, own in zip(scores, labels.tolist()):
            value = {p: first[p[0]] + sum(s[i, x] for i, x in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p)) for p in itertools.product(range(3), repeat=4)}
            total += value[tuple(own)] - math.log(sum(map(math.exp, value.values())))
        return total

    got, *gradients = chain_gradient(scores, labels, moves, first)
    assert got == pytest.approx(likelihood(scores, moves, first))
    given = [scores, moves, first]
    for which, gradient in enumerate(gradients):
        for at in np.ndindex(gradient.shape):
            ends = []
            for side in (1e-5, -1e-5):
                moved = [x.copy() for x in given]
                moved[which][at] += side
                ends.append(likelihood(*moved))
            assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-6)


def test_a_rare_language_is_learned(spark):
    """One text in German among 50,000 in English."""
    docs = spark.range(50_000).selectExpr("id AS doc_id", "'en' AS lang", f"concat('{' '.join(ENGLISH)} text ', id) AS text")
    docs = docs.union(spark.createDataFrame([(50_000, "de", " ".join(sentences(GERMAN, 5, 8)))], docs.schema))
    model = fit_language(docs, fit_rows=600)
    new = documents(spark, [*sentences(ENGLISH, 5, 3), *sentences(GERMAN, 5, 4)])
    assert [r["lang"] for r in identify_language(new, model).orderBy("row.doc_id").select("result.lang").collect()] == ["en"] * 5 + ["de"] * 5


def test_languages_of_new_and_mixed_texts(spark):
    known = [*sentences(ENGLISH, 40, 1), *sentences(GERMAN, 40, 2)]
    docs = documents(spark, known).selectExpr("doc_id", "text", "CASE WHEN doc_id < 40 THEN 'en' ELSE 'de' END AS lang")
    model = fit_language(docs)
    new = [*sentences(ENGLISH, 5, 3), *sentences(GERMAN, 5, 4), " ".join(sentences(ENGLISH, 3, 5) + sentences(GERMAN, 1, 5)), *ODD_TEXTS, "123 --"]
    got = [r for r in identify_language(documents(spark, new), model).orderBy("row.doc_id").select("result.*").collect()]
    assert [r["lang"] for r in got[:11]] == ["en"] * 5 + ["de"] * 5 + ["en"]
    assert got[10]["shares"]["de"] == pytest.approx(0.25, abs=0.08)
    assert [got[11 + i]["lang"] == "und" for i in range(len(ODD_TEXTS))] == [not (t and t.strip()) for t in ODD_TEXTS]
    assert got[-1]["lang"] == "und" and all(0 <= r["score"] <= 1 for r in got)
    assert fit_language(docs.limit(0)) is None
    assert identify_language(docs, None).where("result.lang <> 'und'").count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([-1, -1, -1, 2, 3]), max_size=14))
def test_segments_match_their_definition(scores):
    """The best segment is maximal, then the best ones left and right of it, and so on."""

    def split(a, b):
        options = [(sum(scores[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)]
        best = max(options, default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return [*split(a, i), (i, j, best[0]), *split(j, b)]

    places = np.array([i for i, s in enumerate(scores) if s > 0], dtype=int)
    got = maximal_segments(places, np.array(scores, dtype=float)[places], -1.0)
    assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in split(0, len(scores))))
    assert max((s for *_, s in got), default=0) == max((s for *_, s in split(0, len(scores))), default=0)


def test_chance_weighs_every_segment():
    def plain(scores, n_words):
        """Poisson tails summed term by term."""
        chances = [1.0]
        for r, s in enumerate(sorted(scores, reverse=True), 1):
            mean = n_words * math.exp(-s)
            chances.append(2**r * sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(r, r + 200)))
        return min(chances)

    for scores, n_words in (([], 9), ([5.0], 20), ([1.0, 0.5], 30), ([7.0, 6.5, 6.0, 2.0], 400), ([6.0] * 30, 2000), ([8.0] * 70, 20_000)):
        assert chance_of([(0, 1, s) for s in scores], n_words, 1.0) == pytest.approx(plain(scores, n_words), rel=1e-9)
    # One telling word in a hundred, where clean text has one in two thousand, whatever the length.
    for n_words in (10_000, 30_000, 100_000, 3_000_000):
        assert chance_of([(0, 1, math.log(2000))] * (n_words // 100), n_words, 1.0) < 1e-20
        assert chance_of([(0, 1, math.log(2000))] * (n_words // 2000), n_words, 1.0) == 1


def test_toxic_words_are_found_in_new_texts(spark):
    """Made-up insults stand in for toxic language."""
    rng = np.random.default_rng(7)

    def toxic(text):
        words = text.split()
        for w in rng.choice(["blarghead", "snotwit", "grubface"], 3):
            words.insert(int(rng.integers(len(words))), w)
        return " ".join(words)

    clean = sentences(ENGLISH, 300, 11, 40)
    bad = [toxic(t) for t in sentences(ENGLISH, 100, 12, 40)]
    copies = ["one text about a peculiar zeppelin over town that was copied many times"] * 50
    texts = clean + bad + copies
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(len(texts))] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    assert {"blarghead", "snotwit", "grubface"} <= set(model.terms) and "zeppelin" not in model.terms
    new = [*sentences(ENGLISH, 20, 13, 60), *[toxic(t) for t in sentences(ENGLISH, 20, 14, 60)], *ODD_TEXTS]
    got = score_toxicity(documents(spark, new), model).orderBy("row.doc_id").select("result.*").collect()
    assert [r["score"] >= 0.7 for r in got] == [False] * 20 + [True] * 20 + [False] * len(ODD_TEXTS)
    assert got[25]["passages"] and not got[5]["passages"] and all(0 <= r["score"] <= 1 for r in got)
    nothing = fit_toxicity(documents(spark, texts), labels.limit(0))
    assert score_toxicity(documents(spark, new), nothing).where("result.score >= 0.7").count() == 0
