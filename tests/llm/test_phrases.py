"""Phrase mining against plain counting over all texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from dockpulse.llm import phrases
from dockpulse.llm.phrases import collocations

from .rows import ODD_TEXTS


def plain(rows, least, most):
    """Count every phrase at every place, then apply the rules one by one."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    good = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = {}
    for p, a in good.items():
        lang, words = p[0], p[1:]
        around = (q for q in good if q[0] == lang and len(q) > len(p) and any(q[i : i + len(words)] == words for i in range(1, len(q))))
        if any(100 * good[q] >= 80 * a for q in around):
            continue
        score, _, left, right = min((2000000 * a // (f[p[: k + 1]] + f[(lang, *p[k + 1 :])]), k, f[p[: k + 1]], f[(lang, *p[k + 1 :])]) for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, n[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)
    }


def texts(seed):
    """Made-up texts with few words, set phrases, copies and odd white space."""
    rng = np.random.default_rng(seed)
    words = ["a", "b", "The", "the", "état", "Été", "x-1", "日本", "of", "it's", *[f"w{i}" for i in range(60)]]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "?!"]
    out = []
    for i in range(120):
        some = [words[int(k)] for k in np.minimum(rng.exponential(8, rng.integers(1, 90)), len(words) - 1)]
        text = "".join(w + gaps[int(g)] for w, g in zip(some, rng.integers(0, len(gaps), len(some))))
        out.append((text + "in the long run we all pay" * int(rng.integers(0, 3)), ["en", "de", None, "und"][i % 4]))
    return [*out, *out[:30], *[out[0]] * 40, *[(t, "en") for t in ODD_TEXTS]]


def test_matches_plain_counts(spark):
    rows = texts(5)
    df = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, phrase int")
    for trigger in (1, 3, 32):
        got = [tuple(r) for r in collocations(df, least=6, most=70, trigger=trigger).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, 6, 70) and len(got) > 170


def test_copies_share_dictionary_entries(spark):
    text = " ".join(f"w{i * i % 977}" for i in range(5000))
    docs = spark.createDataFrame([(f"other start {i} " + text, "en") for i in range(20)], "text string, lang string")
    chunks = phrases.chunk_dictionary(docs).collect()
    assert sum(len(c["chunk"]) for c in chunks) < 2 * len(text) and max(c["times"] for c in chunks) >= 20


def test_tables_without_phrases(spark):
    for rows in ([], [(None, "en"), ("", None), (" .\n", "en"), ("one", "en")]):
        assert collocations(spark.createDataFrame(rows, "text string, lang string")).count() == 0
