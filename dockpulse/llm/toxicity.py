"""Toxic passages by maximum-scoring segment search.

Words get log-odds between toxic and clean texts with Dirichlet priors, taken at
the lower end of their confidence interval so that a few chance sightings say
nothing. Word beginnings are scored alike and stand in for words that weren't
seen. A linear-time scan finds every maximal segment of a text, and extreme-value
statistics of segment scores in clean text say how surprising the best ones are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.llm.batches import annotate, column, slices
from dockpulse.llm.words import hash_words, split_words, spread_bits

#: Labelled texts of each class that the log-odds are learned from, at most.
FIT_ROWS = 15_000
#: Hash functions by which copies among the labelled texts are found, and how many of them must agree.
SIGNATURES, AGREE = 12, 3
#: Letters of a word beginning.
STEM = 5
#: Pseudo-counts: the same for every term, and in proportion to the share of texts that have it.
PRIOR_EACH, PRIOR_ALL = 0.5, 1.0
#: Standard errors that are taken off the log-odds.
CAUTION = 1.96
#: Terms count when, after that, they are at least so many times as frequent in toxic texts.
TIMES = 2.0
#: Passages that clean texts of the same length would show less often than this are reported.
SIGNIFICANT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling terms (word beginnings end in ``*``) and the statistics of clean text."""

    terms: dict[str, float]
    drift: float
    decay: float
    rate: float


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the least hashes of its runs of three words under several hash functions."""
    for batch in batches:
        for piece in slices(batch, 4000):
            words = split_words(piece.column(1))
            own = hash_words(words.distinct)[words.codes]
            with np.errstate(over="ignore"):
                runs = own + np.uint64(3) * np.roll(own, -1) + np.uint64(7) * np.roll(own, -2)
            some = np.diff(words.bounds) > 0
            least = np.zeros((SIGNATURES, len(some)), np.uint64)
            for k in range(SIGNATURES if some.any() else 0):
                least[k, some] = np.minimum.reduceat(spread_bits(runs ^ np.uint64(k << 40 | k)), words.bounds[:-1][some])
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(least.T.view(np.int64).tolist(), pa.list_(pa.int64()))], ["k", "least"])


def _without_copies(keys: np.ndarray, least: np.ndarray) -> list[int]:
    """Keys of one text of each group that shares ``AGREE`` least hashes in a row, directly or through others."""
    with np.errstate(over="ignore"):
        bands = (least.reshape(len(keys), SIGNATURES // AGREE, AGREE) * np.array([1, 1_000_003, 998_244_353])).sum(axis=2)
    group = np.arange(len(keys))
    while len(keys):
        before = group.copy()
        for band in bands.T:
            _, own = np.unique(band, return_inverse=True)
            lowest = np.full(own.max() + 1, len(keys))
            np.minimum.at(lowest, own, group)
            group = lowest[own]
        if (group == before).all():
            break
    return keys[group == np.arange(len(keys))].tolist()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and word beginning stands. The term "" counts the texts and " " their words."""
    for batch in batches:
        for piece in slices(batch, 4000):
            toxic = piece.column(1).to_numpy(zero_copy_only=False).astype(bool)
            words = split_words(piece.column(0))
            owner = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
            stems = stems_of(words.distinct).dictionary_encode()
            terms = [pa.array(["", " "])]
            counts = [[[(toxic == side).sum(), toxic[owner].sum() if side else (~toxic[owner]).sum()] for side in (True, False)]]
            for names, codes in ((words.distinct, words.codes), (stems.dictionary, stems.indices.to_numpy()[words.codes])):
                once = np.unique(owner * len(names) + codes)
                text, term = np.divmod(once, max(len(names), 1))
                terms.append(names)
                counts.append([np.bincount(term[toxic[text] == side], minlength=len(names)) for side in (True, False)])
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(terms), *[pa.array(np.concatenate(side), pa.int64()) for side in zip(*counts)]], ["term", "toxic", "clean"])


def stems_of(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, STEM), "", "*")


def fit_toxicity(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks with 1 or 0, up to ``fit_rows`` of each, chosen by a hash of the key.

    Labels other than 0 and 1 are left out. Without toxic examples no term is
    telling and every text scores low.
    """
    known = labels.where(column(label).isin(0, 1) & column(key).isNotNull()).select(column(key).cast("long").alias("k"), column(label).alias("y"))
    rates = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    rate = (rates.get(1, 0) + 1) / (sum(rates.values()) + 20)
    # At most 2 * fit_rows ids, so the broadcast is bounded.
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(fit_rows) for y in (0, 1)]
    texts = df.select(column(key).cast("long").alias("k"), column(text).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "k")
    # Copies of one toxic text would make all its words telling, so one of each group is used.
    signed = texts.select("k", "text").mapInArrow(_signatures, "k long, least array<bigint>").orderBy("k").toPandas()
    distinct = _without_copies(signed.k.to_numpy(), np.array(signed.least.tolist(), np.int64).reshape(len(signed), SIGNATURES))
    single = df.sparkSession.createDataFrame(pa.table({"k": pa.array(distinct, pa.int64())}))
    texts = texts.join(F.broadcast(single), "k")
    counts = texts.select("text", F.col("y").cast("int").alias("y")).mapInArrow(_count_terms, "term string, toxic long, clean long")
    # Terms of a single toxic text are never telling. What is left comes from a bounded sample of texts.
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t > 1 OR trim(term) = ''").toPandas()
    (n_t, n_c), (w_t, w_c) = ([int(counts[x][counts.term == term].sum()) for x in "tc"] for term in ("", " "))
    if not w_t or not w_c:
        return ToxicityModel({}, -1.0, 1.0, rate)
    prior = PRIOR_EACH + PRIOR_ALL * (counts.t + counts.c) / (n_t + n_c)
    y_t, y_c = counts.t + prior, counts.c + prior
    odds = np.log(y_t / (n_t + PRIOR_ALL)) - np.log(y_c / (n_c + PRIOR_ALL))
    counts["score"] = odds - CAUTION * np.sqrt(1 / y_t + 1 / y_c)
    telling = counts[(counts.score > math.log(TIMES)) & (counts.term.str.strip() != "")]
    return _with_statistics({r.term: (r.score, r.t, r.c) for r in telling.itertuples()}, w_t, w_c, rate)


def _with_statistics(telling: dict[str, tuple[float, int, int]], w_t: int, w_c: int, rate: float) -> ToxicityModel:
    """Drift of ordinary words and decay of segment scores in clean text.

    Scores of clean text have the moment equation sum(p * exp(decay * score)) = 1,
    whose positive root is how fast the chance of a segment falls with its score.
    """
    stems = [v for k, v in telling.items() if k.endswith("*")]
    toxic_share, clean_share = (min(0.5, sum(v[i] for v in stems) / n) for i, n in ((1, w_t), (2, w_c)))
    drift = min(-0.01, math.log((1 - toxic_share) / (1 - clean_share)))
    scores = np.array([s for s, *_ in stems] or [1.0])
    chances = np.array([c + PRIOR_EACH for *_, c in stems] or [PRIOR_EACH]) / w_c
    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        value = float((chances * np.exp(np.minimum(mid * scores, 600))).sum() + (1 - chances.sum()) * math.exp(mid * drift))
        low, high = (mid, high) if value < 1 else (low, mid)
    return ToxicityModel({k: v[0] for k, v in telling.items()}, drift, max(low, 1e-3), rate)


def maximal_segments(places: np.ndarray, scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first place, place after the last, score), in linear time.

    ``places`` are those of words with a positive score; every other word scores
    ``drift``. Each candidate keeps the running total before and after it; a new
    one joins the nearest earlier candidate that began lower, if that ended
    lower too.
    """
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist()):
        total += (place - last) * drift
        first, before = place, total
        total += score
        last = place + 1
        waiting = []
        while found:
            k = found.pop()
            if k[2] >= before:
                waiting.append(k)
                continue
            if k[3] >= total:
                found.append(k)
                break
            first, before, waiting = k[0], k[2], []
        found += reversed(waiting)
        found.append((first, last, before, total))
    return [(a, b, high - low) for a, b, low, high in found]


def chance_of(segments: list[tuple[int, int, float]], n_words: int, decay: float) -> float:
    """How likely a clean text of so many words shows segments like these.

    The number of segments above a score is a Poisson count whose mean falls
    exponentially with the score. The best one, the best two and so on to all of
    them are each weighed, at half the weight of the one before. Logarithms keep
    the chances of long texts from vanishing.
    """
    least = 0.0
    for r, score in enumerate(sorted((s for *_, s in segments), reverse=True), 1):
        log_mean = math.log(n_words) - decay * score
        if log_mean >= math.log(r):
            continue  # as many as expected: the chance is a half at least, which the weight makes up for
        mean = math.exp(log_mean)
        # The chance of exactly r segments; that of more adds a falling series to it.
        log_chance = r * (log_mean + math.log(2)) - mean - math.lgamma(r + 1)
        if log_chance >= least:
            continue
        series = term = 1.0
        k = r
        while term > 1e-16 * series:
            k += 1
            term *= mean / k
            series += term
        least = min(least, log_chance + math.log(series))
    return math.exp(least)


def probability(chance: float, rate: float) -> float:
    """Probability of toxicity from the chance in clean text and the share of toxic texts."""
    if chance >= 1 / math.e:
        return rate * (1 - chance / 2)
    odds = rate / (1 - rate) / max(-math.e * chance * math.log(max(chance, 1e-300)), 1e-12)
    return odds / (1 + odds)


RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()),
        T.StructField("n_words", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]))),
])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds each text's toxicity: columns ``row`` (the ``keep`` columns) and ``result`` (``score`` and ``passages``).

    ``score`` is between 0 and 1. ``passages`` are the significant segments, in
    words counted from 0. Null and empty texts have no passages and a low score.
    """

    def make():
        terms = pa.array(list(model.terms), pa.string())
        values = np.array([*model.terms.values(), 0.0])

        def look_up(words: pa.Array) -> np.ndarray:
            return values[pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy()]

        def score(texts):
            words = split_words(pa.array(texts, pa.string()))
            places = np.maximum(look_up(words.distinct), look_up(stems_of(words.distinct)))[words.codes]
            hits = np.flatnonzero(places)
            cuts = np.searchsorted(hits, words.bounds)
            out = {"score": [], "passages": []}
            for i, n in enumerate(np.diff(words.bounds)):
                own = hits[cuts[i] : cuts[i + 1]]
                segments = maximal_segments(own - words.bounds[i], places[own], model.drift) if len(own) else []
                out["score"].append(probability(chance_of(segments, int(n), model.decay), model.rate))
                out["passages"].append([
                    {"first_word": a, "n_words": b - a, "score": s}
                    for a, b, s in segments if n * math.exp(-model.decay * s) <= SIGNIFICANT
                ])
            return out

        return score

    keep = [c for c in df.columns if c != text] if keep is None else keep
    return annotate(df, [text], keep, RESULT, make)
