"""Language identification of code-switched text with a linear-chain conditional random field.

Every word is labelled with a language. Its own evidence comes from character
n-grams (those at a word's edges are its affixes) and from the word as a whole,
and its neighbours' evidence reaches it through transitions. Both are learned
together, by the likelihood of whole chains. Forward and backward passes give each
word's language probabilities; a text gets the language that holds most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.llm.batches import annotate, column
from dockpulse.llm.words import hash_words, split_words, spread_bits

#: Labelled texts that the model is fitted on, at most, and passages taken from them. Each language gets an equal share.
FIT_ROWS, FIT_PASSAGES = 4000, 24_000
#: Words of a passage, and of a chain, which strings passages of any languages together.
PASSAGE, CHAIN = 32, 128
#: A language's passages are repeated until they make up this share of the largest one's.
LEAST_PART = 0.1
#: Hash buckets of n-grams and words.
BUCKETS = 1 << 17
GRAMS = (1, 2, 3, 4)
PASSES, STEP, SHRINK = 15, 0.5, 1e-6
#: Words of one stretch of the chain; stretches are worked on side by side.
STRETCH = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` (bucket by language), and factors for ``moves`` (from language to language) and ``first`` (language of a first word)."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    first: np.ndarray


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words: their buckets, and where each word's begin.

    A word is written between two marks, so n-grams with a mark are affixes. The
    hash of all its bytes is its entry in the lexicon.
    """
    marked = pc.binary_join_element_wise("<", words, ">", "")
    ends = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1].astype(np.int64)
    data = np.frombuffer(marked.buffers()[2], np.uint8)[ends[0] : ends[-1]].astype(np.uint64)
    ends -= ends[0]
    n = len(data)
    with np.errstate(over="ignore"):
        rolled, grams = np.zeros(n, np.uint64), []
        last = np.repeat(ends[1:], np.diff(ends)) - np.arange(n)  # bytes up to the word's end
        for size in range(1, max(GRAMS) + 1):
            ahead = np.zeros(n, np.uint64)
            ahead[: n - size + 1] = data[size - 1 :]
            rolled = rolled * np.uint64(1099511628211) + ahead + np.uint64(1)
            if size in GRAMS:
                mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
                grams.append(np.where(last >= size, mixed % np.uint64(BUCKETS - 1) + np.uint64(1), 0))
        grams.append(np.zeros(n, np.uint64))
        grams[-1][ends[:-1]] = hash_words(words) % np.uint64(BUCKETS - 1) + np.uint64(1)
    return np.stack(grams, axis=1).astype(np.int64), ends[:-1]


def word_evidence(words: pa.Array, weights: np.ndarray, features: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Each word's score for each language; ``features`` saves making them again."""
    if not len(words):
        return np.zeros((0, weights.shape[1]), np.float32)
    buckets, starts = features or word_features(words)
    scores = weights[buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        scores = scores + weights[buckets[:, k]]
    return np.add.reduceat(scores, starts, axis=0)


def chain_gradient(scores: np.ndarray, labels: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """The log-likelihood of labelled chains, and its gradients by ``scores``, ``moves`` and ``first``, all logarithms.

    ``scores`` has a row of language scores for each word of each chain; all chains have the same length.
    """
    chains, length, k = scores.shape
    here = np.arange(chains)
    factors, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    ahead = np.empty_like(factors)
    norm = scores.max(axis=2).sum()
    state = np.exp(first) * factors[:, 0]
    for t in range(length):
        if t:
            state = (state @ step) * factors[:, t]
        total = state.sum(axis=1, keepdims=True)
        norm += np.log(total).sum()
        ahead[:, t] = state = state / total
    by_score, by_move = np.zeros_like(scores), np.zeros_like(moves)
    back = np.ones((chains, k))
    for t in range(length - 1, -1, -1):
        share = ahead[:, t] * back
        share /= share.sum(axis=1, keepdims=True)
        by_score[:, t] = -share
        by_score[here, t, labels[:, t]] += 1
        if t:
            seen = back * factors[:, t]
            pairs = ahead[:, t - 1][:, :, None] * step * seen[:, None, :]
            by_move -= (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = seen @ step.T
            back /= back.sum(axis=1, keepdims=True)
    by_move += np.bincount((labels[:, :-1] * k + labels[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
    reached = np.take_along_axis(scores, labels[:, :, None], axis=2).sum() + first[labels[:, 0]].sum() + moves[labels[:, :-1], labels[:, 1:]].sum()
    return float(reached - norm), by_score, by_move, by_score[:, 0].sum(axis=0)


def labelled_passages(df: DataFrame, text: str, lang: str, key: str, fit_rows: int, fit_passages: int) -> pa.Table:
    """Up to ``fit_rows`` labelled texts, chosen by a hash of their keys, cut into passages: ``lang`` and ``words``.

    Every language has the same share of both limits, so rare ones keep all that they have.
    """
    rows = df.select(column(key).alias("k"), column(text).alias("text"), column(lang).alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    languages = max(1, rows.select("lang").distinct().count())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("k"), "k")
    picked = rows.select("lang", "k").distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= -(-fit_rows // languages)).drop("n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"))
            passages: list[tuple[str, int, str]] = []
            for lang, a, b in zip(batch.column("lang").to_pylist(), words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                for i in range(a, b, PASSAGE):
                    passage = " ".join(words.distinct.take(pa.array(words.codes[i : min(b, i + PASSAGE)])).to_pylist())
                    passages.append((lang, xxhash.xxh64_intdigest(passage) >> 1, passage))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*passages) if passages else ([], [], []), (pa.string(), pa.int64(), pa.string()))], ["lang", "mark", "words"])

    passages = rows.join(F.broadcast(picked), ["lang", "k"]).select("lang", "text").mapInArrow(cut, "lang string, mark long, words string")
    by_mark = Window.partitionBy("lang").orderBy("mark", "words")
    chosen = passages.withColumn("n", F.row_number().over(by_mark)).where(F.col("n") <= -(-fit_passages // languages))
    return chosen.select("lang", "mark", "words").toArrow().sort_by([("mark", "ascending"), ("lang", "ascending"), ("words", "ascending")])


def fit_language(
    df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", fit_rows: int = FIT_ROWS, fit_passages: int = FIT_PASSAGES
) -> LanguageModel | None:
    """Fit the model on a sample of the texts with a language; None if there are none.

    Passages follow one another in the order of their hashes, so chains change their
    language now and then, as code-switched text does. Weights and transitions climb the
    likelihood of these chains together.
    """
    sample = labelled_passages(df, text, lang, key, fit_rows, fit_passages)
    if not sample.num_rows:
        return None
    languages = sorted(set(sample["lang"].to_pylist()))
    label = np.array([languages.index(x) for x in sample["lang"].to_pylist()])
    sizes = np.bincount(label)
    again = np.ceil(LEAST_PART * sizes.max() / sizes).astype(int)[label]
    order = np.repeat(np.arange(len(label)), again)
    order = order[np.argsort(spread_bits(np.arange(len(order), dtype=np.uint64)), kind="stable")] if again.max() > 1 else order
    words = split_words(sample["words"].combine_chunks())
    places = np.concatenate([np.arange(words.bounds[i], words.bounds[i + 1]) for i in order])
    owner = np.repeat(label[order], np.diff(words.bounds)[order])
    # The last chain goes on from the beginning, so that all have the same length.
    whole = np.arange(-(-len(places) // CHAIN) * CHAIN) % len(places)
    codes, labels = words.codes[places][whole], owner[whole].reshape(-1, CHAIN)

    k = len(languages)
    buckets, starts = word_features(words.distinct)
    features = np.diff([*starts, len(buckets)])
    weights, speed = np.zeros((BUCKETS, k), np.float32), np.full((BUCKETS, k), 1e-6)
    moves, first, chain_speed = np.zeros((k, k)), np.zeros(k), [np.full((k, k), 1e-6), np.full(k, 1e-6)]
    for _ in range(PASSES):
        scores = word_evidence(words.distinct, weights, (buckets, starts))
        _, error, by_move, by_first = chain_gradient(scores[codes].reshape(-1, CHAIN, k).astype(float), labels, moves, first)
        for j in range(k):
            push = np.repeat(np.bincount(codes, error[:, :, j].ravel(), len(features)), features)
            push = sum(np.bincount(buckets[:, i], push, BUCKETS) for i in range(buckets.shape[1])) - SHRINK * weights[:, j]
            speed[:, j] += push * push
            weights[:, j] += STEP * push / np.sqrt(speed[:, j])
        weights[0] = 0
        for value, push, seen in ((moves, by_move, chain_speed[0]), (first, by_first, chain_speed[1])):
            seen += push * push
            value += STEP * push / np.sqrt(seen)
    return LanguageModel(languages, weights, np.exp(moves), np.exp(first))


def chain_marginals(evidence: np.ndarray, starts: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language probabilities of every word of several texts by forward-backward.

    ``evidence`` holds positive factors. The texts form one chain in which a text's first word (``starts``)
    doesn't depend on the word before it. The chain is cut into stretches whose
    transfer matrices are made side by side; a short loop over stretches then
    links them, so a very long text takes no longer than many short ones.
    """
    n, k = evidence.shape
    if not n:
        return evidence
    rows = -(-n // STRETCH)
    e = np.ones((rows * STRETCH, k))
    e[:n] = evidence
    new = np.zeros(rows * STRETCH, bool)
    new[starts] = True
    e, new = e.reshape(rows, STRETCH, k), new.reshape(rows, STRETCH)

    def forward(state: np.ndarray, t: int) -> np.ndarray:
        """One word on, for states of shape (stretches, ..., languages)."""
        fresh = new[:, t].reshape(-1, *[1] * (state.ndim - 1))
        out = np.where(fresh, state.sum(axis=-1, keepdims=True) * first, state @ moves) * e[:, t].reshape(rows, *[1] * (state.ndim - 2), k)
        return out / out.sum(axis=tuple(range(1, state.ndim)), keepdims=True)

    transfer = np.broadcast_to(np.eye(k), (rows, k, k))
    for t in range(STRETCH):
        transfer = forward(transfer, t)
    into, out_of = np.empty((rows, k)), np.empty((rows, k))
    state = first
    for r in range(rows):
        into[r] = state
        state = state @ transfer[r]
        state = state / state.sum()
    state = np.ones(k)
    for r in range(rows - 1, -1, -1):
        out_of[r] = state
        state = transfer[r] @ state
        state = state / state.sum()
    alpha = np.empty((rows, STRETCH, k))
    state = into
    for t in range(STRETCH):
        alpha[:, t] = state = forward(state, t)
    state = out_of
    for t in range(STRETCH - 1, -1, -1):
        alpha[:, t] *= state
        seen = state * e[:, t]
        state = np.where(new[:, t, None], (seen * first).sum(axis=1, keepdims=True), seen @ moves.T)
        state = state / state.sum(axis=1, keepdims=True)
    found = alpha.reshape(-1, k)[:n]
    return found / found.sum(axis=1, keepdims=True)


RESULT = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("shares", T.MapType(T.StringType(), T.DoubleType())),
])


def identify_language(df: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds each text's language: columns ``row`` (the ``keep`` columns) and ``result``.

    ``lang`` is the language of most words, ``score`` its share of them, and
    ``shares`` has all languages with a share over a hundredth. A null text, one
    without letters, and any text without a model gets ``und`` with score 0.
    """

    def make():
        def score(texts):
            none = {"lang": UNKNOWN, "score": 0.0, "shares": []}
            if model is None:
                return {f: [none[f]] * len(texts) for f in none}
            words = split_words(pa.array(texts, pa.string()))
            found = np.exp(np.clip(word_evidence(words.distinct, model.weights), -30, 30))
            found = (found / found.sum(axis=1, keepdims=True) + 1e-6)[words.codes]
            sizes = np.diff(words.bounds)
            marginals = chain_marginals(found, words.bounds[:-1][sizes > 0], model.moves, model.first)
            total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(marginals, axis=0)])[words.bounds]
            out = {f: [] for f in none}
            for n, shares in zip(sizes, np.diff(total, axis=0)):
                if not n:
                    for f, v in none.items():
                        out[f].append(v)
                    continue
                shares = np.clip(shares / n, 0, 1)
                best = int(shares.argmax())
                out["lang"].append(model.languages[best])
                out["score"].append(float(shares[best]))
                out["shares"].append([(x, float(s)) for x, s in zip(model.languages, shares) if s > 0.01])
            return out

        return score

    keep = [c for c in df.columns if c != text] if keep is None else keep
    return annotate(df, [text], keep, RESULT, make)
