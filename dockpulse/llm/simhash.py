"""Near-duplicate texts by SimHash fingerprints and a self-join of binary tries.

Distinct fingerprints are compared, so copies cost nothing. Two fingerprints
within d bits agree on whole blocks once they are cut into more than d blocks.
Each choice of blocks gives a leading key, and fingerprints with the same key form
a trie of the remaining bits. A trie is joined with itself by walking pairs of
nodes together: differing bits add up on the way down, and a pair is dropped as
soon as they exceed the budget. Each trie passes on a forest instead of all its
pairs, and forests are joined into components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.llm.batches import annotate, column, stored
from dockpulse.llm.components import connected_components, forest

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Fingerprints that one key should hold on average, and that one task walks at once.
KEY_ROWS, WALK_ROWS = 256, 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half of their 64-bit hashes.

    Only A to Z are lowered. A text of fewer words is one shingle; without any the fingerprint is zero.
    """
    words = WORD.findall((text or "").encode().translate(LOWER))
    n = max(1, len(words) - shingle_words + 1) if words else 0
    if not n:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], dtype=">u8")
    count = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 1 << 16):
        count += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > n).tobytes(), "big")


def fingerprints(df: DataFrame, text: str = "text", keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds each text's fingerprint as a signed 64-bit integer: columns ``row`` and ``result.fingerprint``."""
    keep = [c for c in df.columns if c != text] if keep is None else keep
    schema = T.StructType([T.StructField("fingerprint", T.LongType())])

    def score(texts):
        return {"fingerprint": np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)}

    return annotate(df, [text], keep, schema, lambda: score)


def walk_tries(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of fingerprints within ``max_bits`` of each other, in two sorted arrays or within one.

    Nodes are ranges of the sorted arrays. All node pairs of a depth are split
    at once; pairs with an empty side or too many differing bits end there, and
    pairs of few fingerprints are compared directly.
    """
    own = right is None
    right = left if own else right
    found_a, found_b = [], []
    pairs = np.array([[0, len(left), 0, len(right), 0]], dtype=np.int64)
    for bit in range(63, -2, -1):
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (sizes <= 64) | (bit < 0)
        for chunk in np.array_split(pairs[small], max(1, int(sizes[small].sum()) >> 20)):
            width, n = chunk[:, 3] - chunk[:, 2], (chunk[:, 1] - chunk[:, 0]) * (chunk[:, 3] - chunk[:, 2])
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row = np.repeat(np.arange(len(chunk)), n)
            a, b = chunk[row, 0] + within // width[row], chunk[row, 2] + within % width[row]
            near = np.bitwise_count(left[a] ^ right[b]) <= max_bits
            if own:
                near &= a < b
            found_a.append(a[near])
            found_b.append(b[near])
        pairs = pairs[~small]
        if not len(pairs):
            break
        mask = np.uint64(1 << bit)

        def halves(array: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            ones = np.concatenate([[0], np.cumsum((array & mask) != 0)])
            return high - (ones[high] - ones[low])

        mid_a, mid_b = halves(left, pairs[:, 0], pairs[:, 1]), halves(right, pairs[:, 2], pairs[:, 3])
        a0, a1, b0, b1, bits = pairs.T
        pairs = np.concatenate([
            np.stack([a0, mid_a, b0, mid_b, bits], 1), np.stack([mid_a, a1, mid_b, b1, bits], 1),
            np.stack([a0, mid_a, mid_b, b1, bits + 1], 1), np.stack([mid_a, a1, b0, mid_b, bits + 1], 1),
        ])
        keep = (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= max_bits)
        if own:  # the mirror image of a pair within one trie
            keep &= pairs[:, 0] <= pairs[:, 2]
        pairs = pairs[keep]
    return np.concatenate(found_a), np.concatenate(found_b)


def block_keys(max_bits: int, rows: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on all bits of at least one of them.

    With d + r blocks, d differing bits leave r blocks untouched. More fixed
    blocks make more masks of more bits; every choice finds the same links.
    """
    fixed = 1
    while fixed < 4 and rows >> (64 * fixed // (max_bits + fixed)) > KEY_ROWS:
        fixed += 1
    edges = [round(64 * i / (max_bits + fixed)) for i in range(max_bits + fixed + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, fixed)]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join the same fingerprints as all pairs within ``max_bits`` would.

    ``distinct`` has one row for each ``fingerprint``. A key that holds more
    than ``WALK_ROWS`` is dealt out in parts, and each pair of parts is walked
    by itself, so a hot key is spread over many tasks.
    """
    masks = block_keys(max_bits, distinct.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / WALK_ROWS).cast("int")
    dealt = keyed.join(sizes, ["mask", "key"]).withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    # Part i meets part j in cell (min, max).
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.select("mask", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "fingerprint")

    def walk(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        part, i, j = table["part"].to_numpy(), table["i"][0].as_py(), table["j"][0].as_py()
        left = np.sort(values[part == i])
        if i == j:
            a, b = walk_tries(left, None, max_bits)
            everything = left
        else:
            right = np.sort(values[part == j])
            a, b = walk_tries(left, right, max_bits)
            everything, b = np.concatenate([left, right]), b + len(left)
        low = forest(len(everything), a, b)
        child = np.flatnonzero(low != np.arange(len(low)))
        return pa.table({"a": everything[child].view(np.int64), "b": everything[low[child]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Walk the cells of a sorted partition; a cell is complete when the next one begins."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = [batch.column(k).to_numpy() for k in range(4)]
            cuts = np.flatnonzero(np.any([np.diff(x) != 0 for x in ids], axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                piece = batch.slice(a, b - a)
                if held and any(held[0].column(k)[0] != piece.column(k)[0] for k in range(4)):
                    yield from walk(pa.Table.from_batches(held)).to_batches()
                    held = []
                if piece.num_rows:
                    held.append(piece)
        if held:
            yield from walk(pa.Table.from_batches(held)).to_batches()

    order = ["mask", "key", "i", "j"]
    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per text: the key, its ``fingerprint`` (16 hexadecimal digits) and its ``component_id``.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key that links lead to, the own one
    included. Null and empty texts have fingerprint zero and are linked like
    any others. Rows with a null key are kept and never name a component.
    """
    marked = fingerprints(df.select(column(key).alias("key"), column(text).alias("text")), keep=["key"], shingle_words=shingle_words)
    marked = stored(marked.select("row.key", "result.fingerprint"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct_fingerprints")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    member = distinct.join(groups, distinct.fingerprint == groups.node, "left")
    member = member.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
