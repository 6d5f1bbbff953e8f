"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces only where they are longer than a sequence. The
packing is planned on the histogram of piece lengths, which has no more bins
than a sequence has tokens: a configuration linear program says how many
sequences of each composition to make. Its covering form is solved by
multiplicative weights: lengths that lag behind in coverage gain in price, and a
knapsack dynamic program finds the composition of the highest price. Amounts are
rounded down and what is left is filled best fit. Pieces then look up their
places by their number within their length, which needs no task to hold all
pieces of a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.batches import column, slices, stored
from dockpulse.llm.byte_bpe import encode_text, load_encoding

#: How strongly a length that lags behind in coverage gains in price.
PRICE_STEP = 4.0
#: Compositions taken from one run of the knapsack program.
COLUMNS_PER_PRICING = 24
#: The share of all tokens that is left to the rounding. Coverage is even by then, so the rest
#: still has lengths of every kind and fills its sequences well.
REST_SHARE = 0.1


def _knapsack(lengths: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """For each capacity up to ``size``, the last item of the composition with the highest total price (-1: leave one free)."""
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        fits = np.searchsorted(lengths, room, "right")
        value = best[room - lengths[:fits]] + prices[:fits]
        k = fits - 1 - int(value[::-1].argmax())  # of equal prices the longest, to keep short pieces for the gaps
        if value[k] > best[room - 1]:
            best[room], last[room] = value[k], k
        else:
            best[room] = best[room - 1]
    return last


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How many sequences to make of which composition: ``(sequences, [(index of a length, times), ...])``.

    ``lengths`` are distinct, ascending and at most ``size``; every piece is placed exactly once.
    """
    lengths, left = lengths.astype(np.int64), counts.astype(np.int64)
    demand = counts.astype(np.float64)
    open_, made = demand.copy(), {}
    total = float(lengths @ demand)
    index = np.full(size + 1, -1)
    index[lengths] = np.arange(len(lengths))
    while len(lengths) and float(lengths @ open_) > REST_SHARE * total:
        lag = open_ / demand
        prices = lengths / size * np.exp(PRICE_STEP * (lag - lag.max()))
        prices[open_ < 1] = 0
        if not prices.any():
            break
        last = _knapsack(lengths, prices, size)
        progress = False
        for first in np.argsort(-prices / lengths * lag, kind="stable")[:COLUMNS_PER_PRICING]:
            items, free = {int(first): 1}, size - int(lengths[first])
            room = free
            while room > 0:
                k = int(last[room])
                if k < 0 or items.get(k, 0) + 1 > open_[k]:
                    room -= 1
                    continue
                items[k] = items.get(k, 0) + 1
                room -= int(lengths[k])
                free -= int(lengths[k])
            if free and (k := index[free]) >= 0:
                items[k] = items.get(k, 0) + 1
                free = 0
            amount = min(open_[k] / times for k, times in items.items())
            if free or amount < 1:  # only full sequences: what can't fill one is left to the rounding
                continue
            progress = True
            amount *= 0.5 if amount > 8 else 1
            for k, times in items.items():
                open_[k] -= amount * times
            made[tuple(sorted(items.items()))] = made.get(tuple(sorted(items.items())), 0.0) + amount
        if not progress:
            break
    plan = []
    for items, amount in made.items():
        if whole := int(amount + 1e-9):
            plan.append((whole, list(items)))
            for k, times in items:
                left[k] -= whole * times
    return plan + _best_fit(lengths, left, size)


def _best_fit(lengths: np.ndarray, left: np.ndarray, size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences with the longest piece that still fits; equal sequences are made at once."""
    plan = []
    while (some := np.flatnonzero(left)).size:
        items, room, free = {}, size, left.copy()
        while some.size and (fit := np.searchsorted(lengths[some], room, "right")):
            k = int(some[fit - 1])
            times = int(min(free[k], room // lengths[k]))
            items[k] = times
            free[k] -= times
            room -= times * int(lengths[k])
            some = some[: fit - 1]
        whole = int(min(left[k] // times for k, times in items.items()))
        for k, times in items.items():
            left[k] -= whole * times
        plan.append((whole, list(items.items())))
    return plan


def _places(lengths: np.ndarray, plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[str, np.ndarray]:
    """For each length, ranges of piece numbers and where they go, sorted for binary search."""
    taken, rows, sequence = np.zeros(len(lengths), dtype=np.int64), [], 0
    for whole, items in plan:
        at = 0
        for k, times in items:
            rows.append((lengths[k], taken[k], times, sequence, at))
            taken[k] += whole * times
            at += times * int(lengths[k])
        sequence += whole
    table = np.array(rows, dtype=np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "first", "times", "sequence", "at"), table.T))


def tokenized_pieces(df: DataFrame, rank_file: str, size: int, end_id: int, key: str, text: str) -> DataFrame:
    """Pieces of at most ``size`` tokens with the crc32 of their ids; only the first piece of a text may be shorter.

    ``part`` and ``number`` count the pieces of each length within a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = load_encoding(rank_file), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            for piece in slices(batch):
                rows = []
                for k, t in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
                    ids = np.append(encode_text(encoding, t or ""), np.uint32(end_id)).astype("<u4")
                    start, stop, n = 0, (len(ids) - 1) % size + 1, 0
                    while start < len(ids):
                        length = stop - start
                        rows.append((k, n, start, length, zlib.crc32(ids[start:stop]), part, seen[length]))
                        seen[length] += 1
                        start, stop, n = stop, stop + size, n + 1
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["key", "piece", "start", "length", "ids_crc32", "part", "number"]
    schema = "key long, piece int, start long, length long, ids_crc32 long, part int, number long"
    return df.select(column(key).cast("long").alias("key"), column(text).alias("text")).mapInArrow(run, schema)


def pack_documents(df: DataFrame, rank_file: str, size: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    Each text is encoded and closed with ``end_id``; a null text counts as
    empty and is the end id alone. Returns one row per piece: the key,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, the piece's place in its sequence. Places in a sequence leave
    no gap. Repeated rows are packed like any others; an empty table gives none.
    """
    pieces = stored(tokenized_pieces(df, rank_file, size, end_id, key, text), "pieces")
    # One row for each task and length: numbers within a task become numbers within a length.
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    histogram = per_part.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()  # at most `size` rows
    lengths = np.array([r["length"] for r in histogram], dtype=np.int64)
    places = _places(lengths, plan_sequences(lengths, np.array([r["n"] for r in histogram], dtype=np.int64), size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = int(places["first"].max(initial=0)) + 1
        starts = places["length"] * stride + places["first"]
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            row = np.searchsorted(starts, length * stride + np.minimum(number, stride - 1), "right") - 1
            within = number - places["first"][row]
            times = places["times"][row]
            sequence = places["sequence"][row] + within // times
            offset = places["at"][row] + within % times * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names)

    names = [key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    numbered = pieces.join(offsets, ["part", "length"]).select(
        "key", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number"))
    schema = f"`{key}` long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(run, schema)
