"""Near-duplicate vectors by comparing tiles of them in short forms.

Vectors are turned so that their leading dimensions carry the most weight. The
short form of a vector is its leading part followed by the norm of the rest. The
product of two short forms is never below the vectors' cosine, and they are never
further apart than the vectors. So short forms tell which tiles can hold close
vectors at all and, for two tiles, which few pairs are worth a full cosine.

Close vectors are gathered in the same tile, and a tile travels as one row. Equal
vectors are compared once, and a tile pair passes on counts and a forest instead
of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockpulse.llm.batches import column, stored
from dockpulse.llm.components import connected_components, forest
from dockpulse.llm.vectors import to_matrix, usable

THRESHOLD = 0.9
#: Vectors that the short form and the centers are taken from, and most centers; the results don't depend on them.
FIT_ROWS, MOST_CENTERS = 10_000, 512
#: Most rows of a tile, tiles written by a task, and rows compared at once.
TILE_ROWS, FILE_TILES, STRIP_ROWS = 4096, 2, 256
#: Cost of a full cosine, in dimensions of a short form.
FULL_COST = 3000
#: Short forms have single precision; their products may be off by less than this.
SLACK = 1e-4
#: Cosines this close to the threshold are computed again from the vectors as given.
CLOSE = 1e-9


def _unit(x: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", x, x)
    if not ((squares > 1e-200) & (squares < 1e200)).all():  # squares of huge or tiny components leave the range
        x = x / np.abs(x).max(axis=1, keepdims=True)
        squares = np.einsum("ij,ij->i", x, x)
    return x / np.sqrt(squares)[:, None]


def short_forms(unit: np.ndarray, axes: np.ndarray, lead: int) -> np.ndarray:
    """The first ``lead`` dimensions of turned unit vectors, and the norm of the rest."""
    head = unit @ axes[:, :lead]
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", head, head)))
    return np.column_stack([head, rest]).astype(np.float32)


@dataclass(frozen=True)
class Layout:
    """How vectors are shortened and gathered: turned axes, leading dimensions, and the short forms that others gather around."""

    axes: np.ndarray
    lead: int
    centers: np.ndarray

    def shorten(self, unit: np.ndarray) -> np.ndarray:
        return short_forms(unit, self.axes, self.lead)

    def nearest(self, short: np.ndarray) -> np.ndarray:
        return (short @ self.centers.T).argmax(axis=1)


def fit_layout(sample: np.ndarray, tiles: int, threshold: float) -> Layout:
    """A layout for about so many tiles, from some of the vectors."""
    unit, width = _unit(sample), sample.shape[1]
    axes = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    some, others = unit[:1000], unit[-1000:]

    def cost(lead: int) -> float:
        open_ = short_forms(some, axes, lead) @ short_forms(others, axes, lead).T >= threshold
        return lead + FULL_COST * float(open_.mean())

    lead = min([*range(7, width, max(8, width // 8)), width], key=cost)
    short = short_forms(unit, axes, lead)
    rng, chosen, gap = np.random.default_rng(0), [0], np.full(len(short), 4.0)
    while True:  # the further from those chosen so far, the likelier
        gap = np.minimum(gap, np.square(short - short[chosen[-1]]).sum(axis=1, dtype=np.float64))
        if len(chosen) >= min(tiles, MOST_CENTERS) or not gap.any():
            return Layout(axes, lead, short[chosen])
        chosen.append(int(rng.choice(len(short), p=gap / gap.sum())))


def true_places(mask: np.ndarray) -> np.ndarray:
    """Flat places of the few true values in a contiguous matrix, looked up eight at a time."""
    flat = mask.reshape(-1)
    if flat.size % 8:
        return np.flatnonzero(flat)
    places = (np.flatnonzero(flat.view(np.uint64))[:, None] * 8 + np.arange(8)).reshape(-1)
    return places[flat[places]]


def close_pairs(left: np.ndarray, right: np.ndarray, short: tuple[np.ndarray, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``left`` and ``right`` of all pairs with a cosine of at least ``threshold``."""
    reaching = short[0] @ short[1].T >= threshold - SLACK
    i, j = np.divmod(true_places(reaching), len(right))
    if len(i) > reaching.size // 50:  # many are left, as among near copies: the whole product is cheaper than picking pairs
        cosine = (_unit(left) @ _unit(right).T)[i, j]
    else:
        cosine = np.einsum("ij,ij->i", _unit(left[i]), _unit(right[j]))
    near = cosine >= threshold
    again = np.flatnonzero(np.abs(cosine - threshold) <= CLOSE)
    if len(again):
        a, b = left[i[again]], right[j[again]]
        near[again] = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)) >= threshold
    return i[near], j[near]


def vector_tiles(distinct: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, Layout]:
    """Tiles of close vectors, one a row, with a ball around their short forms; and the layout.

    ``distinct`` has ``id``, ``vector`` and ``copies``, how many rows have this vector.
    """
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = to_matrix(distinct.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").toArrow()["vector"]) if count else np.ones((1, 1))
    width = width or 1
    layout = fit_layout(np.pad(sample, ((0, 0), (0, width - sample.shape[1]))), -(-count // TILE_ROWS), threshold)
    kind = np.dtype(np.float32 if isinstance(distinct.schema["vector"].dataType.elementType, T.FloatType) else np.float64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch["vector"], kind)
            rows = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, width - rows.shape[1]))))
            group = layout.nearest(layout.shorten(_unit(rows.astype(np.float64))))
            ends = np.arange(len(rows) + 1, dtype=np.int32) * (width * kind.itemsize)
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])
            yield pa.RecordBatch.from_arrays([pa.array(group), batch["id"], batch["copies"], packed], ["group", "id", "copies", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        names = ["ids", "copies", "vectors", "center", "radius"]
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.float64()]

        def tile() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            vectors = b"".join(rows["vector"].to_pylist())
            short = layout.shorten(_unit(np.frombuffer(vectors, kind).reshape(-1, width).astype(np.float64)))
            center = short.mean(axis=0, dtype=np.float64)
            values = [rows["id"].to_pylist(), rows["copies"].to_pylist(), vectors, center, np.linalg.norm(short - center, axis=1).max()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)

        for batch in batches:
            group = batch["group"].to_numpy()
            cuts = np.flatnonzero(np.diff(group)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(group)]):
                while start < end:
                    room = TILE_ROWS - sum(b.num_rows for b in held)
                    if held and (not room or held[0]["group"][0].as_py() != group[start]):
                        yield tile()
                        held.clear()
                        continue
                    held.append(batch.slice(start, min(room, end - start)))
                    start += held[-1].num_rows
        if held:
            yield tile()

    placed = distinct.select("id", "vector", "copies").mapInArrow(place, "group long, id long, copies long, vector binary")
    files = max(1, -(-count // (FILE_TILES * TILE_ROWS)))
    sorted_ = placed.repartitionByRange(files, "group", "id").sortWithinPartitions("group")
    tiles = sorted_.mapInArrow(pack, "ids array<long>, copies array<long>, vectors binary, center array<double>, radius double")
    return stored(tiles.withColumn("tile", F.monotonically_increasing_id()), "vector_tiles"), layout


def tile_pairs(tiles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of tiles, each also with itself, whose vectors may be close: columns ``a`` and ``b``.

    Tasks read both sides from the stored tiles, so copies of them are neither shuffled nor kept.
    """
    a, b = (tiles.select(F.struct(*tiles.columns).alias(side)) for side in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("a.center", "b.center", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))
    # Unit vectors with a cosine of c are sqrt(2 - 2c) apart.
    meet = apart <= F.col("a.radius") + F.col("b.radius") + float(np.sqrt(2 - 2 * threshold)) + SLACK
    return a.hint("shuffle_replicate_nl").join(b, (F.col("a.tile") <= F.col("b.tile")) & meet)


def link_vectors(distinct: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between distinct vectors: for each ``a``, ``n`` vectors linked in a tile pair and a member ``b`` of its group.

    ``distinct`` has ``id``, ``vector`` and ``copies``, how many rows have this vector.
    """
    tiles, layout = vector_tiles(distinct, threshold)
    width = len(layout.axes)
    kind = np.float32 if isinstance(distinct.schema["vector"].dataType.elementType, T.FloatType) else np.float64

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield links(batch["a"][k], batch["b"][k])

    def links(a: pa.StructScalar, b: pa.StructScalar) -> pa.RecordBatch:
        same = a["tile"] == b["tile"]
        ids, copies = (np.concatenate([side[name].values.to_numpy(zero_copy_only=False) for side in ([a] if same else [a, b])]) for name in ("ids", "copies"))
        left, right = (np.frombuffer(side["vectors"].as_buffer(), kind).reshape(-1, width).astype(np.float64) for side in (a, b))
        short_left, short_right = layout.shorten(_unit(left)), layout.shorten(_unit(right))
        counts, low, offset = np.zeros(len(ids), np.int64), np.arange(len(ids)), 0 if same else len(left)
        for k in range(0, len(left), STRIP_ROWS):
            start, strip = k if same else 0, slice(k, k + STRIP_ROWS)
            i, j = close_pairs(left[strip], right[start:], (short_left[strip], short_right[start:]), threshold)
            i, j = i + k, j + start + offset
            if same:  # each pair once, no vector with itself
                i, j = i[i < j], j[i < j]
            if len(i):
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                low = forest(len(ids), np.concatenate([np.arange(len(ids)), i]), np.concatenate([low, j]))
        linked = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[linked], counts[linked], ids[low[linked]])], ["a", "n", "b"])

    return tile_pairs(tiles, threshold).mapInArrow(compare, "a long, n long, b long")


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: the key, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``,
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks
    its row. Null vectors, zero vectors and those with null or non-finite
    components link with nothing. A shorter vector counts as filled up with zeros.
    """
    rows = df.select(column(key).cast("long").alias("key"), column(vector).alias("vector"))
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    fine = rows.where(good)
    distinct = stored(fine.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    links = stored(link_vectors(distinct, threshold), "vector_links")
    groups = connected_components(links.select("a", "b"))
    named = distinct.join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left")
    named = named.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = rows.where(~F.coalesce(good, F.lit(False))).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    out = fine.join(named, "vector").select("key", "n_links", "component_id").union(alone)
    return out.select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
