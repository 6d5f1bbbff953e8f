"""Helpers for tables of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usable(vector: Column) -> Column:
    """True if the vector isn't null and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x)), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
        vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
    sizes = np.diff(ends)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.astype(dtype).reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], sizes)] = flat
    return out


def map_cells(df: DataFrame, cell: list[str], work: Callable[[pa.Table], pa.Table], schema: str | T.StructType) -> DataFrame:
    """Run ``work`` on the rows of each cell; cells have a bounded number of rows and are spread over the cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = [batch.column(k).to_numpy() for k in range(len(cell))]
            cuts = np.flatnonzero(np.any([np.diff(x) != 0 for x in ids], axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                piece = batch.slice(a, b - a)
                if held and any(held[0].column(k)[0] != piece.column(k)[0] for k in range(len(cell))):
                    yield from work(pa.Table.from_batches(held)).to_batches()
                    held = []
                if piece.num_rows:
                    held.append(piece)
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    rest = [c for c in df.columns if c not in cell]
    return df.select(*cell, *rest).repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, schema)
