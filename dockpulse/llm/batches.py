"""Helpers shared by the operators of this package: Arrow-batched maps and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dockpulse.session import run_folder

#: Rows that a scorer sees at once. Batches of long texts are cut further by size.
SLICE_ROWS = 512
SLICE_BYTES = 8 << 20


def column(name: str):
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The folder stays, because the returned frame reads it lazily.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, most_rows: int = SLICE_ROWS, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most so many rows and, where rows are of like size, about so many bytes."""
    rows = max(1, min(most_rows, batch.num_rows * most_bytes // max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def annotate(
    df: DataFrame,
    inputs: list[str],
    keep: list[str],
    result: T.StructType,
    make: Callable[[], Callable[..., dict[str, object]]],
) -> DataFrame:
    """Run a Python scorer over Arrow batches; one output row per input row.

    ``make`` is called once per task and returns a function that takes the
    ``inputs`` columns as lists and gives a list or array for each field of
    ``result``. The output has two struct columns: ``row`` with the ``keep``
    columns as they came and ``result``. Names of input columns therefore never
    clash with those of results.
    """
    packed = df.select(
        F.struct(*[column(c) for c in keep]).alias("row"),
        F.struct(*[column(c).alias(f"c{i}") for i, c in enumerate(inputs)]).alias("given"),
    )
    schema = T.StructType([T.StructField("row", packed.schema["row"].dataType, False), T.StructField("result", result, False)])
    kind = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for part in slices(batch):
                given = part.column(1)
                out = score(*[given.field(i).to_pylist() for i in range(len(inputs))])
                arrays = [pa.array(out[f.name], type=f.type) for f in kind]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.StructArray.from_arrays(arrays, fields=list(kind))], ["row", "result"])

    return packed.mapInArrow(run, schema)
