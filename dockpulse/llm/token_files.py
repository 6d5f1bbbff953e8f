"""Token-id files: patched frame-of-reference blocks inside self-contained segments.

Documents are ordered by id over the whole table and each task turns its range
into segments of whole documents. A segment holds blocks of ids: the block's
minimum is subtracted, the rest is packed at the bit width that most of its
values fit, and the few larger values go to an exception list. An index of block
starts lets a reader decode any stretch of ids without the blocks before it.
Segments are rows of a Parquet table, so Spark writes, commits and splits them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.llm.batches import column, slices
from dockpulse.llm.unit_bpe import load_encoder
from dockpulse.session import run_folder

BLOCK_IDS = 1024
#: The share of a block's values that its bit width must hold.
PACKED_SHARE = 0.95
#: A segment is closed after the document that brings it to so many ids.
SEGMENT_IDS = 1 << 17
#: Texts are encoded together up to these numbers of rows and bytes.
TEXT_ROWS, TEXT_BYTES = 20_000, 8 << 20

SEGMENT_SCHEMA = (
    "part int, segment int, first_id_at long, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "block_starts binary, blocks binary"
)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Pack ids; returns the byte start of each block (32-bit, with the end of the last) and the blocks.

    A block is its minimum (32 bits), the number of exceptions (16), the width
    (8), the packed values, then the exceptions' places (16 bits each) and the
    bits of theirs that didn't fit (32 each). The last block may be shorter; it
    is padded with its minimum.
    """
    n = -(-len(ids) // BLOCK_IDS)
    if n == 0:
        return np.zeros(1, "<u4").tobytes(), b""
    padded = np.full(n * BLOCK_IDS, ids[(n - 1) * BLOCK_IDS :].min(), dtype=np.uint32)
    padded[: len(ids)] = ids
    rows = padded.reshape(n, BLOCK_IDS)
    low = rows.min(axis=1)
    rows = rows - low[:, None]
    at = int(np.ceil(PACKED_SHARE * BLOCK_IDS)) - 1
    typical = np.partition(rows, at, axis=1)[:, at]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    packed: list[bytes] = [b""] * n
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        bits = np.empty((len(own), BLOCK_IDS, w), dtype=np.uint8)
        for b in range(w):
            bits[:, :, b] = (rows[own] >> np.uint32(b)) & np.uint32(1)
        for k, line in zip(own, np.packbits(bits.reshape(len(own), -1), axis=1)):
            packed[k] = line.tobytes()
    parts, starts, size = [], [0], 0
    for k in range(n):
        over = rows[k].astype(np.uint64) >> np.uint64(width[k])
        places = np.flatnonzero(over)
        block = b"".join([
            low[k].astype("<u4").tobytes(), len(places).to_bytes(2, "little"), int(width[k]).to_bytes(1, "little"),
            packed[k], places.astype("<u2").tobytes(), over[places].astype("<u4").tobytes(),
        ])
        parts.append(block)
        size += len(block)
        starts.append(size)
    return np.array(starts, dtype="<u4").tobytes(), b"".join(parts)


def unpack_block(block: bytes) -> np.ndarray:
    """The values of one block, padding included."""
    low = np.frombuffer(block, "<u4", 1)[0]
    n_over, width = int.from_bytes(block[4:6], "little"), block[6]
    end = 7 + BLOCK_IDS * width // 8
    if width:
        bits = np.unpackbits(np.frombuffer(block, np.uint8, end - 7, 7)).reshape(BLOCK_IDS, width)
        wide = np.zeros((BLOCK_IDS, 32 if width > 16 else 16), dtype=np.uint8)
        wide[:, :width] = bits
        values = np.packbits(wide, axis=1, bitorder="little").view("<u4" if width > 16 else "<u2").ravel().astype(np.uint32)
    else:
        values = np.zeros(BLOCK_IDS, dtype=np.uint32)
    if n_over:
        places = np.frombuffer(block, "<u2", n_over, end)
        over = np.frombuffer(block, "<u4", n_over, end + 2 * n_over)
        values[places] |= over << np.uint32(width)
    return values + low


def read_ids(block_starts: bytes, blocks: bytes, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are decoded."""
    if stop <= start:
        return np.zeros(0, dtype=np.uint32)
    at = np.frombuffer(block_starts, "<u4")
    first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
    view = memoryview(blocks)
    found = np.concatenate([unpack_block(bytes(view[at[k] : at[k + 1]])) for k in range(first, last + 1)])
    return found[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]


def write_token_files(df: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, close each with ``end_id`` and write the segments to ``path`` in ascending ``key`` order.

    A null text counts as empty and so has the end id alone. Rows with equal or
    null keys (null sorts first) are all written, in any order among
    themselves. ``first_id_at`` counts from the start of the ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment, before = load_encoder(tokenizer_file, path), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in slices(batch, TEXT_ROWS, TEXT_BYTES):
                keys = piece.column(0)
                ids, lengths = encoder.encode(piece.column(1))
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id)
                lengths, ends = lengths + 1, ends + np.arange(1, len(ends) + 1)
                first = 0
                while first < len(keys):
                    start = ends[first] - lengths[first]
                    stop = min(int(np.searchsorted(ends, start + SEGMENT_IDS)) + 1, len(keys))
                    own = ids[start : ends[stop - 1]]
                    row = [part, segment, before, len(own), keys[first:stop].to_pylist(), lengths[first:stop], *pack_blocks(own)]
                    yield pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row, types)], names)
                    first, segment, before = stop, segment + 1, before + len(own)

    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    names = [f.split()[0] for f in SEGMENT_SCHEMA.split(", ")]
    rows = df.select(column(key).cast("long").alias("key"), column(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The ids are decoded from the stored blocks. Starts need one row for each part, not for each document.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                ids = read_ids(one["block_starts"], one["blocks"], 0, one["n_ids"]).astype("<u4")
                ends = np.cumsum(one["doc_lengths"])
                starts = ends - one["doc_lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one["doc_ids"], pa.int64()), pa.array(starts + one["first_id_at"], pa.int64()),
                     pa.array(one["doc_lengths"], pa.int64()), pa.array(sums, pa.int64()),
                     pa.array([one["part"]] * len(ends), pa.int32())],
                    ["key", "at", "n_tokens", "ids_crc32", "part"])

    docs = segments.mapInArrow(run, "key long, at long, n_tokens long, ids_crc32 long, part int")
    return docs.join(F.broadcast(offsets), "part").select("key", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(df: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token files of a table under the shared work folder and list their documents as read back."""
    path = run_folder(df.sparkSession, "token_files")
    write_token_files(df, path, tokenizer_file, end_id, key, text)
    return read_documents(df.sparkSession, path).withColumnRenamed("key", key)
