"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockpulse.llm.batches import annotate

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in pieces of about so many characters.
PIECE_CHARS = 100_000


@functools.lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its rank on each line), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text only where no match of the split pattern can cross.

    A space followed by a character that isn't white space always begins a match
    of its own: white space before it is matched without it, and every other
    alternative takes such a space only as its first character. A stretch
    without such a place stays whole.
    """
    start, n = 0, len(text)
    while n - start > size:
        cut = text.find(" ", start + size)
        while cut >= 0 and (cut + 1 == n or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text as little-endian unsigned 32-bit integers."""
    if len(text) <= PIECE_CHARS:
        return np.array(encoding.encode_ordinary(text), dtype="<u4")
    return np.fromiter(chain.from_iterable(map(encoding.encode_ordinary, safe_pieces(text))), dtype="<u4")


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds each text's token ids: columns ``row`` (the ``keep`` columns) and ``result.ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null or empty
    text has no ids. Rows are independent of each other, so repeated rows give
    repeated results and no shuffle happens.
    """

    def make():
        encoding = load_encoding(rank_file)
        return lambda texts: {"ids": [encode_text(encoding, t or "").tobytes() for t in texts]}

    keep = [c for c in df.columns if c != text] if keep is None else keep
    return annotate(df, [text], keep, T.StructType([T.StructField("ids", T.BinaryType())]), make)


def decode_bytes(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The raw bytes that the ids stand for, which need not be valid UTF-8 for a part of a text."""
    return encoding.decode_bytes(ids.tolist())


DIGEST = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
])


def round_trip_digests(df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; per row the token count and SHA-256 of the ids and of the decoded bytes.

    Digests let two tokenizations of a corpus be compared without storing
    either. A null text counts as empty.
    """

    def make():
        encoding = load_encoding(rank_file)

        def score(texts):
            out = {name: [] for name in DIGEST.names}
            for t in texts:
                ids = encode_text(encoding, t or "")
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decode_bytes(encoding, ids)).hexdigest())
            return out

        return score

    return annotate(df, [text], [key], DIGEST, make).select(f"row.{key}", "result.*")
