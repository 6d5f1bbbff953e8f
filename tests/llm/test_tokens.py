"""Encoding, token files and packing against the tokenizer libraries' own results."""

from __future__ import annotations

import functools
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockpulse.llm.byte_bpe import encode_texts, load_encoding, round_trip_digests, safe_pieces
from dockpulse.llm.packing import pack_documents, plan_sequences
from dockpulse.llm.token_files import pack_blocks, read_ids, token_file_index
from dockpulse.llm.unit_bpe import WordEncoder
from tests.llm.rows import ODD_TEXTS, documents, tokenizer


@functools.cache
def library(file: str) -> Tokenizer:
    t = Tokenizer.from_file(tokenizer(file))
    t.encode_special_tokens = True
    return t


def library_ids(file: str, text: str | None) -> list[int]:
    return library(file).encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab ,.'s\n\t é²1　", max_size=30), st.integers(1, 6))
def test_cuts_keep_ids(text, size):
    encoding = load_encoding(tokenizer("byte_bpe_50k.tiktoken"))
    assert sum(map(encoding.encode_ordinary, safe_pieces(text, size)), []) == encoding.encode_ordinary(text)
    ids, lengths = word_encoder().encode(pa.array(["first one.", text, None, text]))
    parts = [library_ids("word_bpe_49k.json", t) for t in ("first one.", text, None, text)]
    assert (ids.tolist(), lengths.tolist()) == (sum(parts, []), [len(p) for p in parts])


@functools.cache
def word_encoder() -> WordEncoder:
    return WordEncoder(tokenizer("word_bpe_49k.json"))


def test_round_trip(spark):
    docs = documents(spark, ODD_TEXTS)
    got = {r["doc_id"]: r for r in round_trip_digests(docs, tokenizer("byte_bpe_50k.tiktoken")).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(library_ids("byte_bpe_50k.json", text), dtype="<u4")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    kept = encode_texts(docs, tokenizer("byte_bpe_50k.tiktoken")).select("row.*", "result.ids")
    assert kept.columns == ["doc_id", "lang", "source", "start", "ids", "result", "ids"]
    assert round_trip_digests(docs.limit(0), tokenizer("byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1024, 1025, 5000])
def test_blocks_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 2**31).astype(np.uint32)
    starts, blocks = pack_blocks(ids)
    assert (read_ids(starts, blocks, 0, n) == ids).all()
    assert (read_ids(starts, blocks, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files(spark):
    docs = documents(spark, ODD_TEXTS, first_id=5).repartition(4)
    got = token_file_index(docs, tokenizer("word_bpe_49k.json"), end_id=1).orderBy("doc_id").collect()
    start = 0
    for i, (text, row) in enumerate(zip(ODD_TEXTS, got, strict=True)):
        ids = [*library_ids("word_bpe_49k.json", text), 1]
        assert tuple(row) == (5 + i, start, len(ids), crc(ids))
        start += len(ids)
    assert token_file_index(docs.limit(0), tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_packing(spark):
    docs = documents(spark, [*ODD_TEXTS, *["some words " * n for n in range(1, 60)]]).repartition(3)
    size = 512
    rows = pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), size=size).collect()
    ids = {r["doc_id"]: [*library_ids("byte_bpe_50k.json", r["text"]), 0] for r in docs.collect()}
    for key in ids:
        at = 0
        for n, r in enumerate(sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at) and (r["length"] == size or n == 0)
            assert r["ids_crc32"] == crc(ids[key][at : at + r["length"]])
            at += r["length"]
        assert at == len(ids[key])
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / size + 1
    assert pack_documents(docs.limit(0), tokenizer("byte_bpe_50k.tiktoken")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), min_size=1))
def test_plan_places_every_piece(histogram):
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths])
    placed = np.zeros(len(lengths), dtype=int)
    for sequences, items in plan_sequences(lengths, counts, 64):
        assert sequences > 0 and sum(int(lengths[k]) * times for k, times in items) <= 64
        for k, times in items:
            placed[k] += sequences * times
    assert (placed == counts).all()
