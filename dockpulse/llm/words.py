"""Words of running text in Arrow arrays, so that work on a word is done once for all its places."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """Words of several texts: ``distinct`` ones, and ``codes`` that say which stands at each place.

    ``bounds`` has one more entry than there are texts; text i has the places
    from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lower-cased stretches between white space, without what isn't a letter.

    A stretch without any letter is no word. Null and empty texts have none.
    """
    split = pc.split_pattern(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[\t\n\v\f\r]", " "), " ")
    coded = split.flatten().dictionary_encode()
    clean = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary, r"\PL+", "")).dictionary_encode()
    codes = clean.indices.to_numpy()[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int32)
    is_word = pc.not_equal(clean.dictionary, "").to_numpy(zero_copy_only=False)
    keep = is_word[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(keep)])
    return Words(clean.dictionary, codes[keep], before[split.offsets.to_numpy() - split.offsets[0].as_py()])


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].astype(np.uint64)
    ends -= ends[0]
    place = (np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))).astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = (data + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)) * (place + np.uint64(77))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
        return spread_bits(total[ends[1:]] - total[ends[:-1]])


def spread_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every bit depends on all others."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))
