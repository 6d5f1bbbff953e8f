"""Encoding with the tokenizers library, run once for each distinct word.

The library takes about a microsecond for each character. Running text repeats
its words, so a task splits texts into words with Arrow, hands the words it
hasn't met yet to the library, and puts the ids of whole texts together by
position.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a task remembers; beyond that it starts anew, which changes speed only.
REMEMBERED_WORDS = 1_500_000
#: Words in one call of the library.
CALL_WORDS = 2048


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of stretches put one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Token ids of texts, for tokenizers that lower case and drop white space.

    With those a text may be cut at any white space, and its ASCII letters may be
    lowered beforehand, without a change of ids. A comma or full stop after a
    letter begins a token of its own, so words are looked up without it.
    ``tokenizer_file`` is a JSON file of the library. Strings of special tokens
    inside a text are encoded as ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, new: pa.Array) -> None:
        words, ids, lengths = new.to_pylist(), [self.ids], [self.lengths]
        calls = [words[k : k + CALL_WORDS] for k in range(0, len(words), CALL_WORDS)]
        for k in range(0, len(calls), 16):
            part = calls[k : k + 16]
            for call, found in zip(part, self.tokenizer.encode_batch(part, is_pretokenized=True, add_special_tokens=False)):
                ids.append(np.array(found.ids, dtype=np.uint32))
                lengths.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(call)))
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of distinct or repeated words are found."""
        found = pc.index_in(words, value_set=self.words)
        at = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if found.null_count:
            missing = words.filter(pc.is_null(found)).dictionary_encode()
            at[at < 0] = len(self.words) + missing.indices.to_numpy()
            self._learn(missing.dictionary)
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has; null counts as empty."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = pc.ascii_lower(coded.dictionary)
        stopped = pc.match_substring_regex(words, r"\pL[,.]$")
        stems = pc.if_else(stopped, pc.utf8_slice_codeunits(words, 0, -1), words)
        stops = pc.if_else(stopped, pc.utf8_slice_codeunits(words, -1, None), "")
        stem, stop = self._places(pa.concat_arrays([stems, stops])).reshape(2, -1)
        # The ids of each distinct word, then those of all words.
        pairs = np.column_stack([stem, stop]).ravel()
        own = self.ids[_gather(self.starts[pairs], self.lengths[pairs])]
        lengths = self.lengths[stem] + self.lengths[stop]
        codes = coded.indices.to_numpy()
        total = np.concatenate([[0], np.cumsum(lengths[codes])])
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return own[_gather((np.cumsum(lengths) - lengths)[codes], lengths[codes])], np.diff(total[bounds])


@functools.lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str, job: str) -> WordEncoder:
    """The encoder of a file; later tasks of the same job and Python worker go on with the words it knows."""
    return WordEncoder(tokenizer_file)
