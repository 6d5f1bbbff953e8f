"""Frequent phrases and how strongly their words belong together, by prefix-free parsing.

Words whose hash is divisible by a trigger number cut each text into chunks. A chunk runs
from one such word to the next and on over the words that a phrase begun inside it may
still need. As cuts depend on nothing but words, a passage gives the same chunks
wherever it stands, so copies and boilerplate shrink to one dictionary entry with its
frequency. Phrases are then counted once in each distinct chunk, times that
frequency. A phrase in the overlap of two chunks belongs to the one that it begins in.

Before phrases are counted as text, their hashes are counted. A bitmap of bounded size
marks hashes of one and two words that are frequent enough, and a longer phrase is only
counted if all its pairs are marked. Hash collisions let some rare phrases through;
these drop out by their exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.batches import column, stored
from dockpulse.llm.words import hash_words, spread_bits

#: Longest phrase, in words.
LONGEST = 4
#: One word in so many begins a new chunk, on average.
TRIGGER = 32
#: Bytes of text that are parsed or counted at once.
BLOCK_BYTES = 4 << 20
#: Most bits of the bitmap of frequent hashes, which every task holds.
MOST_BITS = 1 << 27

GAP, BREAK = 1, 2
#: What each byte does to a word: white space ends it, punctuation and line ends also end the piece.
ROLES = np.zeros(256, np.uint8)
ROLES[list(b" \t")] = GAP
ROLES[list(b".,;:!?\n\v\f\r")] = BREAK


class Parsed(NamedTuple):
    """All words of several texts in a row."""

    data: np.ndarray
    #: Where each word begins and ends in ``data``.
    start: np.ndarray
    end: np.ndarray
    #: The text that it is from, and the piece between punctuation.
    text: np.ndarray
    piece: np.ndarray
    #: Which of the distinct words it is.
    code: np.ndarray
    distinct: pa.Array
    hashes: np.ndarray


def parse(texts: pa.Array) -> Parsed:
    """Split lower-cased texts into words and pieces."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    role = ROLES[data]
    inside = role == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = np.zeros(len(data) + 1, bool)
    opens[ends[:-1]] = True
    first |= inside & opens[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | opens[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    piece = np.cumsum((role == BREAK) | opens[:-1])[start]
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    text = np.searchsorted(ends, start, side="right") - 1
    return Parsed(data, start, end, text, piece, words.indices.to_numpy(), words.dictionary, hash_words(words.dictionary))


def blocks(batches: Iterator[pa.RecordBatch], field: str) -> Iterator[pa.Table]:
    """Rows in blocks of about ``BLOCK_BYTES``, so that what repeats in a task is mostly seen together."""
    held, size = [], 0
    for batch in batches:
        rows = max(1, batch.num_rows * BLOCK_BYTES // max(1, batch.column(field).nbytes))
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            size += held[-1].column(field).nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def flat(values: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], values.type)


def chunk_dictionary(docs: DataFrame, trigger: int = TRIGGER, text: str = "text", lang: str = "lang") -> DataFrame:
    """The distinct chunks of all texts with their frequencies: ``lang``, ``chunk``, ``times``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            p = parse(pc.ascii_lower(flat(block["text"])))
            if not len(p.start):
                continue
            cut = (p.hashes % np.uint64(trigger) == 0)[p.code]
            cut[0] = True
            cut[1:] |= p.text[1:] != p.text[:-1]
            begin = np.flatnonzero(cut)
            after = np.append(begin[1:], len(cut))
            # Past the next cut a phrase may need some more words of the same text.
            final = np.searchsorted(p.text, p.text[begin], side="right")
            upto = np.minimum(after + LONGEST - 1, final) - 1
            raw = p.data.tobytes()
            chunks = [raw[a:b] for a, b in zip(p.start[begin].tolist(), p.end[upto].tolist())]
            yield pa.RecordBatch.from_arrays([flat(block["lang"]).take(pa.array(p.text[begin])), pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "chunk"])

    given = docs.select(F.coalesce(column(lang), F.lit("und")).alias("lang"), F.coalesce(column(text), F.lit("")).alias("text"))
    parsed = given.mapInArrow(run, "lang string, chunk string")
    return stored(parsed.groupBy("lang", "chunk").agg(F.count("*").alias("times")), "phrases")


class Places(NamedTuple):
    """The words of a block of chunks, with what counting needs at each place."""

    words: Parsed
    #: How often the place counts: its chunk's frequency, or 0 in the overlap that belongs to the next chunk.
    times: np.ndarray
    #: Hash of the word within its language, and of the pair that begins here.
    one: np.ndarray
    two: np.ndarray
    #: Number of the language.
    lang: np.ndarray
    langs: pa.Array

    def fits(self, n: int) -> np.ndarray:
        """True where a phrase of n words begins that ends in the same piece and is counted here."""
        out = self.times > 0
        out[max(0, len(out) - n + 1) :] = False
        if n > 1:
            out[: 1 - n] &= self.words.piece[: 1 - n] == self.words.piece[n - 1 :]
        return out


def places(block: pa.Table, trigger: int) -> Places:
    p = parse(flat(block["chunk"]))
    lang = flat(block["lang"]).dictionary_encode()
    salt = spread_bits(hash_words(lang.dictionary))
    of = lang.indices.to_numpy()[p.text]
    first = np.ones(len(p.text), bool)
    first[1:] = p.text[1:] != p.text[:-1]
    cut = (p.hashes % np.uint64(trigger) == 0)[p.code] & ~first
    cuts = np.cumsum(cut)
    begin = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    times = np.where(cuts == cuts[begin], block["times"].to_numpy()[p.text], 0) if len(begin) else np.zeros(0, np.int64)
    one = spread_bits(p.hashes[p.code] ^ salt[of]) if len(of) else np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        two = spread_bits(one * np.uint64(0x9E3779B97F4A7C15) + np.append(one[1:], one[:1]))
    return Places(p, times, one, two, of, lang.dictionary)


def frequent_hashes(chunks: DataFrame, least: int, trigger: int) -> np.ndarray:
    """A bitmap of the hashes of words and pairs that occur ``least`` times or more.

    It has 64 bits for each, up to ``MOST_BITS``; a fuller bitmap only lets more
    rare phrases through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "chunk"):
            at = places(block, trigger)
            pair = at.fits(2)
            own = at.times > 0
            hashes, place = np.unique(np.concatenate([at.one[own], at.two[pair]]), return_inverse=True)
            times = np.bincount(place, np.concatenate([at.times[own], at.times[pair]]), len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"])

    counted = chunks.mapInArrow(run, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    frequent = stored(counted.where(F.col("times") >= least).select("hash"), "phrases")
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(16, (64 * frequent.count()).bit_length()))
    slot = F.col("hash").bitwiseAND(F.lit(bits - 1))
    cells = frequent.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits"))
    bitmap = np.zeros(bits // 64, np.uint64)
    found = cells.toArrow()
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def number(codes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Number pairs of codes so that equal pairs, and only those, get the same number."""
    return np.unique(codes.astype(np.int64) * (int(more.max(initial=0)) + 1) + more, return_inverse=True)[1]


def phrase_counts(chunks: DataFrame, least: int, trigger: int = TRIGGER) -> DataFrame:
    """Phrases of up to ``LONGEST`` words with ``least`` occurrences ``f`` or more: ``lang``, ``phrase``, ``words``, ``f``, stored.

    One row of each language has 0 words and counts all its word occurrences.
    """
    bitmap = frequent_hashes(chunks, least, trigger)
    names = ["lang", "phrase", "words", "f"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "chunk"):
            at = places(block, trigger)
            code, distinct = at.words.code, at.words.distinct
            pair = marked(bitmap, at.two)
            all_words = np.bincount(at.lang, at.times, len(at.langs)).astype(np.int64)
            blank = pa.array([""] * len(at.langs))
            yield pa.RecordBatch.from_arrays([at.langs, blank, pa.array(np.zeros(len(at.langs), np.int32)), pa.array(all_words)], names)
            where = np.flatnonzero((at.times > 0) & marked(bitmap, at.one))
            label = number(at.lang[where], code[where])
            for n in range(1, LONGEST + 1):
                if n > 1:
                    # Go on from the places whose shorter phrase is left, if the pair at their end is frequent as well.
                    more = at.fits(n)[where]
                    more[more] = pair[where[more] + n - 2]
                    where = where[more]
                    label = number(label[more], code[where + n - 1])
                _, sample, place = np.unique(label, return_index=True, return_inverse=True)
                times = np.bincount(place, at.times[where], len(sample)).astype(np.int64)
                sample = where[sample]
                words = [distinct.take(pa.array(code[sample + i])) for i in range(n)]
                phrase = pc.binary_join_element_wise(*words, " ") if n > 1 else words[0]
                arrays = [at.langs.take(pa.array(at.lang[sample])), phrase, pa.array(np.full(len(sample), n, np.int32)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    counted = chunks.mapInArrow(run, "lang string, phrase string, words int, f long").groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return stored(counted.where((F.col("f") >= least) | (F.col("words") == 0)), "phrases")


def collocations(
    docs: DataFrame, least: int = 30, swallow: int = 80, most: int = 2000, trigger: int = TRIGGER, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase has 2 to ``LONGEST`` words between punctuation and occurs ``least`` times
    or more. Its score is 2,000,000 a / (l + r), rounded down, where ``a`` counts the
    phrase and ``l`` and ``r`` the parts that its weakest cut leaves. A phrase is left
    out if a longer one around it has ``swallow`` percent of its occurrences. Returns
    the first ``most`` of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    Letters A to Z count as lower case. A null language is ``und``; null and empty
    texts have no words. Equal scores are ordered by ``a``, then by the phrase's bytes.
    ``trigger`` sets the length of chunks and changes no result.
    """
    counts = phrase_counts(chunk_dictionary(docs, trigger, text, lang), least, trigger)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))

    part = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("head", F.array_join(F.slice(part, 1, F.col("k")), " ")).withColumn("tail", F.array_join(F.slice(part, F.col("k") + 1, F.col("words")), " "))
    heads = counts.where("words > 0").select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = heads.select("lang", F.col("head").alias("tail"), F.col("l").alias("r"))
    # Decimals hold products beyond 64 bits.
    score = F.expr("(cast(2000000 AS decimal(19, 0)) * cast(a AS decimal(19, 0))) div (l + r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < swallow * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
