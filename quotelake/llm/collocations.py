"""Phrases whose words occur together more often than their parts explain.

The first pass finds which phrases can be frequent at all. Every task counts the phrases of a
block of text and deals the counts, by hash, to partitions of bounded mass. There Misra-Gries
summaries are merged: they hold more counters than the mass divided by the threshold, so each
phrase that reaches it keeps one. The second pass counts the phrases that survived exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelake.llm.shared import text_column
from quotelake.llm.words import mixed, text_bytes
from quotelake.operators.storage import settle

_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BLANKS = _CUTS.copy()
_BLANKS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Summary:
    """A Misra-Gries summary: counters of 32-bit keys that may fall short by ``lost`` at most.

    With more than ``capacity`` keys, the counter that comes next after the ``capacity`` largest
    is taken off all. This loses at most the counted mass divided by ``capacity``.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.lost = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counters of another summary; they wait until they are as many as the own ones."""
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(len(self.keys), self.capacity // 4):
            self._settle()

    def _settle(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        both, total = keys[begins], np.add.reduceat(counts, begins, dtype=np.int64)
        self.keys, self.counts = both, total
        if len(both) > self.capacity:
            spare = len(both) - self.capacity
            excess = int(np.partition(total, spare - 1)[spare - 1])
            # A very frequent phrase can bring more mass than was planned for; keys then stay.
            if self.lost + excess < self.least:
                self.lost += excess
                stays = total > excess
                self.keys, self.counts = both[stays], total[stays] - excess

    def frequent(self) -> np.ndarray:
        """Keys that may have been counted ``least`` times."""
        self._settle()
        return self.keys[self.counts + self.lost >= self.least]


@dataclass
class Phrases:
    """Distinct phrases of one length: each is a shorter one (``head``) and a further word."""

    head: np.ndarray
    word: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class Block:
    """Phrases of up to ``longest`` words in some texts, for each language."""

    def __init__(self, texts: pa.Array, langs: pa.Array, longest: int):
        raw, at = text_bytes(texts)
        raw = _LOWER[raw]
        solid = ~_BLANKS[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        first, last = solid & edge[:-1], solid & edge[1:]
        first[1:] |= solid[1:] & ~solid[:-1]
        last[:-1] |= solid[:-1] & ~solid[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        text = np.searchsorted(at, starts, side="right") - 1
        cuts = np.union1d(np.flatnonzero(_CUTS[raw]), at)
        piece = np.searchsorted(cuts, starts, side="right")

        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[solid])])
        words = pc.dictionary_encode(words)
        self.words = words.dictionary
        word = words.indices.to_numpy().astype(np.int64)
        langs = pc.dictionary_encode(langs)
        self.langs = langs.dictionary
        lang = langs.indices.to_numpy().astype(np.int64)[text]
        self.n_words = np.bincount(lang, minlength=len(self.langs))

        word_hashes = np.fromiter(map(xxh64_intdigest, self.words.to_pylist()), np.uint64, len(self.words))
        above = np.fromiter((xxh64_intdigest(name, 1) for name in self.langs.to_pylist()), np.uint64, len(self.langs))
        self.levels: list[Phrases] = []
        places, ids = np.arange(len(word)), lang
        for length in range(longest):
            fits = places + length < len(word)
            fits[fits] = piece[places[fits]] == piece[places[fits] + length]
            places, ids = places[fits], ids[fits]
            own = ids * len(self.words) + word[places + length]
            own, ids, counts = np.unique(own, return_inverse=True, return_counts=True)
            head, tail = np.divmod(own, max(len(self.words), 1))
            hashes = mixed(above[head] * _STEP + word_hashes[tail])
            self.levels.append(Phrases(head.astype(np.int32), tail.astype(np.int32), hashes, counts.astype(np.uint32)))
            above = hashes

    def named(self, length: int, chosen: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Languages and texts of some phrases of ``length`` words."""
        parts = []
        for level in reversed(self.levels[:length]):
            parts.append(self.words.take(pa.array(level.word[chosen])))
            chosen = level.head[chosen]
        return self.langs.take(pa.array(chosen)), pc.binary_join_element_wise(*reversed(parts), b" ").cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch], longest: int, block_bytes: int) -> Iterator[Block]:
    """Blocks of about ``block_bytes`` of text; a longer text is one of its own."""
    texts, langs, size = [], [], 0

    def block():
        return Block(pa.concat_arrays(texts), pa.concat_arrays(langs), longest)

    for batch in batches:
        text, lang = text_column(batch, "text"), pc.fill_null(batch.column("lang"), "und")
        lengths = pc.binary_length(text).to_pylist()
        first = 0
        for row, length in enumerate(lengths):
            if size and size + length > block_bytes:
                texts.append(text.slice(first, row - first))
                langs.append(lang.slice(first, row - first))
                yield block()
                texts, langs, size, first = [], [], 0, row
            size += length
        texts.append(text.slice(first))
        langs.append(lang.slice(first))
    if size:
        yield block()


def _frequent_keys(docs: DataFrame, longest: int, least: int, block_bytes: int, mass: int) -> tuple[int, bytes, int]:
    """A filter that every phrase with ``least`` occurrences passes: partitions, bits, and their number.

    The bits of a partition are those of the keys that its summary keeps. Their number is fixed,
    whatever the size of ``docs``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Each word takes two bytes at least, with what separates it from the next.
    parts = 1 << max(total * longest // (2 * mass), 0).bit_length()
    bits = max(FILTER_BITS // parts, 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, longest, block_bytes):
            part, key = _part_and_key(np.concatenate([p.hashes for p in block.levels]), parts)
            counts = np.concatenate([p.counts for p in block.levels])
            order = np.lexsort((key, part))
            part, key, counts = part[order], key[order], counts[order]
            own = np.unique(part)
            cuts = np.searchsorted(part, own[1:])
            split = lambda values: pa.array([v.tobytes() for v in np.split(values, cuts)] if len(own) else [], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int64)), split(key), split(counts)], names=["part", "keys", "counts"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None

        def done():
            marks = np.zeros(bits, np.uint8)
            marks[_slot(summary.frequent(), bits)] = 1
            return pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(marks).tobytes()]})

        for batch in batches:
            for own, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "keys", "counts"))):
                if own != part:
                    if summary:
                        yield done()
                    part, summary = own, Summary(2 * mass // least, least)
                summary.merge(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32))
        if summary:
            yield done()

    counted = docs.mapInArrow(count, "part long, keys binary, counts binary").repartition(parts, "part").sortWithinPartitions("part")
    kept = counted.mapInArrow(keep, "part long, bits binary")
    size = bits // 8
    found = bytearray(parts * size)
    for row in kept.collect():  # FILTER_BITS in all
        found[row.part * size : (row.part + 1) * size] = row.bits
    return parts, bytes(found), bits


# Bits of the filter between the passes. More let fewer rare phrases through to the exact count.
FILTER_BITS = 1 << 27
_ROWS = 1 << 16  # rows of counts handed over at a time


def _part_and_key(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32)


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(bits)) >> np.uint64(32)


def phrase_counts(docs: DataFrame, longest: int, least: int, block_bytes: int = 4 << 20, mass: int = 1 << 23) -> tuple[DataFrame, DataFrame]:
    """Exact counts of phrases that occur ``least`` times in a language, and its number of words.

    Returns (``lang``, ``phrase``, ``length``, ``n``) and (``lang``, ``n_words``).
    """
    docs = docs.select("text", F.col("lang").cast("string").alias("lang"))
    parts, found, bits = _frequent_keys(docs, longest, least, block_bytes, mass)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(shared.value, np.uint8)
        for block in _blocks(batches, longest, block_bytes):
            names = ["lang", "phrase", "length", "n"]
            n_langs = len(block.langs)
            yield pa.RecordBatch.from_arrays([block.langs, pa.nulls(n_langs, pa.string()), pa.array([0] * n_langs, pa.int64()), pa.array(block.n_words)], names)
            for length, phrases in enumerate(block.levels, 1):
                part, key = _part_and_key(phrases.hashes, parts)
                bit = part.astype(np.uint64) * np.uint64(bits) + _slot(key, bits)
                passed = np.flatnonzero(marks[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1)
                for first in range(0, len(passed), _ROWS):
                    chosen = passed[first : first + _ROWS]
                    columns = [*block.named(length, chosen), pa.array(np.full(len(chosen), length)), pa.array(phrases.counts[chosen].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.mapInArrow(count, "lang string, phrase string, length long, n long")
    counts = settle(rows.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least)))
    return counts.where("phrase is not null"), counts.where("phrase is null").select("lang", F.col("n").alias("n_words"))


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000, spread: int = 256
) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each language of ``docs``.

    Reads ``text`` and ``lang`` (null: ``und``). Texts are cut at ``. , ; : ! ?`` and line ends,
    with A-Z lowered. Of a phrase that occurs ``a`` times and the cut into two parts, occurring
    ``l`` and ``r`` times, that explains it best, the score is 1,000,000 * a * a / (l * r), rounded
    down. Phrases with fewer than ``least`` occurrences are left out, and so are those of which a
    longer phrase with as many holds ``share`` hundredths. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score`` for the ``top`` of each language.

    Null and empty texts have no phrases, repeated rows count each time, and an empty table gives
    no rows.
    """
    counts, words = phrase_counts(docs, longest, least)
    candidates = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    of = lambda name, n: counts.select(F.col("lang"), F.col("phrase").alias(name), F.col("n").alias(n))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length").cast("int") - 1)))
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = cuts.select("lang", "phrase", "n", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    cuts = settle(cuts).join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("square", wide("n") * wide("n") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("product", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("square div product"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("n").alias("a"), weakest)

    inner = candidates.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length").cast("int") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length").cast("int") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    alone = alone.select("lang", "phrase", "a", "cut.*", F.pmod(F.xxhash64("phrase"), F.lit(spread)).alias("slot"))
    # The best of each slot first, so that no task sorts a whole language.
    best = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slot").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
