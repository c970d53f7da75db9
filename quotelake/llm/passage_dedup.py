"""Remove passages that repeat across or within documents, found by difference-cover anchors.

Positions of a text are anchors if their remainder modulo 13 is in {0, 1, 3, 9}. Any two
positions then have a common distance of at most 12 after which both are anchors, so two equal
runs of 20 words always share an aligned anchor followed by 8 equal words. Only anchor hashes
that occur more than once are extended to the full windows around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shared import slices, text_column
from quotelake.llm.words import OTHER_BASE, window_hashes, words_of
from quotelake.operators.storage import settle

PERIOD, COVER = 13, (0, 1, 3, 9)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of the words that follow each anchor of each text (column ``key`` names the text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            words = words_of(text_column(batch, "text"))
            keys, places, hashes = [], [], []
            for key, a, b in zip(batch.column("key").to_pylist(), words.bounds, words.bounds[1:]):
                if b - a < window:
                    continue
                found = window_hashes(words.hashes[a:b], window - PERIOD + 1)
                at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
                keys.append(np.full(len(at), key))
                places.append(at)
                hashes.append(found[at].view(np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in (hashes, keys, places)], names=["anchor", "key", "at"]
                )

    return docs.select("key", "text").mapInArrow(read, "anchor long, key long, at long")


def _starts(anchors: list[int], n_words: int, window: int) -> np.ndarray:
    """Starts of all windows in which a shared anchor is aligned."""
    starts = np.unique((np.array(anchors, np.int64)[:, None] - np.arange(PERIOD)).ravel())
    return starts[(starts >= 0) & (starts <= n_words - window)]


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """A hash of 64 bits, another of 32, and the start of each window around the shared anchors (column ``shared``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            words = words_of(text_column(batch, "text"))
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key", "shared")), words.bounds, words.bounds[1:])
            for doc_id, key, shared, a, b in rows:
                starts = _starts(shared, b - a, window)
                hashes = words.hashes[a:b]
                found, other = window_hashes(hashes, window), window_hashes(hashes, window, OTHER_BASE)
                found, other = found[starts].view(np.int64), (other[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                n = len(starts)
                yield pa.RecordBatch.from_pydict(
                    {"window": found, "other": other, "doc_id": pa.array([doc_id] * n, pa.int64()), "key": np.full(n, key, np.int64), "start": starts}
                )

    return docs.select("doc_id", "key", "text", "shared").mapInArrow(read, "window long, other int, doc_id long, key long, start long")


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each text without the words of windows that also start earlier in the corpus.

    Reads ``doc_id`` and ``text``. Words are runs of bytes other than ASCII white space, and a
    window is ``window`` consecutive words (14 at least). A window starts earlier if it does so in
    a document with a smaller ``doc_id`` or sooner in the same document. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``clean_text``, the words that stay joined by single spaces.

    Null and empty texts have no words. A null ``doc_id`` comes before all others. Rows that
    repeat with the same id and text are one document and get the same result; texts that share
    an id are ordered by their hash. An empty table gives no rows.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    anchors = _anchors(docs, window)
    repeated = settle(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    shared = anchors.join(repeated, "anchor", "left_semi").groupBy("key").agg(F.collect_set("at").alias("shared"))
    shared = settle(shared)
    first = _windows(docs.join(shared, "key"), window).groupBy("window", "other").agg(F.min(F.struct("doc_id", "key", "start")).alias("first"))
    first = settle(first.groupBy("first.key").agg(F.collect_list("first.start").alias("first")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            counts, removed, texts = [], [], []
            columns = (text_column(batch, "text"), batch.column("shared"), batch.column("first"))
            for text, anchors, firsts in zip(*(c.to_pylist() for c in columns)):
                words = text.encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if anchors:
                    again = np.setdiff1d(_starts(anchors, len(words), window), np.array(firsts or [], np.int64))
                    covered[again] += 1
                    covered[again + window] -= 1
                stays = np.cumsum(covered)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                texts.append(b" ".join(compress(words, stays.tolist())).decode())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "clean_text": pa.array(texts, pa.string())}
            )

    joined = docs.join(shared, "key", "left").join(first, "key", "left").select("doc_id", "text", "shared", "first")
    return joined.mapInArrow(clean, "doc_id long, n_words long, n_removed long, clean_text string")
