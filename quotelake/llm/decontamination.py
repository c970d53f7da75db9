"""Find passages of benchmark items in training documents by a broadcast set of word windows.

Words are runs of digits, lower-cased ASCII letters and characters beyond ASCII. A window is
ten consecutive words of an item, or the whole item if it has fewer. Benchmarks are broadcast
in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shared import rows_with_ids, slices, text_column
from quotelake.llm.words import Words, text_bytes, window_hashes, words_of
from quotelake.operators.storage import settle

_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
_TO_WORDS = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lowered, every other ASCII character but 0-9 and a-z cuts."""
    return text.translate(_TO_WORDS).split()


def _plain_text(texts: pa.Array) -> tuple[bytes, Words]:
    """All texts (no nulls) with spaces for all that cuts words, and the words in them."""
    raw, at = text_bytes(texts)
    data = raw.tobytes().translate(_TO_WORDS)
    return data, words_of(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at), pa.py_buffer(data)))


class WindowSet:
    """Word windows of benchmark items as sorted hashes, with the items' words to compare.

    Takes about 40 bytes for each word of the items.
    """

    def __init__(self, items: list[tuple[int, str]], size: int):
        own = sorted({(item_id, b" ".join(plain_words(text.encode()))) for item_id, text in items})
        own = [(item_id, text) for item_id, text in own if text]
        self.item_ids = [item_id for item_id, _ in own]
        self.text = b" ".join(text for _, text in own)
        spaces = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32)
        self.starts = np.concatenate([[0], spaces + 1, [len(self.text) + 1]])
        batch = pa.record_batch({"text": pa.array([text for _, text in own], pa.large_string())})
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(batch, "text", 1 << 20):
            words = words_of(part.column("text"))
            hashes.append(words.hashes)
            sizes.append(np.diff(words.bounds))
        hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.ends = np.cumsum(sizes)
        room = np.repeat(self.ends, sizes) - np.arange(len(hashes))
        lengths = np.minimum(sizes, size)
        self.windows = {}
        for n in np.unique(lengths).tolist():
            at = np.flatnonzero((np.repeat(lengths, sizes) == n) & (room >= n))
            found = window_hashes(hashes, n)[at]
            order = np.argsort(found)
            # Most windows of a document are ruled out by the first bits of their hashes.
            shift = np.uint64(64 - max(len(at) * 8 - 1, 1).bit_length())
            likely = np.zeros(1 << (64 - int(shift)), bool)
            likely[found >> shift] = True
            self.windows[n] = likely, shift, found[order], at[order]

    def _holders(self, window: bytes, n: int, places: np.ndarray) -> set[int]:
        same = [p for p in places.tolist() if self.text[self.starts[p] : self.starts[p + n] - 1] == window]
        return {self.item_ids[i] for i in np.searchsorted(self.ends, same, "right").tolist()}

    def find(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words of a text lie in an occurrence of a window, and the items of those windows.

        The words are ranges of ``data``, with only spaces between them.
        """
        hit, items, holders = np.zeros(len(hashes) + 1, np.int64), set(), {}
        for n, (likely, shift, known, at) in self.windows.items():
            own = window_hashes(hashes, n)
            maybe = np.flatnonzero(likely[own >> shift])
            first, last = (np.searchsorted(known, own[maybe], side) for side in ("left", "right"))
            for i, a, b in zip(maybe.tolist(), first.tolist(), last.tolist()):
                if a == b:
                    continue
                window = b" ".join(data[starts[i] : ends[i + n - 1]].split())
                if window not in holders:
                    holders[window] = self._holders(window, n, at[a:b])
                if holders[window]:
                    items |= holders[window]
                    hit[i] += 1
                    hit[i + n] -= 1
        return np.cumsum(hit[:-1]) > 0, items


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text", F.octet_length("text"))
    for item_id, text, length in rows.toLocalIterator():
        if block and size + length > max_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += length
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 1 << 24) -> DataFrame:
    """Where each document repeats passages of ``benchmark`` (``item_id``, ``text``).

    Reads ``doc_id`` and ``text`` of ``docs``. Returns one row for each of its rows: ``doc_id``,
    ``n_words``, ``spans`` (ranges of hit words, end exclusive, ascending and apart), ``item_ids``
    (ascending, distinct) and ``clean_text``: null if nothing was hit, else the words that were
    not, joined by spaces. Null and empty texts on either side have no words and hit nothing;
    items without an id count as item -1; repeated items are one. ``block_bytes`` bounds the
    benchmark text that is broadcast at a time; an item is never cut.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text").withColumns(
        {
            "spans": F.array().cast("array<struct<first:long,end:long>>"),
            "item_ids": F.array().cast("array<long>"),
        }
    )
    blocks = _blocks(benchmark, block_bytes)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        windows = spark.sparkContext.broadcast(WindowSet([(-1 if i is None else i, t) for i, t in block], window))
        found = _scanned(found, windows, last=following is None)
        if following is not None:
            found = settle(found)
        block = following
    return found


def _scanned(found: DataFrame, windows, last: bool) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            data, words = _plain_text(text_column(batch, "text"))
            counts, spans, items, clean = np.diff(words.bounds), [], [], []
            old = (batch.column(c).to_pylist() for c in ("spans", "item_ids"))
            for a, b, old_spans, old_items in zip(words.bounds, words.bounds[1:], *old):
                starts, ends = words.starts[a:b], words.ends[a:b]
                hit, ids = known.find(data, starts, ends, words.hashes[a:b])
                for s in old_spans:
                    hit[s["first"] : s["end"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()
                spans.append([{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                items.append(sorted(ids.union(old_items)))
                left = zip(starts[~hit].tolist(), ends[~hit].tolist())
                clean.append(b" ".join(data[a:b] for a, b in left).decode() if edges else None)
            columns = {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, _SPANS), "item_ids": pa.array(items, pa.list_(pa.int64()))}
            if last:
                columns |= {"n_words": pa.array(counts, pa.int64()), "clean_text": pa.array(clean, pa.string())}
            else:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_pydict(columns)

    fields = found.select("doc_id", "spans", "item_ids", "text").schema
    schema = f"doc_id {fields['doc_id'].dataType.simpleString()}, spans array<struct<first:long,end:long>>, item_ids array<long>, "
    return found.mapInArrow(scan, schema + ("n_words long, clean_text string" if last else "text string"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` has a document that repeats a benchmark passage.

    Rows with a null ``doc_id`` are dropped only if one of them is hit.
    """
    return rows_with_ids(docs, benchmark_hits(docs, benchmark, **options).where(F.size("item_ids") > 0), "left_anti")
