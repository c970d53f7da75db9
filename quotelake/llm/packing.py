"""Tokenise documents and pack them into fixed-length training sequences.

Documents longer than a sequence fill whole sequences first. What is left of each document
goes to sequences by Karmarkar-Karp multiway differencing: partial partitions are merged with
opposing imbalances, which leaves windows of nearly equal sums; while the largest of them is
over capacity, the number of windows rises and the leftovers are divided again. Work is done
within each input partition, in groups of bounded size, so no document moves between machines.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quotelake.llm.shared import slices, text_column
from quotelake.llm.words import IS_SPACE, range_hashes, text_bytes

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
# A space between two bytes of these kinds may stand inside a longer run of white space.
_MAYBE_SPACE_BEFORE = IS_SPACE | (np.arange(256) >= 0x80)
_MAYBE_SPACE_AFTER = IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Token ids of texts, encoding each distinct word only once.

    A byte-level tokenizer begins a new unit at every space that isn't inside a longer run of
    white space, and what it makes of a unit doesn't depend on the rest of the text. A special
    token that stands in a text is a unit too, and what surrounds it is encoded as texts of their
    own. Units already encoded are kept with their bytes and found by hash, at most ``remembered`` of
    them. Should two units ever share a hash, their texts are encoded without this memory.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in added)) if added else None
        self.opens_with_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_with_space[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known units, ascending
        self.first = np.zeros(0, np.int64)  # where the ids of each lie in self.ids
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")
        self.data = np.zeros(0, np.uint8)  # bytes of the known units
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where those of each lie

    def _encode(self, units: list[str], together: int = 200) -> list[np.ndarray]:
        """Ids of each unit. Plain words share calls, whose ids are cut where a space opens one."""
        out: dict[int, np.ndarray] = {}
        plain = [i for i, u in enumerate(units) if u.rfind(" ") == 0 and len(u) > 1 and not (u[1].isspace() or u[-1].isspace())]
        other = sorted({*range(len(units))} - {*plain})
        calls = [plain[i : i + together] for i in range(0, len(plain), together)] + [[i] for i in other]
        texts = ["".join(map(units.__getitem__, call)) for call in calls]
        for call, encoded in zip(calls, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            cuts = np.flatnonzero(self.opens_with_space[ids])[1:] if len(call) > 1 else []
            out.update(zip(call, np.split(ids, cuts), strict=True))
        return [out[i] for i in range(len(units))]

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        ids = self._encode([u.decode() for u in units])
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        begins = len(self.data) + np.cumsum(sizes) - sizes
        self.data = np.concatenate([self.data, np.frombuffer(b"".join(units), np.uint8)])
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, *ids])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)
        self.begins, self.sizes = np.insert(self.begins, at, begins), np.insert(self.sizes, at, sizes)

    def _plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate(ids), np.append(0, np.cumsum([len(i) for i in ids]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where those of each text begin."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, "<u4"), bounds
        data = raw.tobytes()
        edges = np.zeros(len(raw) + 1, bool)  # where no unit goes on, whatever the bytes around are
        edges[bounds] = True
        if self.added and self.added.search(data):
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                for token in self.added.finditer(data, a, b):
                    edges[[*token.span()]] = True
        spaces = np.flatnonzero(raw == 32)
        inner = spaces[(spaces > 0) & (spaces < len(raw) - 1)]
        inside = _MAYBE_SPACE_BEFORE[raw[inner - 1]] & (_MAYBE_SPACE_AFTER[raw[inner + 1]] | edges[inner + 1])
        opens = edges.copy()
        opens[inner[~inside]] = True
        starts = np.flatnonzero(opens[:-1])
        ends = np.append(starts[1:], len(raw))
        distinct, sample, which = np.unique(range_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.remembered:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == distinct
        if not known.all():
            new = sample[~known]
            self._learn(distinct[~known], [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        slot = at[which]
        if not np.array_equal(self.sizes[slot], ends - starts) or not np.array_equal(
            self.data[np.repeat(self.begins[slot] - starts, ends - starts) + np.arange(len(raw))], raw
        ):
            return self._plainly(texts)
        count, first = self.count[slot], self.first[slot]
        after = np.cumsum(count)
        ids = self.ids[np.repeat(first - after + count, count) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(starts, bounds)]


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each Python worker, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def balanced_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Divide items into ``count`` windows of nearly equal sums by largest differencing.

    Returns the item numbers of each window. A partial partition is the vector of its window
    sums; the two with the widest spread are merged, largest window to smallest.
    """
    tie = itertools.count()
    left, right = [], []  # node n + i joins the contents of left[i] and right[i]
    heap = []
    for item, size in enumerate(sizes):
        sums, nodes = np.zeros(count, np.int64), np.full(count, -1)
        sums[-1], nodes[-1] = size, item
        heap.append((-size, next(tie), sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heapq.heappop(heap)
        other_sums, other_nodes = other_sums[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        merged = np.where(nodes >= 0, nodes, other_nodes)
        merged[both] = len(sizes) + len(left) + np.arange(len(both))
        left.extend(nodes[both].tolist())
        right.extend(other_nodes[both].tolist())
        sums = sums + other_sums
        order = np.argsort(sums, kind="stable")
        sums, merged = sums[order], merged[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), next(tie), sums, merged))
    windows = []
    for root in heap[0][3] if heap else []:
        items, waiting = [], [int(root)] if root >= 0 else []
        while waiting:
            node = waiting.pop()
            if node < len(sizes):
                items.append(node)
            else:
                waiting += (left[node - len(sizes)], right[node - len(sizes)])
        if items:
            windows.append(sorted(items))
    return windows


def fitting_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest balanced windows found that all stay within ``capacity``."""
    total = sum(sizes)
    count = -(-total // capacity)
    while True:
        windows = balanced_windows(sizes, count)
        fullest = max((sum(sizes[i] for i in w) for w in windows), default=0)
        if fullest <= capacity:
            return windows
        excess = fullest - total / count
        count = max(count + 1, int(total / max(capacity - excess, capacity / 2)))


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    longest_piece: int = 512,
    group_tokens: int = 1 << 19,
) -> DataFrame:
    """Token sequences of at most ``capacity`` ids that hold every document whole.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row for each piece of
    a document: its first id's number in the document, its length, the document's length with
    the closing ``end_id``, the sequence it lies in, its offset there, and its ids as
    little-endian 32-bit numbers. Sequence ids are unique and not dense.

    A null or empty text is one piece that holds only ``end_id``. Repeated rows are packed once
    each. An empty table gives no rows. What is left of a document after its full sequences is
    cut to at most ``longest_piece`` ids, which keeps windows nearly full; ``group_tokens``
    bounds the ids that one task balances at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary.value)
        context = TaskContext.get()
        sequence = itertools.count((context.partitionId() if context else 0) << 33)
        rows: list[tuple] = []
        pool: list[tuple] = []
        waiting = 0

        def place(doc_id, start, ids, total, number, offset):
            rows.append((doc_id, start, len(ids) // 4, total, number, offset, ids))

        def empty_pool():
            for window in fitting_windows([len(p[2]) // 4 for p in pool], capacity):
                number, offset = next(sequence), 0
                for item in window:
                    place(*pool[item], number, offset)
                    offset += len(pool[item][2]) // 4
            pool.clear()

        def out():
            columns = zip(*rows)
            arrays = [pa.array(c, pa.int64()) for c in itertools.islice(columns, 6)]
            arrays.append(pa.array([r[6] for r in rows], pa.binary()))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in itertools.chain.from_iterable(slices(b, "text", 1 << 20) for b in batches):
            encoded, bounds = encode(text_column(batch, "text"))
            data, bounds = encoded.tobytes(), (4 * bounds).tolist()
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                ids = data[a:b] + end
                total = len(ids) // 4
                full = total - total % capacity
                for start in range(0, full, capacity):
                    place(doc_id, start, ids[4 * start : 4 * (start + capacity)], total, next(sequence), 0)
                for start in range(full, total, longest_piece):
                    pool.append((doc_id, start, ids[4 * start : 4 * (start + longest_piece)], total))
                waiting += total - full
                if waiting >= group_tokens:
                    empty_pool()
                    waiting = 0
            if rows:
                yield out()
        if pool:
            empty_pool()
            yield out()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
