"""The trie of prefixes that conversations share, from longest common prefixes of sorted paths.

Each conversation is a path of turn digests. Paths are sorted over the whole cluster and read in
blocks. In a block, a sparse table of range minima over the common prefix lengths of neighbours
lets each candidate prefix search for the first and the last conversation that has it, on its
own and by bisection. Prefixes that touch the edge of a block may go on in the next one: only
these, two paths for each block, are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.words import text_bytes
from quotelake.operators.storage import settle

DIGEST = 16  # bytes of a turn's digest
NO_ENDS = sha256(b"").hexdigest()
_NODES = (
    "block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "at_start boolean, at_end boolean, is_last boolean, bytes_before long, bytes_through long, ends string"
)


class RangeMinima:
    """A sparse table of the least value in every run of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def first_below(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on with a value under ``bound``; there must be one."""
        for k in reversed(range(len(self.levels))):
            table = self.levels[k]
            high = (at < len(table)) & (table[np.minimum(at, len(table) - 1)] >= bound)
            at = at + (high.astype(np.int64) << k)
        return at

    def run_before(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from which all values before ``at`` are ``bound`` or more."""
        for k in reversed(range(len(self.levels))):
            low = at - (1 << k)
            high = (low >= 0) & (self.levels[k][np.maximum(low, 0)] >= bound)
            at = at - (high.astype(np.int64) << k)
        return at


def common_prefixes(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of equal first turns of each path and the next one; -1 for the last path."""
    lengths = np.diff(offsets)
    shorter = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(shorter)), shorter)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differs = (turns[offsets[pair] + turn] != turns[offsets[pair + 1] + turn]).any(axis=1)
    np.minimum.at(shorter, pair[differs], turn[differs])
    return np.append(shorter, -1)


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a path, from the empty one to the whole."""
    state = blake2b(digest_size=DIGEST)
    keys = [state.digest()]
    for at in range(0, len(path), DIGEST):
        state.update(path[at : at + DIGEST])
        keys.append(state.digest())
    return keys


def block_nodes(ids: np.ndarray, raw: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray | list]:
    """Columns of all prefixes in a block of sorted paths.

    ``ids`` names the conversations, ``raw`` has their turn digests, ``sizes`` the bytes of each
    turn, and path i lies from ``offsets[i]`` to ``offsets[i + 1]``.
    """
    n, lengths = len(ids), np.diff(offsets)
    common = common_prefixes(raw.view(np.uint64).reshape(-1, 2), offsets)
    total = np.append(0, np.cumsum(sizes))
    minima, least_ids = RangeMinima(common), RangeMinima(ids)

    # Prefixes where a conversation ends or two neighbours part; all others have one child and
    # the same members as the next such prefix below them.
    places = np.concatenate([np.arange(n), np.arange(n - 1)])
    depths = np.concatenate([lengths, common[:-1]])
    first = minima.run_before(places, depths)
    distinct, chosen = np.unique(first * (lengths.max() + 1) + depths, return_index=True)
    first, deepest = first[chosen], depths[chosen]
    last = minima.first_below(places[chosen], deepest)
    above = np.maximum(np.where(first > 0, common[first - 1], -1), common[last])
    inner = np.flatnonzero(above >= 0)
    parent = np.full(len(first), -1)
    parent[inner] = np.searchsorted(distinct, minima.run_before(first[inner], above[inner]) * (lengths.max() + 1) + above[inner])
    children = np.bincount(parent[inner], minlength=len(first))
    members = least_ids.least(first, last)

    leaf = np.append(0, np.cumsum(common < lengths))
    whole = np.append(0, np.cumsum(total[offsets[1:]] - total[offsets[:-1]]))
    # Bytes of the turns in which each path leaves the one before it.
    fresh = total[offsets[1:]] - total[offsets[:-1] + np.append(0, common[:-1])]
    fresh = np.append(0, np.cumsum(fresh))

    row = np.repeat(np.arange(len(first)), deepest - above)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(deepest - above) - deepest - 1, deepest - above)
    a, b = first[row], last[row]
    at_bottom, at_top = depth == deepest[row], depth == above[row] + 1
    before = total[offsets[a] + np.maximum(depth - 1, 0)] - total[offsets[a]]
    through = total[offsets[a] + depth] - total[offsets[a]]
    spoken = whole[b + 1] - whole[a] - (b + 1 - a) * before
    said_once = fresh[b + 1] - fresh[a + 1] + whole[a + 1] - whole[a] - before
    at_start, at_end = a == 0, b == n - 1

    changes = np.flatnonzero(np.append((common[:-1] < lengths[:-1]) | (common[:-1] < lengths[1:]), True))
    copies_end = changes[np.searchsorted(changes, np.arange(n))] + 1
    names = ids.astype(str).tolist()
    ends = [",".join(names[i : copies_end[i]]) if bottom and lengths[i] == d else "" for i, d, bottom in zip(a.tolist(), depth.tolist(), at_bottom.tolist())]

    data = raw.tobytes()
    paths = {True: _prefix_keys(data[: DIGEST * offsets[1]]), False: _prefix_keys(data[DIGEST * offsets[-2] :])}
    is_open = at_start | at_end
    keys = [paths[start][d] if edge else None for edge, start, d in zip(is_open.tolist(), at_start.tolist(), depth.tolist())]
    up = parent[row]
    open_above = at_top & (depth > 0) & ((first[up] == 0) | (last[up] == n - 1)) | ~at_top & is_open
    above_start = np.where(at_top, first[up] == 0, at_start)
    parent_keys = [paths[start][d - 1] if edge else None for edge, start, d in zip(open_above.tolist(), above_start.tolist(), depth.tolist())]
    return {
        "key": keys,
        "parent_key": parent_keys,
        "conv_id": members[row],
        "depth": depth,
        "parent_conv_id": pa.array(np.where(at_top, members[up], members[row]), mask=depth == 0),
        "n_convs": b + 1 - a,
        "n_children": np.where(at_bottom, children[row], 1),
        "n_leaves": leaf[b + 1] - leaf[a],
        "saved_tokens": spoken - said_once,
        "ends_sha256": [None if edge else sha256(e.encode()).hexdigest() if e else NO_ENDS for e, edge in zip(ends, is_open.tolist())],
        "at_start": at_start,
        "at_end": at_end,
        "is_last": at_end & (depth == lengths[-1]),
        "bytes_before": before,
        "bytes_through": through,
        "ends": [e if edge else None for e, edge in zip(ends, is_open.tolist())],
    }


def _nodes_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        raw, at = text_bytes(batch.column("path"))
        sizes = batch.column("sizes").flatten().to_numpy(zero_copy_only=False)
        columns = block_nodes(batch.column("conv_id").to_numpy(zero_copy_only=False), raw, sizes, at // DIGEST)
        columns = {"block": np.full(len(columns["depth"]), block), **columns}
        yield pa.RecordBatch.from_pydict({name: pa.array(values) if isinstance(values, np.ndarray) else values for name, values in columns.items()}, _ARROW)
        block += 1


_KINDS = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
_ARROW = pa.schema([(name, _KINDS[kind]) for name, kind in (field.split() for field in _NODES.split(", "))])


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key, over its texts in order; a text is never joined to the next."""
    key = state = None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                state.update(b"," + ends.encode())
                continue
            if state:
                done.append((key, state.hexdigest()))
            key, state = own, sha256(ends.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": pa.array([state.hexdigest()])})


def _merged(edges: DataFrame) -> DataFrame:
    """One row for each prefix that touches the edge of a block.

    Sums over blocks count the turns that a block's first path shares with the path before it
    again, so each block takes them off: they are those that an earlier block has too.
    """
    spans = edges.groupBy("key").agg(F.min("block").alias("first_block"), F.max("block").alias("last_block"))
    placed = settle(edges.drop("ends", "ends_sha256").join(settle(spans), "key"))
    again = F.col("at_start") & (F.col("block") > F.col("first_block"))
    goes_on = F.col("is_last") & (F.col("block") < F.col("last_block"))
    shared = settle(
        placed.groupBy("block").agg(
            F.coalesce(F.max(F.when(again, F.col("depth"))), F.lit(-1)).alias("shared_depth"),
            F.max(F.when(again, F.col("bytes_through"))).alias("shared_bytes"),
            F.max(goes_on.cast("long")).alias("goes_on"),
        )
    )
    rows = placed.join(shared, "block")
    child_again = (again & (F.col("depth") < F.col("shared_depth"))).cast("long")
    leaf_again = F.when(F.col("at_end"), F.col("goes_on")).otherwise(0)
    said_again = F.when(again, F.col("shared_bytes") - F.col("bytes_before")).otherwise(0)
    merged = rows.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - child_again).alias("n_children"),
        F.sum(F.col("n_leaves") - leaf_again).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + said_again).alias("saved_tokens"),
    )
    texts = edges.where("ends <> ''").select("key", "block", "ends")
    texts = texts.repartition("key").sortWithinPartitions("key", "block").select("key", "ends")
    digests = texts.mapInArrow(_digests_of_ends, "key binary, ends_sha256 string")
    return settle(merged.join(digests, "key", "left").fillna(NO_ENDS, ["ends_sha256"]))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, a digest of role and text, and the text's bytes, for each turn.

    Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    digest = F.substring(F.sha2(said.cast("binary"), 256), 1, 2 * DIGEST)
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct prefix of the conversations whose ``turn_digests`` are given.

    ``conversations`` may name more conversations (``conv_id``), which have no turns. Returns for
    each prefix ``conv_id`` (its least member), ``depth`` (its turns; the root has none),
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin with it),
    ``n_children``, ``n_leaves`` (childless prefixes from here down), ``saved_tokens`` (bytes of
    turns that sharing saves from here down) and ``ends_sha256`` (of the ids, in ascending order
    and joined by commas, of conversations that end here).

    Turns are ordered by ``turn``, nulls first and equal numbers by digest; a repeated row is a
    further turn. Rows without a ``conv_id`` belong to no conversation. No conversations give no
    rows. A conversation's digests, 16 bytes a turn, must fit in one row.
    """
    own = F.sort_array(F.collect_list(F.struct("turn", "digest", "bytes"))).alias("turns")
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(own)
    path = F.unhex(F.array_join(F.col("turns")["digest"], "")).alias("path")
    paths = paths.select("conv_id", path, F.col("turns")["bytes"].alias("sizes"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
        paths = paths.union(silent.select("conv_id", F.lit(b""), F.array().cast("array<long>")))
    ordered = settle(paths).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = settle(ordered.mapInArrow(_nodes_of_blocks, _NODES))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    edges = nodes.where("key is not null")
    merged = _merged(edges)
    ids = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = merged.join(ids, "parent_key", "left").select(columns)
    # Children of a merged prefix find it within their own block, so no prefix has them all.
    by_block = settle(edges.select("block", F.col("key").alias("parent_key")).join(ids, "parent_key"))
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(by_block, ["block", "parent_key"])
    return inner.where("parent_key is null").select(columns).union(below.select(columns)).union(whole)
