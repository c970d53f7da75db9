"""Near-duplicate documents by circulant MinHash, verified on whole shingle sets.

One permutation scatters the shingles of a document on a ring, and a second one, shifted by one
place more for each coordinate, orders them: the least value under each shift is a coordinate
of the signature. Documents that agree on all coordinates of a band become candidates, and an
exact Jaccard similarity of their full sets decides. A candidate group first compares its members
with one pivot only. What this leaves apart is compared with those members that share enough of
their differences from the pivot, so a large group of copies never compares all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shared import rows_with_ids, slices, text_column
from quotelake.llm.words import mixed, window_hashes, words_of
from quotelake.operators.components import components
from quotelake.operators.storage import settle

_RING_A, _RING_B = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Distinct ``size``-word shingles of each text, as ascending hashes.

    A text of fewer words is one shingle of all its words; one without words has none.
    """
    words = words_of(texts, fold_case=True)
    sets = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        own = words.hashes[a:b]
        sets.append(np.unique(window_hashes(own, min(size, len(own)))) if len(own) else own)
    return sets


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the ring of 32-bit numbers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= _RING_A
    x ^= x >> np.uint32(13)
    x *= _RING_B
    x ^= x >> np.uint32(16)
    return x


def circulant_signature(shingles: np.ndarray, coordinates: int, block: int = 512) -> np.ndarray:
    """MinHash signature from two permutations, the second one shifted for each coordinate."""
    first = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)
    least = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(first), block):
        places = _second_permutation(first[i : i + block, None] + shifts)
        np.minimum(least, places.min(axis=0), out=least)
    return least


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` coordinates, different between bands."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for j in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, j])
    return keys.view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    total = mixed(np.append(shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(shingles))))
    return int(mixed(total[:1] * np.uint64(3) + total[1:] + np.uint64(len(shingles))).view(np.int64)[0])


def _signed(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            sets = shingle_sets(text_column(batch, "text"), size)
            keys = [band_keys(circulant_signature(s, bands * rows), rows) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pc.cast(batch.column("doc_id"), pa.int64()),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_id long, bands array<long>")


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            sets = [s for s in shingle_sets(text_column(batch, "text"), size) if len(s)]
            yield pa.RecordBatch.from_pydict(
                {
                    "set_id": pa.array(map(_set_id, sets), pa.int64()),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                }
            )

    return docs.select("text").mapInArrow(read, "set_id long, shingles binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = 0
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _differences(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``groups`` with the shingles that only one of ``set_id`` and ``pivot`` has, and both sizes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, pivot = ([np.frombuffer(v.as_buffer(), np.int64) for v in batch.column(c)] for c in ("own", "other"))
            found = [np.setxor1d(x, p, assume_unique=True) for x, p in zip(own, pivot)]
            columns = {c: batch.column(c) for c in ("pivot", "set_id", "root", "apart")}
            columns |= {"n_own": pa.array(map(len, own), pa.int64()), "n_pivot": pa.array(map(len, pivot), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(found, pa.list_(pa.int64()))})

    own = sets.select("set_id", F.col("shingles").alias("own"))
    other = sets.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("other"))
    kinds = "pivot long, set_id long, root long, apart boolean, n_own long, n_pivot long, shingles array<long>"
    rows = groups.join(own, "set_id").join(other, "pivot")
    return rows.select("pivot", "set_id", "root", "apart", "own", "other").mapInArrow(compare, kinds)


def _pairs_by_difference(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that can be similar though their group's pivot does not link them.

    With D(x) for the shingles that differ between x and the pivot p, two sets are similar if and
    only if 2 * |D(x) & D(y)| >= e(x) + e(y), where e(x) = |D(x)| - r * |x| and
    r = (100 - percent) / (100 + percent). No e is below e(p) = -r * |p|, and e(x) exceeds r * |p|
    if p is not similar to x. So x and y must share a known number of differences, and of two
    sets that share k elements, the rarest common one is among all but the last k - 1 of each,
    ordered by how many sets have them. Differences that no other set has never count.

    Sets of one root are linked already. So of the sets that share a difference, only those outside
    its most common root are paired with the others, and copies are never paired with each other.
    """
    both, less = 100 + percent, 100 - percent
    excess = both * F.size("shingles") - less * F.col("n_own")
    # In units of 1 / (2 * both): what the most favourable partner leaves to be shared.
    bound = F.when(F.col("apart"), excess - less * F.col("n_pivot")).otherwise(excess + less * F.col("n_pivot"))
    needed = F.greatest(F.ceil(bound / (2 * both)), F.lit(1)).cast("int")
    found = settle(_differences(groups, sets).withColumns({"excess": excess, "needed": needed}))
    single = found.select("pivot", "set_id", "apart", F.explode("shingles").alias("shingle"))
    common = single.groupBy("pivot", "shingle").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("useful"))
    common = settle(common.where("n > 1 and useful").drop("useful"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    shared = single.join(common, ["pivot", "shingle"]).groupBy("pivot", "set_id").agg(ordered)
    rows = found.drop("shingles").join(shared, ["pivot", "set_id"]).withColumn("n_shared", F.size("shared"))
    first = F.slice("shared", F.lit(1), F.col("n_shared") - F.col("needed") + 1)
    rows = rows.where("n_shared >= needed").withColumn("shingle", F.explode(first["shingle"]))
    rows = settle(rows.select("pivot", "shingle", "set_id", "root", "apart", "excess", "n_shared"))
    roots = rows.groupBy("pivot", "shingle", "root").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("useful"))
    roots = roots.groupBy("pivot", "shingle").agg(
        F.max_by("root", F.struct("n", "root")).alias("common"), F.count(F.lit(1)).alias("n_roots"), F.max("useful").alias("useful")
    )
    roots = settle(roots.where("useful and n_roots > 1").select("pivot", "shingle", "common"))
    rows = settle(rows.join(roots, ["pivot", "shingle"]))
    x, y = rows.where("root <> common").alias("x"), rows.alias("y")
    enough = 2 * both * F.least("x.n_shared", "y.n_shared") >= F.col("x.excess") + F.col("y.excess")
    apart = (F.col("x.root") != F.col("y.root")) & (F.col("x.apart") | F.col("y.apart"))
    met = x.join(y, ["pivot", "shingle"]).where(apart & enough)
    return met.select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b"))


def _linked_sets(members: DataFrame, sets: DataFrame, percent: int, few: int = 8) -> DataFrame:
    """``node`` and ``root`` of all sets that verified links join.

    ``members`` has the sets (``set_id``) of each candidate group (``band``). Each group is first
    compared with its pivot, the member whose groups are the largest, which lies in the middle of
    a group of copies. In groups that this leaves in several components, members of different
    components are compared: all of them in groups of up to ``few`` sets, and in larger ones
    those that share enough of their differences from the pivot to be similar at all.
    """
    members = members.join(settle(members.groupBy("band").agg(F.count(F.lit(1)).alias("size"))), "band")
    weights = settle(members.groupBy("set_id").agg(F.sum("size").alias("weight")))
    members = settle(members.join(weights, "set_id"))
    pivots = members.groupBy("band").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("pivot"))
    members = settle(members.join(settle(pivots), "band").drop("weight"))
    pair = F.greatest("set_id", "pivot").alias("a"), F.least("set_id", "pivot").alias("b")
    roots = components(settle(_verified(settle(members.where("set_id <> pivot").select(*pair).distinct()), sets, percent)))

    of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    members = members.join(of("set_id"), "set_id", "left").join(of("pivot"), "pivot", "left")
    own, middle = F.coalesce("root_set_id", "set_id"), F.coalesce("root_pivot", "pivot")
    members = settle(members.select("band", "size", "pivot", "set_id", own.alias("root"), (own != middle).alias("apart")))
    split = settle(members.where("apart and size > 2").select("band").distinct())
    members = settle(members.where("set_id <> pivot").join(split, "band", "left_semi"))
    small = members.where(F.col("size") <= few).select("band", "set_id", "root")
    x, y = small.alias("x"), small.alias("y")
    close = x.join(y, "band").where("x.set_id > y.set_id and x.root <> y.root")
    close = close.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    large = settle(members.where(F.col("size") > few).select("pivot", "set_id", "root", "apart").distinct())
    pairs = settle(close.union(_pairs_by_difference(large, sets, percent)).distinct())

    links = _verified(pairs, sets, percent).join(of("a"), "a", "left").join(of("b"), "b", "left")
    above = components(settle(links.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))))
    top = above.select(F.col("node").alias("root"), F.col("root").alias("top"))
    moved = roots.join(top, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return settle(moved.union(above).distinct())


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 36, rows: int = 6
) -> DataFrame:
    """The component of similar documents that each row of ``docs`` belongs to.

    Reads ``doc_id`` and ``text``. Two documents are linked if the Jaccard similarity of their
    sets of ``shingle_words``-word shingles, A-Z lowered, is at least ``percent`` hundredths.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` that links reach)
    and ``kept`` (whether the row has that id). Null, empty and wordless texts have no shingles
    and are linked with nothing. Rows with equal sets are always linked. A null ``doc_id`` is a
    component's id only if the component has no other. An empty table gives no rows.

    A pair at the threshold of 80 misses all bands with a chance of (1 - 0.8**6)**36, about 2
    in 100,000, and documents connected through others need not share a band.
    """
    signed = settle(_signed(docs, shingle_words, bands, rows))
    members = signed.where("set_id is not null").select("set_id", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    groups = settle(groups.where("low < high").select("band"))
    members = settle(members.join(groups, "band", "left_semi").distinct())
    least = settle(signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least")))
    wanted = least.join(members.select("set_id").distinct(), "set_id", "left_semi").select(F.col("least").alias("doc_id"))
    sets = _whole_sets(rows_with_ids(docs.select("doc_id", "text"), wanted), shingle_words)
    roots = _linked_sets(members, settle(sets.dropDuplicates(["set_id"])), percent)

    top = F.coalesce("root", "set_id").alias("root")
    placed = settle(least.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "least", top))
    ids = settle(placed.groupBy("root").agg(F.min("least").alias("component_id")))
    ids = settle(placed.join(ids, "root").select("set_id", "component_id"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signed.drop("bands")
        .join(ids, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the document of the least ``doc_id`` of each component, columns unchanged.

    A ``doc_id`` that several rows carry stays with all of them if one of them is kept. The ids to
    drop are far fewer than the others, so the texts need no shuffle while Spark can broadcast them.
    """
    found = near_duplicates(docs, **options).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return rows_with_ids(docs, settle(found.where("not kept").select("doc_id")), "left_anti")
