"""Exact deduplication with counting quotient filters.

Each partition enters 64-bit fingerprints of its texts into filters that store, under the upper
bits of a fingerprint (its quotient), the remaining bits (its remainder) in order with a count.
Filters of different partitions merge without loss by their sorted remainders. Only rows whose
fingerprint has a count above one go on to verification, which compares SHA-256 digests of
every byte of the normalised text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.shared import text_column, unused_name
from quotelake.operators.storage import settle

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FILTER = "section long, quotients binary, runs binary, remainders binary, counts binary"


@dataclass
class QuotientFilter:
    """Fingerprints as runs of ascending remainders under ascending quotients, with counts."""

    quotients: np.ndarray
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, remainder_bits: int) -> QuotientFilter:
        """Enter fingerprints, adding up the counts of equal ones."""
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, counts = fingerprints[order], counts[order]
        first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
        counts = np.add.reduceat(counts, first) if len(first) else counts
        fingerprints = fingerprints[first]
        quotients, runs = np.unique(fingerprints >> np.uint64(remainder_bits), return_counts=True)
        return cls(quotients, runs, fingerprints & np.uint64((1 << remainder_bits) - 1), counts)

    def fingerprints(self, remainder_bits: int) -> np.ndarray:
        return (np.repeat(self.quotients, self.runs) << np.uint64(remainder_bits)) | self.remainders

    @classmethod
    def merged(cls, filters: list[QuotientFilter], remainder_bits: int) -> QuotientFilter:
        return cls.of(
            np.concatenate([f.fingerprints(remainder_bits) for f in filters]),
            np.concatenate([f.counts for f in filters]),
            remainder_bits,
        )


def folded(text: Column) -> Column:
    """Text with A-Z, and no other letter, in lower case; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the normalised text) and ``fingerprint`` for each row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(text_column(batch, "text"), pa.binary())
            digests = [sha256(t.as_py().lower()).digest() for t in texts]
            prints = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
            columns = [pc.cast(batch.column("doc_id"), pa.int64()), pa.array(digests, pa.binary()), pa.array(prints)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, digest binary, fingerprint long")


def repeated_fingerprints(
    prints: DataFrame, section_bits: int, quotient_bits: int = 12, entered: int = 1 << 20
) -> DataFrame:
    """Fingerprints that occur more than once in column ``fingerprint``, by merging filters.

    The upper ``section_bits`` of a fingerprint choose the section in which it is merged, the
    next ``quotient_bits`` are its quotient. A task enters ``entered`` fingerprints at a time.
    """
    rest, remainder_bits = 64 - section_bits, 64 - section_bits - quotient_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters(values: list[np.ndarray]) -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(values), return_counts=True)
            sections, starts = np.unique(found >> np.uint64(rest), return_index=True)
            rows = []
            for section, a, b in zip(sections.tolist(), starts, [*starts[1:], len(found)]):
                f = QuotientFilter.of(found[a:b] & np.uint64((1 << rest) - 1), counts[a:b], remainder_bits)
                rows.append((section, *(x.tobytes() for x in (f.quotients, f.runs, f.remainders, f.counts))))
            names = [c.split()[0] for c in _FILTER.split(", ")]
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, waiting)) >= entered:
                yield filters(waiting)
                waiting = []
        if sum(map(len, waiting)):
            yield filters(waiting)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [
            QuotientFilter(*(np.frombuffer(v, t) for v, t in zip(r, (np.uint64, np.int64, np.uint64, np.int64))))
            for r in rows[["quotients", "runs", "remainders", "counts"]].itertuples(index=False)
        ]
        whole = QuotientFilter.merged(parts, remainder_bits)
        lower = whole.fingerprints(remainder_bits)[whole.counts > 1]
        return pd.DataFrame({"fingerprint": (lower | np.uint64(int(rows["section"].iloc[0]) << rest)).view(np.int64)})

    filters = prints.select("fingerprint").mapInArrow(build, _FILTER)
    return filters.groupBy("section").applyInPandas(merge, "fingerprint long")


def exact_copies(docs: DataFrame, rows_per_section: int = 1 << 17) -> DataFrame:
    """For every row of ``docs``, its group of equal texts and the row of the group that stays.

    Reads ``doc_id`` and ``text``; texts are equal when they are identical after lower-casing
    A-Z, and a null text is an empty one. Returns ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``digest``. Exactly one row of each
    group is kept, also when rows repeat with the same ``doc_id``; a null ``doc_id`` comes
    before all others. An empty table gives no rows.
    """
    digests = settle(text_digests(docs).withColumn("row", F.monotonically_increasing_id()))
    section_bits = max(5, (digests.count() // rows_per_section).bit_length())
    repeated = repeated_fingerprints(digests, section_bits)
    groups = settle(
        digests.join(repeated, "fingerprint", "left_semi")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
    )
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "digest",
    )


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = exact_copies(docs, **options).where("kept").select("doc_id", "digest")
    own, place = unused_name(docs, "own_digest"), unused_name(docs, "place")
    keyed = docs.withColumn(own, F.unhex(F.sha2(folded(F.col("text")).cast("binary"), 256)))
    same = (keyed[own] == kept["digest"]) & keyed["doc_id"].eqNullSafe(kept["doc_id"])
    # Rows that repeat with the same id and text are in one partition after the join.
    first = F.row_number().over(Window.partitionBy(own, "doc_id").orderBy(F.lit(0)))
    return keyed.join(kept, same, "left_semi").withColumn(place, first).where(F.col(place) == 1).select(*docs.columns)
