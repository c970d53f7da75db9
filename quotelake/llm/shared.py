"""Arrow helpers and small joins shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def rows_with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``docs`` whose ``doc_id`` is (or, with ``left_anti``, is not) in column ``doc_id`` of ``ids``.

    Nulls match nulls, and no other column of ``docs`` matters.
    """
    wanted = ids.select(F.col("doc_id").alias("wanted_id")).distinct()
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), how)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A string column with nulls read as empty texts."""
    return pc.fill_null(batch.column(name), "")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Cut a batch into runs of rows of about ``max_bytes`` of text; a longer row stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > max_bytes:
            yield batch.slice(first, row - first)
            first, size = row, 0
        size += length
    if first < batch.num_rows:
        yield batch.slice(first)
