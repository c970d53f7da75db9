"""Landed files kept as bytes in a table (``path, content``), decoded into feed rows.

Snapshot files (under ``/landing/intraday/``) are pickled pandas frames; listing files (under
``/landing/daily/``) are tab-separated text or spreadsheets whose headers drift.
"""

from __future__ import annotations

import csv
import io
import pickle
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quotelake.schemas import LISTING_COLUMNS, LISTING_EXTENSIONS, LISTING_FILE_PREFIX
from quotelake.sources.landing import first_sheet_rows

# Ship the decoders by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_ROWS = StructType(
    [StructField(c, StringType()) for c in ["feed", "directory", "file_name", *LISTING_COLUMNS]]
    + [StructField("snapshot_volume", DoubleType())]
)
# ``kind`` is 'line' for a feed row; every file also has one row that is 'read' or 'skipped'.
DECODED = StructType([StructField(c, StringType()) for c in ("path", "kind", "reason")] + FEED_ROWS.fields)


def _snapshot_lines(content: bytes) -> list[dict]:
    frame = pickle.loads(content)
    columns = {}
    for source, target in (("symbol", "symbol"), ("name", "name"), ("last", "last"), ("volume", "snapshot_volume")):
        read = float if source == "volume" else str
        columns[target] = [None if gone else read(v) for v, gone in zip(frame[source], frame[source].isna())]
    return [dict(zip(columns, line)) for line in zip(*columns.values())]


def _listing_lines(content: bytes, file_name: str) -> list[dict]:
    if file_name.lower().endswith(".xlsx"):
        table = first_sheet_rows(content)
    else:
        csv.field_size_limit(2**31 - 1)
        table = list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter="\t", strict=True))
    header = [re.sub("[ /]", "_", (h or "").strip().lower()) for h in table[0]] if table else []
    if not set(header) & set(LISTING_COLUMNS):
        raise ValueError("no known column in the header")
    return [{h: v or None for h, v in zip(header, line) if h in LISTING_COLUMNS} for line in table[1:] if line]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = [f.name for f in DECODED.fields[:-1]]
    schema = pa.schema([(name, pa.string()) for name in texts] + [("snapshot_volume", pa.float64())])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path, content = path.as_py(), content.as_py()
            directory, file_name = ["", *path.split("/")][-2:]
            intraday = "/landing/intraday/" in path
            file = {"path": path, "feed": "intraday" if intraday else "daily", "directory": directory, "file_name": file_name}
            lines, reason = [], None
            if not intraday and not (file_name.startswith(LISTING_FILE_PREFIX) and file_name.lower().endswith(LISTING_EXTENSIONS)):
                reason = "not named as a listing file"
            else:
                try:
                    lines = _snapshot_lines(content) if intraday else _listing_lines(content, file_name)
                except Exception as error:  # one bad file must not stop the others
                    reason = f"{type(error).__name__}: {error}"
            state = file | {"kind": "skipped" if reason else "read", "reason": reason}
            yield pa.RecordBatch.from_pylist([state, *(file | {"kind": "line"} | line for line in lines)], schema)


def decode_raw_files(raw_files: DataFrame, trusted: bool = False) -> DataFrame:
    """Decode every file of ``raw_files`` (``path, content``) into rows of ``DECODED``.

    Each line of a file is a row of kind ``line``. Each file also has one row of kind ``read``,
    or ``skipped`` with the reason: another name or extension, or content that cannot be read.
    Headers are matched by name whatever their order, quotes or byte-order mark; empty fields
    and missing values are null. Pickles run code when loaded: pass ``trusted=True`` only for
    files from a trusted writer.
    """
    if not trusted:
        raise ValueError("snapshot pickles run code when loaded; pass trusted=True for trusted files")
    files = raw_files.where("path is not null").select("path", "content")
    return files.repartition("path").mapInArrow(_decode, DECODED)


def feed_rows(decoded: DataFrame) -> DataFrame:
    """The decoded lines, with the columns of both feeds."""
    return decoded.where(F.col("kind") == "line").select(FEED_ROWS.names)


def skipped_files(decoded: DataFrame) -> DataFrame:
    """``path, reason`` of every file that was not read."""
    return decoded.where(F.col("kind") == "skipped").select("path", "reason")
