"""Readers for raw landed files: snapshot pickles and listing TSV / XLSX files.

The landing zone holds one file per snapshot capture (``<root>/<folder>/<file>``, a pickled
pandas frame whose capture time is only in the file name) and one file per listing day
(tab-separated text or a spreadsheet, with headers that drift between layouts).

- Files are listed with Spark's ``binaryFile`` source selecting no content.
- Snapshot pickles are decoded on executors with ``mapInPandas`` over the file list. Pickle
  runs code when loaded, so decoding requires ``trusted=True``.
- TSV listings are grouped by header line and each group is read with Spark's CSV reader, then
  aligned by normalised column name; one read over reordered headers would swap values.
- Spreadsheets are decoded on executors (first sheet, shared and inline strings) with the
  standard ``zipfile`` and XML modules.
- A file with an unsupported extension or a decoding error becomes a reject row
  ``(path, reason)`` and the others still load.

Executors open snapshot files by path (Hadoop paths cannot hold the colons of their names):
local and mounted paths directly, other storage schemes through Arrow's file systems.
Spreadsheets are read through Spark's ``binaryFile`` source.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotelake.schemas import LISTING_COLUMNS, LISTINGS, SNAPSHOTS

# Ship the executor-side decoders by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REJECTS = StructType([StructField("path", StringType()), StructField("reason", StringType())])
_DECODED_SNAPSHOTS = StructType(list(SNAPSHOTS.fields) + [StructField("__error", StringType())])
_DECODED_LISTINGS = StructType(
    [StructField("path", StringType())] + list(LISTINGS.fields) + [StructField("__error", StringType())]
)


def _local_path(path: str) -> str:
    return unquote(path[len("file:"):]) if path.startswith("file:") else path


def _open_landed(path: str):
    """Open a landed file for reading: local and mounted paths directly, other schemes
    (``s3://``, ``hdfs://``, ...) through Arrow's file systems."""
    if path.startswith("file:") or "://" not in path:
        return open(_local_path(path), "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def _base_name(path_col):
    return F.element_at(F.split(path_col, "/"), -1)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively): ``path, directory, file_name, size_bytes, modified``.

    Only the listing is read, never the content. ``directory`` is the parent folder's name.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    parts = F.split(F.col("path"), "/")
    return listing.select(
        "path",
        F.element_at(parts, -2).alias("directory"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


# ---------------------------------------------------------------------------------------------
# Snapshot pickles
# ---------------------------------------------------------------------------------------------


def _decode_snapshot_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pickle

    columns = [f.name for f in SNAPSHOTS.fields]
    for files in batches:
        for path, directory, file_name in zip(files["path"], files["directory"], files["file_name"]):
            try:
                with _open_landed(path) as handle:
                    frame = pickle.load(handle)
                frame = frame.reset_index(drop=True)
                out = pd.DataFrame(
                    {
                        "directory": directory,
                        "file_name": file_name,
                        "symbol": frame["symbol"].astype("string") if "symbol" in frame else None,
                        "name": frame["name"].astype("string") if "name" in frame else None,
                        "last": frame["last"].map(lambda v: None if v is None else str(v)) if "last" in frame else None,
                        "volume": pd.to_numeric(frame["volume"], errors="coerce") if "volume" in frame else None,
                    },
                    columns=columns,
                )
                out["__error"] = None
                yield out
            except Exception as exc:  # one bad file must not stop the load
                yield pd.DataFrame([{**{c: None for c in columns}, "directory": directory, "file_name": file_name, "__error": f"{type(exc).__name__}: {exc}"}])


def read_snapshot_files(manifest: DataFrame, trusted: bool = False, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode pickled snapshot files listed in ``manifest`` (``path, directory, file_name``).

    Returns ``(rows, rejects)``: rows in the snapshot table's shape, and ``path, reason`` for
    files that failed to decode. The file list is spread over ``partitions`` tasks so files
    are decoded in parallel. Pickle executes code when loaded: pass ``trusted=True`` only for
    files from a trusted writer.
    """
    if not trusted:
        raise ValueError("snapshot pickles run code when loaded; pass trusted=True for trusted files")
    spark = manifest.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    decoded = manifest.select("path", "directory", "file_name").repartition(n).mapInPandas(
        _decode_snapshot_files, _DECODED_SNAPSHOTS
    )
    rows = decoded.where(F.col("__error").isNull()).drop("__error")
    rejects = decoded.where(F.col("__error").isNotNull()).select(
        F.concat_ws("/", "directory", "file_name").alias("path"), F.col("__error").alias("reason")
    )
    return rows, rejects


# ---------------------------------------------------------------------------------------------
# Listing files
# ---------------------------------------------------------------------------------------------

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _header_name(text: str) -> str:
    return re.sub(r"^[\s ]+|[\s ]+$", "", text).lower().replace(" ", "_")


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first worksheet of an XLSX file, row by row (skipped cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            for item in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in item.iter(f"{{{_NS['m']}}}t")))
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in names:
            rid = first.get(f"{{{_REL_NS}}}id")
            rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
            for rel in rels:
                if rel.get("Id") == rid:
                    ref = rel.get("Target", "")
                    target = ref.lstrip("/") if ref.startswith("/") else "xl/" + ref
        sheet = ElementTree.fromstring(book.read(target))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            match = _CELL_REF.match(cell.get("r", ""))
            col = _column_index(match.group(1)) if match else pos
            kind = cell.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                v = cell.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode_listing_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "file_name"] + LISTING_COLUMNS
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            file_name = unquote(path.rsplit("/", 1)[-1])
            try:
                table = first_sheet_rows(bytes(content))
                header = [_header_name(h or "") for h in (table[0] if table else [])]
                records = []
                for line in table[1:]:
                    rec = {c: None for c in columns}
                    rec.update(path=path, file_name=file_name)
                    for name, value in zip(header, line):
                        if name in rec and name not in ("path", "file_name"):
                            rec[name] = value
                    records.append(rec)
                out = pd.DataFrame(records, columns=columns)
                out["__error"] = None
                yield out
            except Exception as exc:  # a corrupt spreadsheet is rejected, the rest still load
                yield pd.DataFrame([{**{c: None for c in columns}, "path": path, "file_name": file_name, "__error": f"{type(exc).__name__}: {exc}"}])


# File-name globs of the two listing formats (extension in any letter case).
CSV_GLOB = "*.[cC][sS][vV]"
XLSX_GLOB = "*.[xX][lL][sS][xX]"


def _landed_with(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )


def read_listing_sheets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode the first sheet of each XLSX listing file under ``root``; ``(rows, rejects)``."""
    files = _landed_with(spark, root, XLSX_GLOB).select("path", "content")
    decoded = files.mapInPandas(_decode_listing_sheets, _DECODED_LISTINGS)
    rows = decoded.where(F.col("__error").isNull()).select(*[f.name for f in LISTINGS.fields])
    rejects = decoded.where(F.col("__error").isNotNull()).select("path", F.col("__error").alias("reason"))
    return rows, rejects


def listing_headers(spark: SparkSession, root: str) -> DataFrame:
    """``path, header``: the first line of each text listing file under ``root``."""
    text = _landed_with(spark, root, CSV_GLOB).select("path", F.decode("content", "UTF-8").alias("text"))
    first = F.substring_index(F.col("text"), "\n", 1)
    return text.select("path", F.regexp_replace(first, "\r$", "").alias("header"))


def read_listing_tsv(spark: SparkSession, headers: DataFrame) -> DataFrame:
    """Read tab-separated listing files, one Spark CSV read per header layout.

    ``headers`` holds ``path, header`` (the raw first line). Files sharing a header line are
    read together with that header's normalised names as an all-text schema; the groups are
    then aligned by column name. The number of layouts is small, so collecting them is cheap.
    """
    layouts: dict[str, list[str]] = {}
    for row in headers.where(F.col("header").isNotNull()).select("path", "header").collect():
        layouts.setdefault(row.header, []).append(row.path)
    frames = []
    for header, paths in layouts.items():
        names = [_header_name(h) for h in header.split("\t")]
        schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(names))])
        raw = spark.read.csv(paths, sep="\t", header=True, schema=schema, encoding="UTF-8")
        renamed = raw.select(
            *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)],
            F.url_decode(_base_name(F.col("_metadata.file_path"))).alias("file_name"),
        )
        present = set(names)
        frames.append(
            renamed.select(
                "file_name",
                *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in LISTING_COLUMNS],
            )
        )
    if not frames:
        return spark.createDataFrame([], LISTINGS)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_listing_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Load every readable listing file under ``root``; returns ``(rows, rejects)``.

    Files ending ``.csv`` (any case) are read as tab-separated text, ``.xlsx`` as spreadsheets;
    any other extension, an empty text file or an undecodable spreadsheet becomes a reject
    ``(path, reason)`` and loading goes on. Files are selected by name globs, so only the
    header layouts of the text files are gathered on the driver.
    """
    lowered = F.lower("file_name")
    unsupported = (
        landed_files(spark, root)
        .where(~(lowered.endswith(".csv") | lowered.endswith(".xlsx")))
        .select("path", F.lit("unsupported extension").alias("reason"))
    )
    headers = listing_headers(spark, root)
    empty = headers.where(F.col("header").isNull() | (F.col("header") == "")).select(
        "path", F.lit("no header line").alias("reason")
    )
    tsv_rows = read_listing_tsv(spark, headers.where(F.col("header") != ""))
    sheet_rows, sheet_rejects = read_listing_sheets(spark, root)
    rows = tsv_rows.unionByName(sheet_rows)
    rejects = unsupported.unionByName(empty).unionByName(sheet_rejects)
    return rows, rejects
