"""Landing-zone file bookkeeping: manifests, per-file row counts, ledgers and headers.

``feed_files`` is the manifest of landed files (one row per path). Snapshot rows name their
file by folder and base name; ``snapshot_path`` rebuilds the full path under a landing root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import capture_time, normalized_header, trading_day
from quotelake.operators.feed_cleaning import LISTING_FILE_PREFIX, is_listing_file

INTRADAY, DAILY = "intraday", "daily"


def snapshot_path(root: str, directory: Column | str = "directory", file_name: Column | str = "file_name") -> Column:
    """Full path of a snapshot file: ``<root>/<directory>/<file_name>``."""
    d = F.col(directory) if isinstance(directory, str) else directory
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.concat(F.lit(root.rstrip("/") + "/"), d, F.lit("/"), f)


def feed(feed_files: DataFrame, name: str) -> DataFrame:
    return feed_files.where(F.col("feed") == F.lit(name))


def snapshot_manifest(feed_files: DataFrame) -> DataFrame:
    """Every landed snapshot file: ``path, directory, file_name``, unfiltered."""
    return feed(feed_files, INTRADAY).select("path", "directory", "file_name")


def snapshot_timestamps(feed_files: DataFrame) -> DataFrame:
    """``path, file_name, date``: each snapshot file's capture time from its base name."""
    return feed(feed_files, INTRADAY).select("path", "file_name", capture_time("file_name").alias("date"))


def listing_dates(feed_files: DataFrame) -> DataFrame:
    """``file_name, date``: each listing file's trading day (midnight) from its name."""
    return feed(feed_files, DAILY).select("file_name", trading_day("file_name").alias("date"))


def normalize_headers(feed_files: DataFrame) -> DataFrame:
    """One row per header field of each listing file: ``file_name, position, raw, column``.

    The header line is split on tabs; ``column`` is the field trimmed, lower-cased and with
    each space replaced by ``_``.
    """
    fields = feed(feed_files, DAILY).where(F.col("header").isNotNull()).select(
        "file_name", F.posexplode(F.split(F.col("header"), "\t")).alias("pos", "raw")
    )
    return fields.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw",
        normalized_header("raw").alias("column"),
    )


def feed_file_counts(feed_files: DataFrame) -> DataFrame:
    """Files per (feed, directory), plus a per-feed total row with a null directory."""
    per_dir = feed_files.groupBy("feed", "directory").agg(F.count(F.lit(1)).alias("files"))
    totals = per_dir.groupBy("feed").agg(F.sum("files").cast("long").alias("files")).select(
        "feed", F.lit(None).cast("string").alias("directory"), "files"
    )
    return per_dir.unionByName(totals)


def snapshot_rows_per_path(snapshots: DataFrame, root: str) -> DataFrame:
    """``path, rows``: snapshot rows per file; aggregated before any join."""
    return snapshots.groupBy("directory", "file_name").agg(F.count(F.lit(1)).alias("rows")).select(
        snapshot_path(root).alias("path"), "rows"
    )


def with_row_counts(files: DataFrame, snapshots: DataFrame, root: str) -> DataFrame:
    counts = snapshot_rows_per_path(snapshots, root)
    return files.join(counts, "path", "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0).cast("long")))


def file_limit(feed_files: DataFrame, snapshots: DataFrame, n: int, root: str) -> DataFrame:
    """The first ``n`` snapshot files in path order, with their row counts.

    Listed files count toward ``n`` whether or not they hold rows.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    first = snapshot_manifest(feed_files).select("path").orderBy("path").limit(n)
    return with_row_counts(first, snapshots, root).select("path", "rows")


def pending_snapshot_files(feed_files: DataFrame, ledger: DataFrame, snapshots: DataFrame, root: str) -> DataFrame:
    """Snapshot files the ledger does not list, with their row counts.

    Ledger names absent from the manifest are ignored. An anti join against the ledger's
    distinct names, so a repeated ledger entry cannot multiply rows.
    """
    loaded = ledger.select(F.col("name").alias("path")).distinct()
    pending = snapshot_manifest(feed_files).join(loaded, "path", "left_anti")
    return with_row_counts(pending, snapshots, root).select("path", "directory", "file_name", "rows")


UNSUPPORTED, UNREADABLE, LOADED = "unsupported", "unreadable", "loaded"


def tolerant_listing_scan(feed_files: DataFrame, listings: DataFrame) -> DataFrame:
    """Status of every listing-named file: ``file_name, status, rows``.

    ``unsupported`` when the extension is not ``.csv``/``.xlsx`` (any case), ``unreadable``
    when no header could be read, else ``loaded`` with its row count. Files not named
    ``Euronext_Equities_*`` are not listing files and are not reported.
    """
    files = feed(feed_files, DAILY).where(F.col("file_name").startswith(LISTING_FILE_PREFIX))
    status = (
        F.when(~is_listing_file(F.col("file_name")), F.lit(UNSUPPORTED))
        .when(F.col("header").isNull(), F.lit(UNREADABLE))
        .otherwise(F.lit(LOADED))
    )
    counts = listings.groupBy("file_name").agg(F.count(F.lit(1)).alias("__rows"))
    return (
        files.select("file_name", status.alias("status"))
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "status",
            F.when(F.col("status") == F.lit(LOADED), F.coalesce(F.col("__rows"), F.lit(0).cast("long")))
            .otherwise(F.lit(0).cast("long"))
            .alias("rows"),
        )
    )


def listing_scan_rejects(scan_status: DataFrame) -> DataFrame:
    """The skipped files of a tolerant scan (``status != 'loaded'``)."""
    return scan_status.where(F.col("status") != F.lit(LOADED)).select("file_name", "status")


def _month_number(ts: Column) -> Column:
    return F.year(ts) * F.lit(12) + F.month(ts)


def late_snapshot_files(feed_files: DataFrame) -> DataFrame:
    """Snapshot files landed in a folder of a later month than their capture time.

    ``path, directory, file_name, date, months_late``: the folder is read as ``YYYY-MM``;
    files whose name has no valid capture time, or whose folder is not a month, are left out.
    """
    captured = snapshot_timestamps(feed_files).join(
        snapshot_manifest(feed_files).select("path", "directory"), "path"
    )
    folder = F.try_to_timestamp(F.concat(F.col("directory"), F.lit("-01")), F.lit("yyyy-MM-dd"))
    late = (_month_number(folder) - _month_number(F.col("date"))).cast("long")
    return (
        captured.withColumn("months_late", late)
        .where(F.col("months_late") > 0)
        .select("path", "directory", "file_name", "date", "months_late")
    )


def copied_snapshot_files(feed_files: DataFrame) -> DataFrame:
    """Snapshot file names landed in more than one folder: ``file_name, copies, folders``.

    A load counts each copy as its own file, so these are the captures whose ticks repeat.
    ``folders`` lists the folder of each copy in order, separated by ``', '``.
    """
    return (
        snapshot_manifest(feed_files)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_join(F.array_sort(F.collect_list("directory")), ", ").alias("folders"),
        )
        .where(F.col("copies") > 1)
    )
