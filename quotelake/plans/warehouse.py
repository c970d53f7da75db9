"""The Parquet warehouse: table writes, the month/company layout, loads and SQL.

Tables live under one warehouse folder:

- ``markets``, ``companies``: plain Parquet tables.
- ``stocks``, ``daystocks``: ``load=<batch>/month=<YYYY-MM>/`` partitions, files sorted by
  company then date, so company and date-range reads prune folders and row groups.
- ``loaded_files``: the ledger of snapshot files already loaded, ``name, batch_id, loaded_at``.

``quotelake.plans.bar_loads`` keeps the daily bars up to date from listing files as they land.

Each tick batch owns its ``load=<batch>`` folder and is written with overwrite before the
ledger records it, so a load that stops part way and is run again rewrites the same batch
instead of appending it twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from quotelake.operators.audit import Audit
from quotelake.operators.files import snapshot_manifest, snapshot_path
from quotelake.operators.series import select_range
from quotelake.plans.feeds import clean_listings, clean_snapshots
from quotelake.plans.model import build_companies, build_daystocks, build_stocks, new_companies
from quotelake.schemas import COMPANIES, DAYSTOCKS, LOADED_FILES, LOADED_LISTINGS, MARKETS, STOCKS
from quotelake.sources.landing import landed_files, read_listing_files, read_snapshot_files
from quotelake.sources.markets import market_dimension
from quotelake.sources.raw_files import DECODED, decode_raw_files, feed_rows, skipped_files

WRITE_MODES = {"append", "overwrite", "error", "errorifexists", "ignore"}
FACT_TABLES = {"stocks": STOCKS, "daystocks": DAYSTOCKS}
DIMENSION_TABLES = {"markets": MARKETS, "companies": COMPANIES}
WAREHOUSE_TABLES = ["markets", "companies", "daystocks", "stocks"]
# Company refreshes own the tick folders below this number, one for each greatest company id.
REFRESH_LOADS = -(1 << 40)
# Month of rows without a date, in the ledger of bar loads; it comes after all others.
UNDATED = "undated"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint directory (shared cluster storage)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for scratch tables")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_write(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` to the Parquet table at ``path``, matching columns by name.

    ``append`` (default) adds rows, ``overwrite`` replaces the table, ``error`` fails if the
    table exists and leaves it untouched. When appending to an existing table the frame's
    columns are selected in the table's order, so column order never shifts values.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    if mode == "append" and table_exists(spark, path):
        existing = spark.read.parquet(path).schema
        missing = [f.name for f in existing.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"frame lacks columns of {path}: {missing}")
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in existing.fields])
    df.write.mode(mode).parquet(path)


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``month`` = ``YYYY-MM`` of the date (null when the date is null)."""
    return df.withColumn("month", F.date_format(F.col(date_col), "yyyy-MM"))


def partitioned_write(df: DataFrame, path: str, mode: str = "overwrite", key: str = "cid") -> None:
    """Write a fact table partitioned by month, files sorted by company (``key``) then date.

    Rows are rebalanced on ``month``: a hash exchange whose partitions adaptive execution
    coalesces when small and splits when skewed, so a month (or a company) holding a large
    share of the rows is written by several tasks. Within each task rows are sorted by
    (month, cid, date), so every file holds sorted runs and Parquet min/max statistics skip row
    groups on company and date filters. Unlike a range repartition this needs no sampling pass
    over the input.
    """
    laid = with_month(df).hint("rebalance", "month").sortWithinPartitions("month", key, "date")
    laid.write.mode(mode).partitionBy("month").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, extra: list[str] | None = None) -> DataFrame:
    """Read a month-partitioned fact table with its declared schema plus ``month``."""
    fields = list(schema.fields) + [StructField("month", StringType(), True)]
    for name in extra or []:
        fields.append(StructField(name, LongType(), True))
    return spark.read.schema(StructType(fields)).parquet(path)


class Warehouse:
    """The warehouse folder and its tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/load={batch_id}"

    def facts(self, table: str) -> DataFrame:
        """A fact table with its ``month`` and ``load`` partition columns, for pruned reads.

        Where bar loads keep the daily bars, each month is read from the load that wrote it last.
        """
        rows = read_partitioned(self.spark, self.path(table), FACT_TABLES[table], extra=["load"])
        if table == "daystocks" and table_exists(self.spark, self.path("loaded_listings")):
            months = self.read("loaded_listings").where("month is not null").groupBy("month").agg(F.max("load").alias("load"))
            # One row for each calendar month, so Spark can prune the folders of older loads.
            latest = F.broadcast(months.select(F.col("month").alias("latest_month"), F.col("load").alias("latest_load")))
            written = F.coalesce(rows["month"], F.lit(UNDATED))
            rows = rows.join(latest, (written == latest["latest_month"]) & (rows["load"] == latest["latest_load"]), "left_semi")
        return rows

    def read(self, table: str) -> DataFrame:
        if table in FACT_TABLES:
            return self.facts(table).select(*FACT_TABLES[table].fieldNames())
        if table == "loaded_listings":
            return self.spark.read.schema(LOADED_LISTINGS).parquet(self.path(table))
        if table == "loaded_files":
            return self.spark.read.schema(LOADED_FILES).parquet(self.path(table))
        return self.spark.read.schema(DIMENSION_TABLES[table]).parquet(self.path(table))

    def store(self, tables: dict[str, DataFrame]) -> None:
        """Write given tables as they are, the fact tables as batch 0."""
        for name, df in tables.items():
            if name in FACT_TABLES:
                partitioned_write(df, self.batch_path(name, 0))
            else:
                table_write(df, self.path(name), mode="overwrite")

    def reset(self) -> None:
        """Replace the four warehouse tables and the ledger with empty typed tables.

        Fact tables are replaced as a whole, so batches of earlier incremental loads go too.
        """
        for table, schema in {**DIMENSION_TABLES, **FACT_TABLES, "loaded_files": LOADED_FILES}.items():
            empty = self.spark.createDataFrame([], schema)
            if table in FACT_TABLES:
                partitioned_write(empty, self.path(table), mode="overwrite")
            else:
                table_write(empty, self.path(table), mode="overwrite")

    def row_counts(self) -> DataFrame:
        rows = [(t, self.read(t).count()) for t in WAREHOUSE_TABLES]
        return self.spark.createDataFrame(rows, "table string, rows long")

    def register_views(self) -> None:
        for t in WAREHOUSE_TABLES:
            self.read(t).createOrReplaceTempView(t)

    def next_batch_id(self) -> int:
        if not table_exists(self.spark, self.path("loaded_files")):
            return 0
        latest = self.read("loaded_files").agg(F.max("batch_id")).first()[0]
        return 0 if latest is None else int(latest) + 1

    def record_loaded(self, paths: DataFrame, batch_id: int) -> None:
        """Append ledger rows ``name, batch_id, loaded_at`` for the given ``path`` rows.

        They are one file, so a stop during the write leaves all of them or none.
        """
        entries = paths.select(
            F.col("path").alias("name"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.localtimestamp().alias("loaded_at"),
        )
        table_write(entries.repartition(1), self.path("loaded_files"), mode="append")


def full_load(
    spark: SparkSession,
    snapshots: DataFrame,
    listings: DataFrame,
    markets: DataFrame,
    warehouse_root: str,
    intraday_root: str,
    loaded_paths: DataFrame | None = None,
) -> DataFrame:
    """Reset the warehouse, then build and write markets, companies, daily bars and ticks.

    Companies are built from every landed file and written first; bars and ticks are then
    keyed against the written table, so ids are read once and stay fixed. Every snapshot file
    is recorded in the ledger as batch 0 (``loaded_paths``, a ``path`` column, when given;
    otherwise the paths rebuilt from the rows under ``intraday_root``). Returns
    ``table, rows`` after the load; the number of unmatched snapshot rows is logged. Running it
    twice gives the same tables.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.reset()
    snaps = clean_snapshots(snapshots)
    # Cleaned listings feed both the company dimension and the daily bars; their cleaning
    # shuffles, so it is kept (memory, then executor disk) for the two writes that use it.
    lists = clean_listings(listings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table_write(market_dimension(spark, markets), wh.path("markets"), mode="overwrite")
        table_write(build_companies(snaps, lists, markets), wh.path("companies"), mode="overwrite")
        companies = wh.read("companies")
        partitioned_write(build_daystocks(lists, companies), wh.batch_path("daystocks", 0))
    finally:
        lists.unpersist()
    audit = Audit("full_load.stocks")
    partitioned_write(build_stocks(snaps, companies, audit), wh.batch_path("stocks", 0))
    if loaded_paths is None:
        loaded_paths = snapshots.select(snapshot_path(intraday_root).alias("path")).distinct()
    wh.record_loaded(loaded_paths.select("path"), 0)
    return wh.row_counts()


def full_load_from_landing(
    spark: SparkSession,
    snapshot_root: str,
    listing_root: str,
    markets: DataFrame,
    warehouse_root: str,
    trusted: bool = False,
) -> DataFrame:
    """``full_load`` straight from landed files: snapshot pickles and TSV/XLSX listings.

    Files that cannot be read are skipped and written to ``<warehouse>/rejects`` as
    ``path, reason``; the others load. ``trusted`` must be set because snapshot pickles run code
    when loaded. The ledger records the landed snapshot paths.
    """
    manifest = landed_files(spark, snapshot_root)
    snapshots, snapshot_rejects = read_snapshot_files(manifest, trusted=trusted)
    listings, listing_rejects = read_listing_files(spark, listing_root)
    snapshot_rejects.unionByName(listing_rejects).write.mode("overwrite").parquet(f"{warehouse_root.rstrip('/')}/rejects")
    return full_load(
        spark, snapshots, listings, markets, warehouse_root, snapshot_root, loaded_paths=manifest.select("path")
    )


def incremental_tick_load(
    spark: SparkSession,
    snapshots: DataFrame,
    feed_files: DataFrame,
    warehouse_root: str,
    intraday_root: str,
) -> DataFrame:
    """Append ticks from snapshot files the ledger does not list; returns the appended ticks.

    New files are manifest paths absent from the ledger. Their rows are cleaned and keyed by
    the stored company dimension (ids are never rebuilt), written as batch ``max(batch_id)+1``
    with overwrite, and only then added to the ledger. A rerun after a stop anywhere either
    finds nothing new or rewrites the same batch folder, so nothing is appended twice and
    nothing is lost. Rows whose name matches no company are counted in the log.
    """
    wh = Warehouse(spark, warehouse_root)
    batch_id = wh.next_batch_id()
    ledger = wh.read("loaded_files").select(F.col("name").alias("path")).distinct()
    new_files = snapshot_manifest(feed_files).join(ledger, "path", "left_anti")
    # The landing folders holding new files (a short list) bound the scan: on a table
    # partitioned by folder this prunes whole folders, on sorted files it skips row groups.
    folders = [r.directory for r in new_files.select("directory").distinct().collect()]
    candidates = snapshots.where(F.col("directory").isin(folders) if folders else F.lit(False))
    on = (
        (candidates["directory"] == new_files["directory"])
        & (candidates["file_name"] == new_files["file_name"])
        & (snapshot_path(intraday_root, candidates["directory"], candidates["file_name"]) == new_files["path"])
    )
    rows = candidates.join(new_files, on, "left_semi")
    ticks = build_stocks(clean_snapshots(rows), wh.read("companies"), Audit("incremental_tick_load"))
    target = wh.batch_path("stocks", batch_id)
    partitioned_write(ticks, target)
    wh.record_loaded(new_files.select("path"), batch_id)
    return read_partitioned(spark, target, STOCKS).select(*STOCKS.fieldNames())


def company_refresh(
    spark: SparkSession,
    snapshots: DataFrame,
    listings: DataFrame,
    markets: DataFrame,
    warehouse_root: str,
    intraday_root: str,
) -> DataFrame:
    """Add the feeds' new companies to the stored dimension, with the ticks that it lacked.

    Earlier loads dropped the rows of these companies, so the ticks come from snapshot files that
    the ledger lists; other files are left to the next load. Returns the ticks appended.

    Ticks are written first, to a folder named after the greatest stored company id, and the new
    companies last, as one file. A run that stops before that is repeated from the same state and
    replaces the same folder; afterwards no company is new any more.
    """
    wh = Warehouse(spark, warehouse_root)
    stored = wh.read("companies")
    staged = scratch_folder(spark, "new-companies")
    new_companies(stored, clean_snapshots(snapshots), clean_listings(listings), markets).write.parquet(staged)
    new = spark.read.schema(COMPANIES).parquet(staged)
    if new.isEmpty():
        return spark.createDataFrame([], STOCKS)
    names = new.select("name").distinct()
    loaded = wh.read("loaded_files").select(F.col("name").alias("path")).distinct()
    rows = snapshots.join(names, "name", "left_semi").withColumn("path", snapshot_path(intraday_root))
    ticks = build_stocks(clean_snapshots(rows.join(loaded, "path", "left_semi")), new)
    last = stored.agg(F.max("id")).first()[0]
    target = wh.batch_path("stocks", REFRESH_LOADS - (0 if last is None else last + 1))
    partitioned_write(ticks, target)
    table_write(new.repartition(1), wh.path("companies"))
    return read_partitioned(spark, target, STOCKS).select(*STOCKS.fieldNames())


def landed_tick_load(
    spark: SparkSession, raw_files: DataFrame, warehouse_root: str, intraday_root: str, trusted: bool = False
) -> DataFrame:
    """Append ticks from landed snapshot files kept as bytes (``path, content``).

    Only files that the ledger does not list are decoded, once, into a scratch table. Files
    that cannot be read are written with their reason to ``skipped_files`` in the warehouse and
    stay out of the ledger, so the next run tries them again. Otherwise as
    ``incremental_tick_load``.
    """
    wh = Warehouse(spark, warehouse_root)
    ledger = wh.read("loaded_files").select(F.col("name").alias("path"))
    pending = raw_files.where(F.col("path").startswith(intraday_root.rstrip("/") + "/")).join(ledger, "path", "left_anti")
    scratch = scratch_folder(spark, "landed")
    decode_raw_files(pending, trusted).write.parquet(scratch)
    decoded = spark.read.schema(DECODED).parquet(scratch)
    skipped_files(decoded).write.mode("overwrite").parquet(wh.path("skipped_files"))
    rows = feed_rows(decoded).select("directory", "file_name", "symbol", "name", "last", F.col("snapshot_volume").alias("volume"))
    manifest = decoded.where("kind = 'read'").select("feed", "path", "directory", "file_name")
    return incremental_tick_load(spark, rows, manifest, warehouse_root, intraday_root)


def warehouse_series(spark: SparkSession, warehouse_root: str, ids, start: str, end: str) -> DataFrame:
    """Tick and daily prices of companies from a written warehouse, in time order.

    Returns ``series`` (``tick`` or ``daily``), ``date, cid, value, mean, std``; a daily value is
    the close. All load batches count, and only the months from ``start`` to ``end`` are read.
    """
    wh = Warehouse(spark, warehouse_root)
    ticks = select_range(wh.facts("stocks"), ids, start, end)
    bars = select_range(wh.facts("daystocks"), ids, start, end)
    daily = bars.select(F.lit("daily").alias("series"), "date", "cid", F.col("close").alias("value"), "mean", "std")
    none = F.lit(None).cast("double")
    series = ticks.select(F.lit("tick").alias("series"), "date", "cid", "value", none.alias("mean"), none.alias("std"))
    return series.unionByName(daily).orderBy("date")


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str) -> DataFrame:
    """Run a user's SQL over the given tables, registered as temporary views by name.

    Errors are raised, not turned into empty results.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def parameterized_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str, args: dict) -> DataFrame:
    """Run SQL with named ``:markers`` bound to ``args`` instead of interpolated text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args)
