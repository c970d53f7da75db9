"""Jobs over a folder of landing and warehouse tables.

Each job takes a ``SparkSession`` and the folder holding ``<table>.parquet`` files, reads the
tables it needs with their declared schemas and returns the resulting DataFrame, unevaluated.
Parameters default to the whole data: every company and a date range covering every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import (
    clean_number,
    trading_day,
    decimal_comma_number,
    ends_with_nv,
    is_euro,
    strict_number,
    vendor_prefix,
    vendor_ticker,
)
from quotelake.operators import bars, correlation, files, identities, matching, pair_moments, rolling, series, summary
from quotelake.operators.audit import Audit
from quotelake.operators.feed_cleaning import (
    coalesce_synonyms as fold_synonyms,
    dedupe_listings as collapse_listings,
    drop_incomplete,
    drop_zero_volume as without_zero_volume,
    next_open_as_close as with_next_open,
)
from quotelake.plans import bar_loads, chart_requests as charts, feeds, model, warehouse
from quotelake.schemas import STOCKS
from quotelake.sources import listings as listing_sources
from quotelake.sources import raw_files
from quotelake.sources import snapshots as snapshot_sources
from quotelake.sources.markets import market_dimension as typed_markets
from quotelake.sources.tables import TableFolder
from quotelake.streaming import ingest, live

# Whole-data defaults: every company and all days that a date can be written for.
ALL_COMPANIES = None
FIRST_DAY = "0001-01-01"
LAST_DAY = "9999-12-31"

# Default landing root of snapshot files in the manifest: a snapshot row of folder d and file
# f belongs to the manifest path <root>/<d>/<f>.
INTRADAY_ROOT = "/landing/intraday"


def _tables(spark: SparkSession, root: str) -> TableFolder:
    return TableFolder(spark, root)


# ---------------------------------------------------------------------------------------------
# Feed cleaning and modelling
# ---------------------------------------------------------------------------------------------


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed intraday quote rows: capture time from the file name, vendor prefix split off, NV
    symbols and zero volumes removed."""
    return feeds.clean_snapshots(_tables(spark, root)("snapshots"))


def clean_listings(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Cleaned listings; rows of files skipped for their name or extension are counted while
    the load runs, and the skipped files are written to ``rejects_path`` (a new scratch folder
    by default)."""
    listings = _tables(spark, root)("listings")
    target = rejects_path or warehouse.scratch_folder(spark, "listing_rejects")
    feeds.listing_rejects(listings).write.mode("errorifexists").parquet(target)
    return feeds.clean_listings(listings, Audit("clean_listings"))


def merged_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot rows of listed names stacked with cleaned listing rows, missing ISINs
    filled by name."""
    t = _tables(spark, root)
    return feeds.merged_feeds(feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot and listing rows stacked, each side's missing columns null."""
    t = _tables(spark, root)
    return feeds.union_feeds(feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")))


def build_companies(spark: SparkSession, root: str) -> DataFrame:
    """The company dimension built from both feeds' identities: matched on symbol and ticker,
    market by prefix, dense ids."""
    t = _tables(spark, root)
    return model.build_companies(
        feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")), t("markets")
    )


def extend_companies(spark: SparkSession, root: str) -> DataFrame:
    """The stored company dimension with all ids kept, plus companies that newly appear in the feeds."""
    t = _tables(spark, root)
    return model.extend_companies(
        t("companies"), feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")), t("markets")
    )


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which ids mean the same company, among the stored companies and the feeds' new ones."""
    return identities.company_groups(extend_companies(spark, root))


def company_name_candidates(spark: SparkSession, root: str, least: float = 0.6) -> DataFrame:
    """Stored companies that the snapshot names without an exact match may mean."""
    t = _tables(spark, root)
    unknown = matching.unmatched_names(feeds.clean_snapshots(t("snapshots")), t("companies"))
    return identities.name_candidates(unknown, t("companies"), least)


def build_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks keyed by company id (matched on exact name, shared names fan out); unmatched rows are
    counted and dropped."""
    t = _tables(spark, root)
    return model.build_stocks(feeds.clean_snapshots(t("snapshots")), t("companies"), Audit("build_stocks"))


def build_daystocks(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars keyed by company id through the ISIN (-1 when unmatched), with midpoint and
    range."""
    t = _tables(spark, root)
    return model.build_daystocks(feeds.clean_listings(t("listings")), t("companies"))


def listed_names_only(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot rows whose company name also appears in the cleaned listings."""
    t = _tables(spark, root)
    return matching.listed_names_only(feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")))


def backfill_isin(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct name of both cleaned feeds with the greatest ISIN listed under it."""
    t = _tables(spark, root)
    snaps, lists = feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings"))
    names = snaps.select("name").unionByName(lists.select("name")).where(F.col("name").isNotNull()).distinct()
    return names.join(matching.isin_by_name(lists), "name", "left").select("name", "isin")


def match_companies(spark: SparkSession, root: str) -> DataFrame:
    """Full outer match of snapshot identities and listing identities on symbol = ticker."""
    t = _tables(spark, root)
    return matching.match_companies(feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")))


def dense_company_ids(spark: SparkSession, root: str) -> DataFrame:
    """Matched identities numbered 0..n-1 in (symbol, snapshot name, prefix, ISIN, listing name)
    order."""
    t = _tables(spark, root)
    matched = matching.match_companies(feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")))
    return matching.dense_company_ids(matched).select(
        "id", "symbol", "snapshot_name", "listing_name", "boursorama", "isin"
    )


def distinct_identities(spark: SparkSession, root: str) -> DataFrame:
    """The distinct company identities each feed carries, labelled by feed."""
    t = _tables(spark, root)
    return matching.distinct_identities(feeds.clean_snapshots(t("snapshots")), feeds.clean_listings(t("listings")))


def first_market_per_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each 3-character vendor prefix with the least market id that has it."""
    return matching.first_market_per_prefix(_tables(spark, root)("markets"))


def assign_market(spark: SparkSession, root: str) -> DataFrame:
    """Each stored company's market id recomputed from its vendor prefix (-1 when none)."""
    t = _tables(spark, root)
    return matching.assign_market(t("companies").select("id", "boursorama"), t("markets"))


def company_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The stored companies with the dimension defaults applied (no PEA, empty sectors, -1 market)."""
    return matching.company_defaults(_tables(spark, root)("companies"))


def ticks_to_companies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned snapshot rows with the ids of every company of the same exact name."""
    t = _tables(spark, root)
    joined = matching.ticks_to_companies(feeds.clean_snapshots(t("snapshots")), t("companies"))
    return joined.select("date", "name", "symbol", "last", "volume", "cid")


def listings_to_companies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listing rows with the ids of every company of the same ISIN, or -1."""
    t = _tables(spark, root)
    joined = matching.listings_to_companies(feeds.clean_listings(t("listings")), t("companies"))
    return joined.select("date", "isin", "ticker", "open", "close", "high", "low", "volume", "cid")


def unmatched_names(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot names that match no company, with row counts and capture-time span."""
    t = _tables(spark, root)
    return matching.unmatched_names(feeds.clean_snapshots(t("snapshots")), t("companies"))


def unmatched_tick_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many cleaned snapshot rows match no company name, and how many do."""
    t = _tables(spark, root)
    return matching.unmatched_tick_audit(feeds.clean_snapshots(t("snapshots")), t("companies"))


# ---------------------------------------------------------------------------------------------
# Single cleaning steps
# ---------------------------------------------------------------------------------------------


def coalesce_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every listing row with synonym headers folded into the canonical listing columns."""
    return fold_synonyms(_tables(spark, root)("listings"))


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing-file rows collapsed when equal in every column but the file name and closing
    timestamp."""
    return collapse_listings(feeds.folded_listings(_tables(spark, root)("listings")))


def next_open_as_close(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated listing rows with close set to the next row's open within the ISIN."""
    deduped = collapse_listings(feeds.folded_listings(_tables(spark, root)("listings")))
    closed = with_next_open(deduped.where(F.col("isin").isNotNull()))
    return closed.select("file_name", "date", "isin", "open", "close")


def pea_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Every listing row flagged PEA-eligible when its upper-cased currency is EUR."""
    folded = fold_synonyms(_tables(spark, root)("listings"))
    return folded.select("file_name", "isin", "currency", is_euro("currency").alias("pea"))


def require_isin(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows that carry an ISIN (banner lines have none)."""
    listings = _tables(spark, root)("listings")
    return listings.where(F.col("isin").isNotNull()).select(
        "file_name", "isin", F.coalesce("company", "company_name", "name").alias("name")
    )


def drop_nv_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows kept by the ``NV`` rule, from both feeds, with the tested symbol text."""
    t = _tables(spark, root)
    snaps = t("snapshots").where(F.col("symbol").isNotNull() & ~ends_with_nv(vendor_ticker("symbol")))
    intraday = snaps.select(F.lit("intraday").alias("feed"), "file_name", "symbol", "name")
    listed = t("listings").select(
        "file_name",
        F.coalesce("ticker", "symbol").alias("symbol"),
        F.coalesce("company", "company_name", "name").alias("name"),
    )
    daily = listed.where(F.col("symbol").isNotNull() & ~ends_with_nv("symbol")).select(
        F.lit("daily").alias("feed"), "file_name", "symbol", "name"
    )
    return intraday.unionByName(daily)


def drop_zero_volume(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows whose volume is not exactly zero."""
    return without_zero_volume(_tables(spark, root)("snapshots"))


def drop_incomplete_bars(spark: SparkSession, root: str, required: list[str] | None = None) -> DataFrame:
    """Stored bars that have every required column (by default close, high and low)."""
    return drop_incomplete(_tables(spark, root)("daystocks"), required or ["close", "high", "low"])


def split_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct vendor symbol cut into its 3-character prefix and the rest."""
    symbols = _tables(spark, root)("snapshots").select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return symbols.select("symbol", vendor_prefix("symbol").alias("prefix"), vendor_ticker("symbol").alias("rest"))


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct snapshot price text read by the free-text number rule."""
    texts = _tables(spark, root)("snapshots").select(F.col("last").alias("text")).distinct()
    return texts.select("text", clean_number("text").alias("value"))


def clean_decimal_comma_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct snapshot price text read as a decimal-comma number."""
    texts = _tables(spark, root)("snapshots").select(F.col("last").alias("text")).distinct()
    return texts.select("text", decimal_comma_number("text").alias("value"))


def dash_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct listing high/low text read strictly, a lone dash as null."""
    folded = fold_synonyms(_tables(spark, root)("listings"))
    texts = folded.select(F.col("high").alias("text")).unionByName(folded.select(F.col("low").alias("text")))
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", strict_number("text").alias("value"))


def bar_midpoint_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars with midpoint and range recomputed from high and low."""
    return rolling.bar_midpoint_range(_tables(spark, root)("daystocks"))


# ---------------------------------------------------------------------------------------------
# Sources and file bookkeeping
# ---------------------------------------------------------------------------------------------


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed snapshot file from the manifest."""
    return files.snapshot_manifest(_tables(spark, root)("feed_files"))


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row stamped with its file's capture time."""
    return snapshot_sources.snapshot_scan(_tables(spark, root)("snapshots"))


def snapshot_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot file's capture time read from its name."""
    return files.snapshot_timestamps(_tables(spark, root)("feed_files"))


def listing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each listing file's trading day read from its name."""
    return files.listing_dates(_tables(spark, root)("feed_files"))


def listing_tsv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the tab-separated listing files."""
    return listing_sources.listing_tsv_scan(_tables(spark, root)("listings"))


def listing_xlsx_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the spreadsheet listing files."""
    return listing_sources.listing_xlsx_scan(_tables(spark, root)("listings"))


def union_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all readable listing files, text and spreadsheet."""
    return listing_sources.union_files(_tables(spark, root)("listings"))


def tolerant_listing_scan(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Status of every listing file; the skipped ones are also written to ``rejects_path``
    (a new scratch folder by default)."""
    t = _tables(spark, root)
    status = files.tolerant_listing_scan(t("feed_files"), t("listings"))
    target = rejects_path or warehouse.scratch_folder(spark, "listing_scan_rejects")
    files.listing_scan_rejects(status).write.mode("errorifexists").parquet(target)
    return status


def raw_landing_decode(spark: SparkSession, root: str, skipped_path: str | None = None) -> DataFrame:
    """Rows of both feeds read from the landed files' own bytes; skipped files are written with
    their reason to ``skipped_path`` (a new scratch folder by default)."""
    scratch = warehouse.scratch_folder(spark, "decoded")
    raw_files.decode_raw_files(_tables(spark, root)("raw_files"), trusted=True).write.parquet(scratch)
    decoded = spark.read.schema(raw_files.DECODED).parquet(scratch)
    target = skipped_path or warehouse.scratch_folder(spark, "skipped_files")
    raw_files.skipped_files(decoded).write.mode("errorifexists").parquet(target)
    return raw_files.feed_rows(decoded)


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each listing file's header fields with their normalised column names."""
    return files.normalize_headers(_tables(spark, root)("feed_files"))


def feed_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed files per feed and folder, with per-feed totals."""
    return files.feed_file_counts(_tables(spark, root)("feed_files"))


def file_limit(spark: SparkSession, root: str, n: int = 1000, intraday_root: str = INTRADAY_ROOT) -> DataFrame:
    """The first n snapshot files in path order, with their row counts."""
    t = _tables(spark, root)
    return files.file_limit(t("feed_files"), t("snapshots"), n, intraday_root)


def pending_snapshot_files(spark: SparkSession, root: str, intraday_root: str = INTRADAY_ROOT) -> DataFrame:
    """Snapshot files not yet in the load ledger, with their row counts."""
    t = _tables(spark, root)
    return files.pending_snapshot_files(t("feed_files"), t("loaded_files"), t("snapshots"), intraday_root)


def late_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files landed in a later month's folder than their capture time."""
    return files.late_snapshot_files(_tables(spark, root)("feed_files"))


def copied_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot file names landed in more than one folder."""
    return files.copied_snapshot_files(_tables(spark, root)("feed_files"))


def market_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The typed market dimension."""
    return typed_markets(spark, _tables(spark, root)("markets"))


# ---------------------------------------------------------------------------------------------
# Series, windows and chart views
# ---------------------------------------------------------------------------------------------


def select_range(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Ticks of the chosen companies between two days (midnight bounds)."""
    return series.select_range(_tables(spark, root)("stocks"), ids, start, end)


def tick_series(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """The chosen companies' tick prices between two days, in time order."""
    return series.tick_series(_tables(spark, root)("stocks"), ids, start, end)


def daily_close_series(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """The chosen companies' daily closes with stored midpoint and range, in time order."""
    return series.daily_close_series(_tables(spark, root)("daystocks"), ids, start, end)


def candlestick_series(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """The chosen companies' daily bars as stored, in time order."""
    return series.candlestick_series(_tables(spark, root)("daystocks"), ids, start, end)


def bollinger_stored(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Daily bands from stored bars: midpoint plus and minus two ranges."""
    return rolling.bollinger_stored(series.select_range(_tables(spark, root)("daystocks"), ids, start, end))


def bollinger_rolling(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """20-row rolling mean, deviation and bands of the chosen companies' ticks in a range."""
    return rolling.bollinger_rolling(series.select_range(_tables(spark, root)("stocks"), ids, start, end))


def bollinger_close_bars(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """20-row rolling bands on the chosen companies' daily closes in a range."""
    return rolling.bollinger_close_bars(series.select_range(_tables(spark, root)("daystocks"), ids, start, end))


def moving_average(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """20-row trailing mean of every company's ticks."""
    return rolling.moving_average(_tables(spark, root)("stocks"), window)


def moving_stddev(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """20-row trailing sample deviation of every company's ticks."""
    return rolling.moving_stddev(_tables(spark, root)("stocks"), window)


def correlation_matrix(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Pearson correlation of every pair of chosen companies over shared capture times."""
    return correlation.correlation_matrix(_tables(spark, root)("stocks"), ids, start, end)


def average_duplicate_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One row per (capture time, company) with the mean price and the row count."""
    return series.average_duplicate_ticks(_tables(spark, root)("stocks"))


def intraday_bars(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Open, high, low, close bars of ``minutes`` from ticks, for ranges too short for daily bars."""
    return bars.intraday_bars(_tables(spark, root)("stocks"), minutes)


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per company and day: what each feed has, and how many ticks lie outside the daily bar."""
    t = _tables(spark, root)
    return bars.feed_reconciliation(t("stocks"), t("daystocks"))


def tick_change_since_close(spark: SparkSession, root: str) -> DataFrame:
    """Every tick with how far the price has moved since the company's last daily close."""
    t = _tables(spark, root)
    return bars.change_since_close(t("stocks"), t("daystocks"))


def monthly_correlation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Correlation of each pair of companies in each month, stored in figures that add up.

    ``pair_moments.over_months`` answers any run of months from the stored rows.
    """
    path = target or warehouse.scratch_folder(spark, "monthly-correlation")
    monthly = pair_moments.monthly_correlation(_tables(spark, root)("stocks"))
    monthly.write.mode("errorifexists").parquet(path)
    return spark.read.schema(monthly.schema).parquet(path)


def price_pivot(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """One row per capture time and one column per company with its mean price."""
    return series.price_pivot(_tables(spark, root)("stocks"), ids, start, end)


def daily_summary(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Lowest low and highest high per bar group of the chosen companies."""
    return summary.daily_summary(_tables(spark, root)("daystocks"), ids, start, end)


def daily_report(spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """The daily summary as text: ISO dates, two-decimal numbers."""
    return summary.daily_report(summary.daily_summary(_tables(spark, root)("daystocks"), ids, start, end))


def zoom_range(
    spark: SparkSession,
    root: str,
    ids=ALL_COMPANIES,
    current_start=FIRST_DAY,
    current_end=LAST_DAY,
    zoom_start: str | None = "0001-01-01 10:15:30.25",
    zoom_end: str | None = "9999-12-31",
) -> DataFrame:
    """Ticks over a zoomed range cut to calendar days, or the current range if a zoom bound is
    missing or invalid."""
    return series.zoom_range(_tables(spark, root)("stocks"), ids, current_start, current_end, zoom_start, zoom_end)


def trailing_period(spark: SparkSession, root: str, ids=ALL_COMPANIES, period: str = "3M") -> DataFrame:
    """The chosen companies' ticks within a trailing week or 1, 3 or 6 months before their latest
    tick, or all."""
    return series.trailing_period(_tables(spark, root)("stocks"), ids, period)


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    """All ticks in time order, null times last."""
    return series.chronological_order(_tables(spark, root)("stocks"))


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    """Companies by name with a 'name-symbol' label."""
    return series.company_directory(_tables(spark, root)("companies"))


def earliest_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The n cleaned snapshot rows with the earliest capture times."""
    return series.earliest_rows(feeds.clean_snapshots(_tables(spark, root)("snapshots")), n)


def name_prefix_search(spark: SparkSession, root: str, prefix: str = "", start=None, end=None) -> DataFrame:
    """Cleaned listing rows whose company name starts with a prefix, optionally within dates."""
    return series.name_prefix_search(feeds.clean_listings(_tables(spark, root)("listings")), prefix, start, end)


def price_view(
    spark: SparkSession, root: str, ids=ALL_COMPANIES, start=FIRST_DAY, end=LAST_DAY, candles: bool = False, bands: bool = True
) -> DataFrame:
    """The whole answer to one chart request: its series with bands, or ticks and correlations.

    ``part`` names what a row belongs to (see ``quotelake.plans.chart_requests``).
    """
    t = _tables(spark, root)
    if ids is None:
        asked = t("stocks").select("cid").union(t("daystocks").select("cid")).distinct()
    else:
        asked = spark.createDataFrame([(i,) for i in ids], "cid long")
    day = lambda d: F.lit(d).cast("date")
    request = asked.select(
        F.lit("chart").alias("request"), "cid", day(start).alias("start"), day(end).alias("end"), F.lit(candles).alias("candles"), F.lit(bands).alias("bands")
    )
    return charts.chart_requests(t("stocks"), t("daystocks"), request)


# Days of the charts that a whole report shows: all years, and one short range.
LONG_SPAN, SHORT_SPAN = ("2019-01-01", "2024-12-31"), ("2024-01-01", "2024-01-05")


def report_requests(companies: DataFrame) -> DataFrame:
    """Charts of each company over both spans, as lines and candles, and of each market's companies."""
    spans = F.array(*(F.struct(F.lit(a).cast("date").alias("start"), F.lit(b).cast("date").alias("end")) for a, b in (LONG_SPAN, SHORT_SPAN)))
    each = companies.select(F.concat(F.lit("company "), F.col("id")).alias("request"), "id", F.explode(spans).alias("span"))
    each = each.withColumn("candles", F.explode(F.array(F.lit(True), F.lit(False))))
    markets = companies.select(F.concat(F.lit("market "), F.col("mid")).alias("request"), "id", spans[0].alias("span"), F.lit(False).alias("candles"))
    return each.unionByName(markets).select("request", F.col("id").alias("cid"), "span.*", "candles", F.lit(True).alias("bands"))


def chart_requests(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    """The answers of many chart requests in one run; by default, those of a report on everything."""
    t = _tables(spark, root)
    return charts.chart_requests(t("stocks"), t("daystocks"), report_requests(t("companies")) if requests is None else requests)


# ---------------------------------------------------------------------------------------------
# Warehouse and SQL
# ---------------------------------------------------------------------------------------------

WAREHOUSE_TABLES = ["markets", "companies", "stocks", "daystocks"]

# Ticks per company and month with the company's name, over the whole warehouse.
MONTHLY_ACTIVITY_SQL = """
SELECT c.name, s.cid, date_format(s.date, 'yyyy-MM') AS month,
       count(*) AS ticks, avg(s.value) AS mean_value
FROM stocks s LEFT JOIN companies c ON s.cid = c.id
GROUP BY c.name, s.cid, date_format(s.date, 'yyyy-MM')
"""

# Daily bars between two bound dates, with the company's market.
BARS_BETWEEN_SQL = """
SELECT d.date, d.cid, c.mid, d.open, d.close, d.volume
FROM daystocks d LEFT JOIN companies c ON d.cid = c.id
WHERE d.date BETWEEN :start AND :end
"""


def _warehouse_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = _tables(spark, root)
    return {name: t(name) for name in WAREHOUSE_TABLES}


def adhoc_sql(spark: SparkSession, root: str, text: str = MONTHLY_ACTIVITY_SQL) -> DataFrame:
    """A user's SQL over the markets, companies, stocks and daystocks tables (by default ticks per
    company and month)."""
    return warehouse.adhoc_sql(spark, _warehouse_views(spark, root), text)


def parameterized_sql(
    spark: SparkSession, root: str, text: str = BARS_BETWEEN_SQL, args: dict | None = None
) -> DataFrame:
    """SQL with bound arguments over the warehouse tables (by default bars between two dates with
    their market)."""
    bound = args or {"start": FIRST_DAY, "end": LAST_DAY}
    return warehouse.parameterized_sql(spark, _warehouse_views(spark, root), text, bound)


def full_load(
    spark: SparkSession, root: str, warehouse_root: str | None = None, intraday_root: str = INTRADAY_ROOT
) -> DataFrame:
    """Reset a warehouse folder and load markets, companies, daily bars and ticks; returns the row
    count per table."""
    t = _tables(spark, root)
    target = warehouse_root or warehouse.scratch_folder(spark, "warehouse")
    return warehouse.full_load(spark, t("snapshots"), t("listings"), t("markets"), target, intraday_root)


def warehouse_series(
    spark: SparkSession, root: str, ids=ALL_COMPANIES, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """Tick and daily series of companies, read from the warehouse that a full load writes."""
    target = warehouse.scratch_folder(spark, "warehouse")
    full_load(spark, root, target)
    return warehouse.warehouse_series(spark, target, ids, start, end)


def _landed(root: str, table: str) -> str:
    """Path of a table for a stream; the pattern also matches a table that is a single file."""
    return f"{root}/{table}.parquet*"


def stored_warehouse(spark: SparkSession, root: str, *tables: str) -> str:
    """A new warehouse folder that holds the given tables of ``root`` as an earlier load left them."""
    target = warehouse.scratch_folder(spark, "warehouse")
    t = _tables(spark, root)
    warehouse.Warehouse(spark, target).store({name: t(name) for name in tables})
    return target


def incremental_tick_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Ticks of snapshot files that the ledger lacks, appended to the stored ones."""
    target = warehouse_root or stored_warehouse(spark, root, "companies", "loaded_files", "stocks")
    t = _tables(spark, root)
    return warehouse.incremental_tick_load(spark, t("snapshots"), t("feed_files"), target, INTRADAY_ROOT)


def landed_tick_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """The same from the landed files' own bytes; files that can't be read are tried again."""
    target = warehouse_root or stored_warehouse(spark, root, "companies", "loaded_files", "stocks")
    return warehouse.landed_tick_load(spark, _tables(spark, root)("raw_files"), target, INTRADAY_ROOT, trusted=True)


def company_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Add the feeds' new companies to the stored ones; returns the ticks that were missing for them."""
    target = warehouse_root or stored_warehouse(spark, root, "companies", "loaded_files", "stocks")
    t = _tables(spark, root)
    return warehouse.company_refresh(spark, t("snapshots"), t("listings"), t("markets"), target, INTRADAY_ROOT)


def incremental_bar_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Daily bars built up from the listing files of one year after the other, undated files last."""
    target = warehouse_root or stored_warehouse(spark, root, "companies")
    listings = _tables(spark, root)("listings")
    year = F.year(trading_day("file_name"))
    years = [r[0] for r in listings.select(year).distinct().orderBy(year.asc_nulls_last()).collect()]
    for landed in years:
        bars = bar_loads.incremental_bar_load(spark, listings.where(year.eqNullSafe(F.lit(landed))), target)
    return bars


def streaming_tick_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ticks ingested from the snapshots table read as a stream of landed files."""
    base = warehouse.scratch_folder(spark, "stream")
    companies = _tables(spark, root)("companies")
    query = ingest.start_tick_ingest(
        spark, _landed(root, "snapshots"), companies, f"{base}/stocks", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{base}/stocks")


def streaming_intraday_bars(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Intraday bars kept current while snapshot files land, late ones included."""
    base = warehouse.scratch_folder(spark, "live-bars")
    companies = _tables(spark, root)("companies")
    bars = live.live_bars(base, minutes)
    to_ticks = lambda batch: model.build_stocks(feeds.clean_snapshots(batch), companies)
    landed = ingest.snapshot_stream(spark, _landed(root, "snapshots"))
    live.start_live_result(landed, to_ticks, bars, f"{base}/checkpoint", available_now=True).awaitTermination()
    return bars.read(spark)


def streaming_bands(spark: SparkSession, root: str) -> DataFrame:
    """Bollinger bands of every tick, kept current while ticks arrive in any order."""
    base = warehouse.scratch_folder(spark, "live-bands")
    bands = live.live_bands(base)
    ticks = spark.readStream.schema(STOCKS).option("maxFilesPerTrigger", 100).parquet(_landed(root, "stocks"))
    live.start_live_result(ticks, lambda batch: batch, bands, f"{base}/checkpoint", available_now=True).awaitTermination()
    return bands.read(spark)


def table_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write stocks with overwrite, append it again, then check that error mode refuses."""
    stocks = _tables(spark, root)("stocks")
    path = target or warehouse.scratch_folder(spark, "table_write")
    warehouse.table_write(stocks, path, mode="overwrite")
    reordered = stocks.select(*reversed(stocks.columns))
    warehouse.table_write(reordered, path, mode="append")
    try:
        warehouse.table_write(stocks, path, mode="error")
    except Exception as exc:  # Spark refuses to write over an existing table
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"error mode wrote over the existing table {path}")
    return spark.read.schema(stocks.schema).parquet(path)


def partitioned_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Lay out stocks and daystocks by month and company; return stocks read back."""
    t = _tables(spark, root)
    base = target or warehouse.scratch_folder(spark, "partitioned")
    warehouse.partitioned_write(t("stocks"), f"{base}/stocks")
    warehouse.partitioned_write(t("daystocks"), f"{base}/daystocks")
    return warehouse.read_partitioned(spark, f"{base}/stocks", STOCKS)
