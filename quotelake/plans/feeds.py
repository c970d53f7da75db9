"""Feed cleaning pipelines: raw snapshot and listing rows to typed, filtered rows.

The order of steps is part of the result (for example, listing closes are taken from the next
row before incomplete rows are dropped), so each pipeline spells it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import clean_number, ends_with_nv, vendor_ticker
from quotelake.operators.audit import Audit
from quotelake.operators.feed_cleaning import (
    coalesce_synonyms,
    dedupe_listings,
    drop_incomplete,
    drop_zero_volume,
    is_listing_file,
    keeps_symbol,
    next_open_as_close,
    prices_as_numbers,
    split_symbols,
    stamp_capture_time,
    stamp_trading_day,
    with_pea,
)
from quotelake.operators.matching import backfill_isin, listed_names_only

CLEAN_SNAPSHOT_COLUMNS = ["directory", "file_name", "date", "boursorama", "symbol", "name", "last", "volume"]


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Typed snapshot rows: capture time from the file name, vendor prefix split off.

    Rows without a symbol, whose cut symbol ends in ``NV``, or whose volume is exactly 0 are
    removed; null and negative volumes stay. Nothing is trimmed or case-folded. The filters
    come first so Spark can push the null and volume tests into the scan.
    """
    symbol = F.col("symbol")
    kept = drop_zero_volume(snapshots.where(symbol.isNotNull() & ~ends_with_nv(vendor_ticker(symbol))))
    return split_symbols(stamp_capture_time(kept)).select(*CLEAN_SNAPSHOT_COLUMNS)


CLEAN_LISTING_COLUMNS = [
    "file_name", "date", "ticker", "name", "isin", "currency", "pea", "price", "open", "high",
    "low", "close", "volume", "last_trade_time", "market",
]


def listing_rows(listings: DataFrame, audit: Audit | None = None) -> DataFrame:
    """Rows of listing files (``Euronext_Equities_*.csv``/``.xlsx``, any case).

    With an ``audit``, rows of other files are counted as ``skipped_rows`` while the scan runs.
    """
    accepted = is_listing_file(F.col("file_name"))
    if audit is not None:
        listings = audit.watch(listings, skipped_rows=F.sum(F.when(accepted, 0).otherwise(1)))
    return listings.where(accepted)


def listing_rejects(listings: DataFrame) -> DataFrame:
    """``file_name, rows`` of the files a listing load skips for their name or extension."""
    return (
        listings.where(~is_listing_file(F.col("file_name")) | F.col("file_name").isNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def folded_listings(listings: DataFrame, audit: Audit | None = None) -> DataFrame:
    """Listing-file rows with synonyms folded and the trading day added."""
    return stamp_trading_day(coalesce_synonyms(listing_rows(listings, audit)))


def clean_listings(listings: DataFrame, audit: Audit | None = None) -> DataFrame:
    """One clean row per listed instrument and day.

    Steps, in order: keep listing files; read the trading day from the file name; fold
    synonyms; drop the closing-price timestamp and collapse repeated rows (least file name);
    drop rows without ISIN; flag euro rows as PEA-eligible; set ``close`` to the next row's
    open within the ISIN; read high and low strictly; drop rows missing close, high or low;
    drop rows whose ticker is missing or ends in ``NV``. Text columns stay untrimmed.

    The ISIN filter runs before the deduplication; it commutes with it and shrinks the shuffle.
    """
    return closed_listings(listing_quotes(listings, audit))


def listing_quotes(listings: DataFrame, audit: Audit | None = None) -> DataFrame:
    """The first steps of ``clean_listings``: distinct rows with an ISIN, their texts as landed."""
    return dedupe_listings(folded_listings(listings, audit).where(F.col("isin").isNotNull()))


def closed_listings(quotes: DataFrame) -> DataFrame:
    """The other steps of ``clean_listings``, from the close of each quote on."""
    closed = next_open_as_close(with_pea(quotes))
    typed = prices_as_numbers(closed)
    complete = drop_incomplete(typed, ["close", "high", "low"])
    return complete.where(keeps_symbol(F.col("ticker"))).select(*CLEAN_LISTING_COLUMNS)


# Columns of the stacked feeds, in output order.
FEED_COLUMNS = [
    "directory", "file_name", "date", "name", "isin", "boursorama", "symbol", "ticker", "last",
    "price", "currency", "pea", "open", "high", "low", "close", "volume", "last_trade_time", "market",
]

_FEED_TYPES = {
    "date": "timestamp_ntz",
    "pea": "boolean",
    "high": "double",
    "low": "double",
    "volume": "double",
}


def _aligned(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(_FEED_TYPES.get(c, "string")).alias(c)
            for c in FEED_COLUMNS
        ]
    )


def union_feeds(clean_snaps: DataFrame, clean_lists: DataFrame) -> DataFrame:
    """Stack cleaned snapshot and listing rows, null-padding the columns a side lacks.

    Listing volumes are read from text by the free-text number rule.
    """
    listing_side = clean_lists.withColumn("volume", clean_number("volume"))
    return _aligned(clean_snaps).unionByName(_aligned(listing_side))


def merged_feeds(clean_snaps: DataFrame, clean_lists: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Both feeds stacked, snapshot rows limited to listed names, ISINs filled by name.

    Unless ``keep_unlisted``, a snapshot row is kept only if its name is a cleaned listing
    name. A missing ISIN is filled with the greatest ISIN listed under the row's name.
    """
    snaps = listed_names_only(clean_snaps, clean_lists, enabled=not keep_unlisted)
    return backfill_isin(union_feeds(snaps, clean_lists), clean_lists)
