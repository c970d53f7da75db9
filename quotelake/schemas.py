"""Declared schemas of the landing tables and the warehouse tables.

Raw feeds are read as text (listing columns) or with their landed types (snapshot volume is
a double); curated tables carry the types below. Integer ids are 64-bit and timestamps are
wall-clock values without a time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, B, T = StringType(), DoubleType(), LongType(), BooleanType(), TimestampNTZType()

MARKETS = _struct(("id", L), ("name", S), ("alias", S), ("boursorama", S), ("sws", S), ("euronext", S))

COMPANIES = _struct(
    ("id", L), ("name", S), ("mid", L), ("symbol", S), ("isin", S), ("boursorama", S),
    ("euronext", S), ("pea", B), ("sector1", S), ("sector2", S), ("sector3", S),
)

STOCKS = _struct(("date", T), ("cid", L), ("value", D), ("volume", D))

DAYSTOCKS = _struct(
    ("date", T), ("cid", L), ("open", D), ("close", D), ("high", D), ("low", D),
    ("volume", D), ("mean", D), ("std", D),
)

# Bars rolled up from ticks, and ticks with their Bollinger bands.
BARS = _struct(("date", T), ("cid", L), ("open", D), ("high", D), ("low", D), ("close", D), ("ticks", L))
BANDS = _struct(("date", T), ("cid", L), ("value", D), ("sma", D), ("std", D), ("upper", D), ("lower", D))

# One row per quote line of one captured snapshot file.
SNAPSHOTS = _struct(
    ("directory", S), ("file_name", S), ("symbol", S), ("name", S), ("last", S), ("volume", D),
)

# Every header a listing file may carry, after header normalisation; all read as text.
LISTING_COLUMNS = [
    "ticker", "symbol", "name", "company", "company_name", "price", "closing_price",
    "last_price", "last", "currency", "trading_currency", "open", "open_price", "high",
    "high_price", "low", "low_price", "last_trade_time", "last_trade_mic_time",
    "last_date_time", "isin", "volume", "closing_price_datetime", "market",
]
LISTINGS = _struct(("file_name", S), *[(c, S) for c in LISTING_COLUMNS])

FEED_FILES = _struct(
    ("path", S), ("feed", S), ("directory", S), ("file_name", S), ("size_bytes", L),
    ("modified", T), ("header", S),
)

LOADED_FILES = _struct(("name", S), ("batch_id", L), ("loaded_at", T))

# Ledger of the bar loads: a row for each listing file taken, and one for each month written.
LOADED_LISTINGS = _struct(("load", L), ("file_name", S), ("month", S), ("loaded_at", T))

# Distinct listing rows, folded to the canonical columns and not yet read as numbers.
QUOTES = _struct(
    ("file_name", S), ("date", T), ("ticker", S), ("name", S), ("price", S), ("currency", S), ("open", S),
    ("high", S), ("low", S), ("last_trade_time", S), ("isin", S), ("volume", S), ("market", S),
)

TABLES: dict[str, StructType] = {
    "markets": MARKETS,
    "companies": COMPANIES,
    "stocks": STOCKS,
    "daystocks": DAYSTOCKS,
    "snapshots": SNAPSHOTS,
    "listings": LISTINGS,
    "feed_files": FEED_FILES,
    "loaded_files": LOADED_FILES,
}

# Listing synonyms: canonical column <- accepted headers, highest priority first.
LISTING_SYNONYMS: dict[str, list[str]] = {
    "ticker": ["ticker", "symbol"],
    "name": ["company", "company_name", "name"],
    "price": ["price", "closing_price", "last_price", "last"],
    "currency": ["currency", "trading_currency"],
    "open": ["open", "open_price"],
    "high": ["high", "high_price"],
    "low": ["low", "low_price"],
    "last_trade_time": ["last_trade_time", "last_trade_mic_time", "last_date_time"],
}

# Listing columns that are not synonyms and pass through folding unchanged.
LISTING_PASSTHROUGH = ["isin", "volume", "closing_price_datetime", "market"]

# Listing files are named Euronext_Equities_<...>.csv or .xlsx (extension in any case).
LISTING_FILE_PREFIX = "Euronext_Equities_"
LISTING_EXTENSIONS = (".csv", ".xlsx")
