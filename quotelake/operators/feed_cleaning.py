"""Cleaning steps for the two raw feeds.

Each step is a ``DataFrame -> DataFrame`` transformation built from Spark expressions. The
pipelines in ``quotelake.plans.feeds`` chain them in the order that defines the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import (
    capture_time,
    ends_with_nv,
    is_euro,
    strict_number,
    trading_day,
    vendor_prefix,
    vendor_ticker,
)
from quotelake.schemas import (
    LISTING_EXTENSIONS,
    LISTING_FILE_PREFIX,
    LISTING_PASSTHROUGH,
    LISTING_SYNONYMS,
)

# ---------------------------------------------------------------------------------------------
# Intraday snapshots
# ---------------------------------------------------------------------------------------------


def stamp_capture_time(snapshots: DataFrame) -> DataFrame:
    """Add ``date``, the capture time read from each row's file name, after ``file_name``."""
    cols = []
    for c in snapshots.columns:
        cols.append(F.col(c))
        if c == "file_name":
            cols.append(capture_time("file_name").alias("date"))
    return snapshots.select(*cols)


def split_symbols(snapshots: DataFrame) -> DataFrame:
    """Replace ``symbol`` by its 3-character market prefix (``boursorama``) and the rest."""
    return snapshots.withColumns(
        {"boursorama": vendor_prefix("symbol"), "symbol": vendor_ticker("symbol")}
    )


def keeps_symbol(symbol: Column) -> Column:
    """Rows to keep: a symbol is present and does not end in ``NV`` (case-sensitive)."""
    return symbol.isNotNull() & ~ends_with_nv(symbol)


def drop_zero_volume(snapshots: DataFrame) -> DataFrame:
    """Remove rows whose volume is exactly 0 (or -0.0); null and negative volumes stay."""
    return snapshots.where(~F.col("volume").eqNullSafe(F.lit(0.0)))


# ---------------------------------------------------------------------------------------------
# Daily listings
# ---------------------------------------------------------------------------------------------


def is_listing_file(file_name: Column) -> Column:
    """``Euronext_Equities_*`` files ending ``.csv`` or ``.xlsx`` in any letter case."""
    lowered = F.lower(file_name)
    ext = None
    for e in LISTING_EXTENSIONS:
        ext = lowered.endswith(e) if ext is None else ext | lowered.endswith(e)
    return file_name.startswith(LISTING_FILE_PREFIX) & ext


def listing_extension_is(file_name: Column, extension: str) -> Column:
    return file_name.startswith(LISTING_FILE_PREFIX) & F.lower(file_name).endswith(extension)


def coalesce_synonyms(listings: DataFrame) -> DataFrame:
    """Fold synonym headers into the canonical listing columns.

    The first non-null value in priority order wins (an empty string is a value). Columns a
    frame lacks are skipped; a canonical column with no source at all is null.
    """
    present = set(listings.columns)

    def pick(names: list[str]) -> Column:
        avail = [F.col(n) for n in names if n in present]
        if not avail:
            return F.lit(None).cast("string")
        return avail[0] if len(avail) == 1 else F.coalesce(*avail)

    cols = [F.col("file_name")]
    cols += [pick(sources).alias(canon) for canon, sources in LISTING_SYNONYMS.items()]
    cols += [pick([c]).alias(c) for c in LISTING_PASSTHROUGH]
    return listings.select(*cols)


def stamp_trading_day(listings: DataFrame) -> DataFrame:
    """Add ``date``, the trading day of each row's file (midnight), after ``file_name``."""
    cols = []
    for c in listings.columns:
        cols.append(F.col(c))
        if c == "file_name":
            cols.append(trading_day("file_name").alias("date"))
    return listings.select(*cols)


# Columns of a folded, dated listing row after the closing-price timestamp is dropped.
DEDUPED_LISTING_COLUMNS = [
    "file_name", "date", "ticker", "name", "price", "currency", "open", "high", "low",
    "last_trade_time", "isin", "volume", "market",
]


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but ``file_name``; keep the least file name.

    ``closing_price_datetime`` is dropped first, so a day delivered twice with a later
    timestamp collapses too. Text is compared exactly and nulls are equal. The aggregation is
    partial on the map side, so exact copies shrink before the shuffle.
    """
    keys = [c for c in DEDUPED_LISTING_COLUMNS if c != "file_name"]
    return (
        listings.drop("closing_price_datetime")
        .groupBy(*keys)
        .agg(F.min("file_name").alias("file_name"))
        .select(*DEDUPED_LISTING_COLUMNS)
    )


def require_isin(listings: DataFrame) -> DataFrame:
    """Remove rows with no ISIN, such as the banner line of each file."""
    return listings.where(F.col("isin").isNotNull())


# Tie-break after (date, file_name) when ordering the rows of one ISIN.
LISTING_TIE_COLUMNS = [
    "ticker", "name", "price", "currency", "open", "high", "low", "last_trade_time",
    "volume", "market",
]


def listing_order(df: DataFrame) -> list[Column]:
    """Order of one ISIN's rows: date (nulls last), file name, then the remaining columns."""
    order = [F.col("date").asc_nulls_last(), F.col("file_name").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in LISTING_TIE_COLUMNS if c in df.columns]
    return order


def next_open_as_close(listings: DataFrame) -> DataFrame:
    """Set ``close`` to the ``open`` text of the next row of the same ISIN.

    The next row is taken in ``listing_order``; the last row of each ISIN gets null. A next
    open that is null or ``'-'`` is carried as is and removed later by the bar filters.

    Rather than a window over each whole ISIN, rows are split into (ISIN, month) slices: the
    next open inside a slice comes from a window over the slice, and the last row of a slice
    takes the first open of the ISIN's next non-empty slice, found in a table with one row per
    slice. An ISIN with a very long history therefore never lands in one task, and the only
    shuffle of listing rows is the slice window's.
    """
    month = F.trunc(F.to_date("date"), "month")
    sliced = listings.withColumns(
        {
            "__kv": F.coalesce(F.col("isin"), F.lit("")),
            "__kn": F.col("isin").isNull(),
            "__sv": F.coalesce(month, F.lit("1970-01-01").cast("date")),
            "__sn": month.isNull(),
        }
    )
    parts = ["__kv", "__kn", "__sv", "__sn"]
    within = Window.partitionBy(*parts).orderBy(*listing_order(listings))
    stepped = sliced.withColumns(
        {
            "__next": F.lead("open").over(within),
            "__last": F.lead(F.lit(True)).over(within).isNull(),
            "__first": F.row_number().over(within) == F.lit(1),
        }
    )
    # Null months sort last, like the null dates they come from.
    later = Window.partitionBy("__kv", "__kn").orderBy(F.col("__sn").asc(), F.col("__sv").asc())
    handover = (
        stepped.where(F.col("__first"))
        .select(*parts, F.col("open").alias("__first_open"))
        .withColumn("__carry", F.lead("__first_open").over(later))
        .select(*parts, "__carry")
    )
    joined = stepped.join(handover, parts, "left")
    close = F.when(F.col("__last"), F.col("__carry")).otherwise(F.col("__next"))
    return joined.withColumn("close", close).drop(*parts, "__next", "__last", "__first", "__carry")


def prices_as_numbers(listings: DataFrame) -> DataFrame:
    """Read ``high`` and ``low`` strictly: a lone ``'-'`` or unparsable text becomes null."""
    return listings.withColumns({"high": strict_number("high"), "low": strict_number("low")})


def with_pea(listings: DataFrame) -> DataFrame:
    """Flag euro-denominated rows as PEA-eligible."""
    return listings.withColumn("pea", is_euro("currency"))


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Remove rows missing any of the ``required`` columns."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)
