"""Company identities, market assignment and the joins that key facts by company id.

Fact-side joins (ticks on name, listings on ISIN) broadcast the company dimension only after
its size is checked; otherwise they shuffle and leave skewed names to adaptive execution.
Identity sets are reduced with ``distinct`` before any join, so a company that fills a large
share of the feed contributes a handful of rows to the matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import clean_number, vendor_prefix
from quotelake.operators.audit import Audit
from quotelake.operators.joins import checked_broadcast
from quotelake.operators.sequence import sequential_ids

# ---------------------------------------------------------------------------------------------
# Identities and matching
# ---------------------------------------------------------------------------------------------


def snapshot_identities(clean_snapshots: DataFrame) -> DataFrame:
    """Distinct ``(name, symbol, boursorama)`` carried by the intraday feed."""
    return clean_snapshots.select("name", "symbol", "boursorama").distinct()


def listing_identities(clean_listings: DataFrame) -> DataFrame:
    """Distinct ``(name, isin, ticker)`` carried by the daily feed."""
    return clean_listings.select("name", "isin", "ticker").distinct()


def distinct_identities(clean_snapshots: DataFrame, clean_listings: DataFrame) -> DataFrame:
    """Both feeds' identities in one frame: ``feed, name, symbol, boursorama, isin, euronext``.

    Intraday rows have no ISIN or listing ticker; daily rows use the ticker as their symbol and
    as ``euronext`` and have no vendor prefix.
    """
    null = F.lit(None).cast("string")
    intraday = snapshot_identities(clean_snapshots).select(
        F.lit("intraday").alias("feed"), "name", "symbol", "boursorama", null.alias("isin"), null.alias("euronext")
    )
    daily = listing_identities(clean_listings).select(
        F.lit("daily").alias("feed"),
        "name",
        F.col("ticker").alias("symbol"),
        null.alias("boursorama"),
        "isin",
        F.col("ticker").alias("euronext"),
    )
    return intraday.unionByName(daily)


def match_companies(clean_snapshots: DataFrame, clean_listings: DataFrame) -> DataFrame:
    """Full outer join of both feeds' identities on snapshot symbol = listing ticker.

    Many-to-many: every matching pair is a row, and each unmatched identity a row with the other
    side null. Output ``symbol, snapshot_name, listing_name, name, boursorama, isin, ticker``
    where symbol falls back to the ticker and name to the listing name.
    """
    left = snapshot_identities(clean_snapshots).withColumnRenamed("name", "snapshot_name")
    right = listing_identities(clean_listings).withColumnRenamed("name", "listing_name")
    joined = left.join(right, left["symbol"] == right["ticker"], "full_outer")
    return joined.select(
        F.coalesce(left["symbol"], right["ticker"]).alias("symbol"),
        "snapshot_name",
        "listing_name",
        F.coalesce(F.col("snapshot_name"), F.col("listing_name")).alias("name"),
        "boursorama",
        "isin",
        "ticker",
    )


# Order that numbers matched identities: symbol, snapshot name, prefix, ISIN, listing name.
IDENTITY_ORDER = ["symbol", "snapshot_name", "boursorama", "isin", "listing_name"]


def dense_company_ids(matched: DataFrame, id_col: str = "id") -> DataFrame:
    """Number matched identities 0..n-1 in ``IDENTITY_ORDER`` (nulls last, code-point order).

    Ids are assigned by a distributed range sort and pinned by a checkpoint, so they do not
    depend on partitioning and survive lost executors.
    """
    order = [F.col(c).asc_nulls_last() for c in IDENTITY_ORDER]
    return sequential_ids(matched, order, id_col)


# ---------------------------------------------------------------------------------------------
# Markets
# ---------------------------------------------------------------------------------------------


def first_market_per_prefix(markets: DataFrame) -> DataFrame:
    """``prefix, mid``: each 3-character vendor prefix mapped to its least market id."""
    return markets.groupBy(vendor_prefix("boursorama").alias("prefix")).agg(F.min("id").alias("mid"))


def assign_market(df: DataFrame, markets: DataFrame, prefix_col: str = "boursorama", mid_col: str = "mid") -> DataFrame:
    """Set ``mid_col`` from the first 3 characters of ``prefix_col``; -1 when none matches.

    Comparison is exact and case-sensitive; an empty prefix matches markets whose prefix is
    empty and a null prefix matches nothing. The per-prefix map has at most one row per
    market, and is broadcast after a size check.
    """
    firsts = checked_broadcast(first_market_per_prefix(markets).withColumnRenamed("mid", "__mid"))
    joined = df.join(firsts, vendor_prefix(df[prefix_col]) == firsts["prefix"], "left")
    cols = [c for c in df.columns if c != mid_col]
    return joined.select(*cols, F.coalesce(F.col("__mid"), F.lit(-1).cast("long")).alias(mid_col))


# ---------------------------------------------------------------------------------------------
# Company dimension
# ---------------------------------------------------------------------------------------------

COMPANY_COLUMNS = [
    "id", "name", "mid", "symbol", "isin", "boursorama", "euronext", "pea", "sector1", "sector2", "sector3",
]


def company_defaults(companies: DataFrame) -> DataFrame:
    """Dimension defaults: ``pea`` false, empty sectors, and -1 for an unknown market."""
    return companies.select(
        "id",
        "name",
        F.coalesce(F.col("mid"), F.lit(-1).cast("long")).alias("mid"),
        "symbol",
        "isin",
        "boursorama",
        "euronext",
        F.lit(False).alias("pea"),
        F.lit("").alias("sector1"),
        F.lit("").alias("sector2"),
        F.lit("").alias("sector3"),
    )


# ---------------------------------------------------------------------------------------------
# Fact joins
# ---------------------------------------------------------------------------------------------


def company_names(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("id").alias("cid"), "name").where(F.col("name").isNotNull())


def ticks_to_companies(clean_snapshots: DataFrame, companies: DataFrame, audit: Audit | None = None) -> DataFrame:
    """Attach ``cid`` to snapshot rows by exact company name; unmatched rows are dropped.

    A name shared by k companies yields k rows. With an ``audit``, the number of dropped
    rows is observed while the join runs (``unmatched``).
    """
    names = checked_broadcast(company_names(companies))
    joined = clean_snapshots.join(names, "name", "left")
    if audit is not None:
        joined = audit.watch(joined, unmatched=F.sum(F.when(F.col("cid").isNull(), 1).otherwise(0)))
    return joined.where(F.col("cid").isNotNull())


def listings_to_companies(clean_listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach ``cid`` to listing rows by ISIN; a row with no match is kept once with -1."""
    isins = checked_broadcast(
        companies.select(F.col("id").alias("cid"), F.col("isin").alias("__isin")).where(F.col("__isin").isNotNull())
    )
    joined = clean_listings.join(isins, clean_listings["isin"] == isins["__isin"], "left").drop("__isin")
    return joined.withColumn("cid", F.coalesce(F.col("cid"), F.lit(-1).cast("long")))


def unmatched_tick_audit(clean_snapshots: DataFrame, companies: DataFrame) -> DataFrame:
    """One row: ``unmatched`` snapshot rows whose name matches no company, and ``matched``.

    Company names are made distinct first, so a shared name does not inflate ``matched``.
    """
    names = checked_broadcast(
        companies.select("name").where(F.col("name").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    )
    flagged = clean_snapshots.select("name").join(names, "name", "left")
    return flagged.agg(
        F.sum(F.when(F.col("__hit").isNull(), 1).otherwise(0)).cast("long").alias("unmatched"),
        F.sum(F.when(F.col("__hit"), 1).otherwise(0)).cast("long").alias("matched"),
    ).select(F.coalesce("unmatched", F.lit(0).cast("long")).alias("unmatched"), F.coalesce("matched", F.lit(0).cast("long")).alias("matched"))


def listing_names(clean_listings: DataFrame) -> DataFrame:
    """Distinct non-null company names of the cleaned listings."""
    return clean_listings.select("name").where(F.col("name").isNotNull()).distinct()


def listed_names_only(clean_snapshots: DataFrame, clean_listings: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep snapshot rows whose name is also a listing name (a semi join; never multiplies)."""
    if not enabled:
        return clean_snapshots
    kept = clean_snapshots.join(listing_names(clean_listings), "name", "left_semi")
    return kept.select(*clean_snapshots.columns)


def isin_by_name(clean_listings: DataFrame) -> DataFrame:
    """``name, isin``: the greatest ISIN of each listing name (code-point order)."""
    return (
        clean_listings.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max("isin").alias("isin"))
    )


def backfill_isin(df: DataFrame, clean_listings: DataFrame) -> DataFrame:
    """Fill a missing ``isin`` with the greatest ISIN listed under the same name."""
    mapping = isin_by_name(clean_listings).withColumnRenamed("isin", "__isin")
    joined = df.join(mapping, "name", "left")
    cols = [F.coalesce(F.col("isin"), F.col("__isin")).alias("isin") if c == "isin" else F.col(c) for c in df.columns]
    return joined.select(*cols)


def snapshot_prices(clean_snapshots: DataFrame) -> DataFrame:
    """``date, name, value, volume`` of cleaned snapshot rows, the price read from text.

    The price is parsed before any join, so a name shared by several companies does not parse
    the same text once per company.
    """
    return clean_snapshots.select("date", "name", clean_number("last").alias("value"), "volume")


def unmatched_names(clean_snapshots: DataFrame, companies: DataFrame) -> DataFrame:
    """Snapshot names that match no company: ``name, rows, first_seen, last_seen``.

    The names behind ``unmatched_tick_audit``'s count, with their row counts and capture-time
    span, so missing companies can be added to the dimension. Rows are aggregated per name
    (partially, before the shuffle) after an anti join against the distinct company names.
    """
    names = checked_broadcast(companies.select("name").where(F.col("name").isNotNull()).distinct())
    missing = clean_snapshots.select("name", "date").join(names, "name", "left_anti")
    return missing.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_seen"), F.max("date").alias("last_seen")
    )
