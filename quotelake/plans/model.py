"""Building the company dimension and the two fact tables from cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import clean_number
from quotelake.operators.audit import Audit
from quotelake.operators.matching import (
    COMPANY_COLUMNS,
    assign_market,
    dense_company_ids,
    listings_to_companies,
    match_companies,
    snapshot_prices,
    ticks_to_companies,
)


def build_companies(clean_snaps: DataFrame, clean_lists: DataFrame, markets: DataFrame) -> DataFrame:
    """The company dimension from both feeds' identities.

    Identities are matched on snapshot symbol = listing ticker (full outer, many-to-many),
    given a market by their 3-character vendor prefix (-1 when none), and numbered 0..n-1 in
    (symbol, snapshot name, prefix, ISIN, listing name) order, nulls last. ``pea`` is false and
    the sectors empty for every company.
    """
    matched = assign_market(match_companies(clean_snaps, clean_lists), markets)
    return _as_companies(dense_company_ids(matched))


def _as_companies(numbered: DataFrame) -> DataFrame:
    """Numbered identities with a market, as rows of the company dimension."""
    return numbered.select(
        "id",
        "name",
        "mid",
        "symbol",
        "isin",
        "boursorama",
        F.col("ticker").alias("euronext"),
        F.lit(False).alias("pea"),
        F.lit("").alias("sector1"),
        F.lit("").alias("sector2"),
        F.lit("").alias("sector3"),
    ).select(*COMPANY_COLUMNS)


def new_companies(companies: DataFrame, clean_snaps: DataFrame, clean_lists: DataFrame, markets: DataFrame) -> DataFrame:
    """The feeds' companies whose exact name ``companies`` does not have.

    Their ids follow the greatest stored one in the order of ``build_companies``.
    """
    stored = companies.select("name").where("name is not null").distinct()
    new = match_companies(clean_snaps, clean_lists).where("name is not null").join(stored, "name", "left_anti")
    last = companies.agg(F.max("id")).first()[0]
    numbered = dense_company_ids(assign_market(new, markets))
    numbered = numbered.withColumn("id", F.col("id") + F.lit(-1 if last is None else last) + 1)
    return _as_companies(numbered)


def extend_companies(companies: DataFrame, clean_snaps: DataFrame, clean_lists: DataFrame, markets: DataFrame) -> DataFrame:
    """``companies`` unchanged, plus ``new_companies``; extending the result again adds nothing."""
    return companies.select(*COMPANY_COLUMNS).unionByName(new_companies(companies, clean_snaps, clean_lists, markets))


def build_stocks(clean_snaps: DataFrame, companies: DataFrame, audit: Audit | None = None) -> DataFrame:
    """Ticks ``date, cid, value, volume`` keyed by company id, matched on exact name.

    Shared names fan out to every id; unmatched rows are dropped and, with an ``audit``,
    counted as ``unmatched``. Prices are read from text; null prices are kept.
    """
    matched = ticks_to_companies(snapshot_prices(clean_snaps), companies, audit)
    return matched.select("date", "cid", "value", "volume")


DAYSTOCK_COLUMNS = ["date", "cid", "open", "close", "high", "low", "volume", "mean", "std"]


def build_daystocks(clean_lists: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily bars keyed by company id via ISIN (-1 when unmatched), numbers parsed.

    ``open``, ``close`` and ``volume`` are read from text; ``mean`` and ``std`` are the
    midpoint and range of high and low. Bars missing volume, open or close are dropped. Numbers
    are parsed and incomplete bars dropped before the join, which only fans rows out.
    """
    bars = clean_lists.select(
        "date",
        "isin",
        clean_number("open").alias("open"),
        clean_number("close").alias("close"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        clean_number("volume").alias("volume"),
    ).where(F.col("volume").isNotNull() & F.col("open").isNotNull() & F.col("close").isNotNull())
    keyed = listings_to_companies(bars, companies)
    return keyed.withColumns(
        {
            "mean": (F.col("high") + F.col("low")) / F.lit(2.0),
            "std": F.col("high") - F.col("low"),
        }
    ).select(*DAYSTOCK_COLUMNS)
