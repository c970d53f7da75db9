"""Listing feed scans over landed listing rows (one row per data line, all text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.feed_cleaning import listing_extension_is


def listing_tsv_scan(listings: DataFrame) -> DataFrame:
    """Rows of tab-separated listing files (``Euronext_Equities_*.csv``, any case)."""
    return listings.where(listing_extension_is(F.col("file_name"), ".csv"))


def listing_xlsx_scan(listings: DataFrame) -> DataFrame:
    """Rows of spreadsheet listing files (``Euronext_Equities_*.xlsx``, any case)."""
    return listings.where(listing_extension_is(F.col("file_name"), ".xlsx"))


def union_files(listings: DataFrame) -> DataFrame:
    """Rows of all readable listing files, text then spreadsheet, matched by column name."""
    return listing_tsv_scan(listings).unionByName(listing_xlsx_scan(listings))
