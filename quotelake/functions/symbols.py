"""Vendor symbol cuts and listing flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.util import as_column

# Vendor symbols start with a market prefix; the cut is always at 3 characters.
PREFIX_LENGTH = 3


def vendor_prefix(symbol: Column | str) -> Column:
    """First 3 characters of a vendor symbol (all of it when shorter)."""
    return F.substring(as_column(symbol), 1, PREFIX_LENGTH)


def vendor_ticker(symbol: Column | str) -> Column:
    """The vendor symbol from its 4th character on (``''`` when shorter)."""
    return F.substr(as_column(symbol), F.lit(PREFIX_LENGTH + 1))


def ends_with_nv(symbol: Column | str) -> Column:
    """Case-sensitive test for the ``NV`` suffix that marks rights and non-voting lines."""
    return as_column(symbol).endswith("NV")


def is_euro(currency: Column | str) -> Column:
    """PEA eligibility: the upper-cased currency is exactly ``EUR``; null gives false."""
    return F.coalesce(F.upper(as_column(currency)) == F.lit("EUR"), F.lit(False))


def normalized_header(raw: Column | str) -> Column:
    """Header cell as a column name: trimmed, lower-cased, each space turned into ``_``."""
    trimmed = F.regexp_replace(as_column(raw), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.regexp_replace(F.lower(trimmed), " ", "_")
