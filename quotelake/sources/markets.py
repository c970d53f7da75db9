"""The market dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import MARKETS

# Default market seed: id, name, alias, vendor symbol prefix, sws code, listing venue.
# Blank codes are empty strings, never null.
DEFAULT_MARKETS = [
    (1, "New York", "nyse", "", "NYSE", ""),
    (2, "London Stock Exchange", "lse", "1u*.L", "LSE", ""),
    (3, "Bourse de Milan", "milano", "1g", "", ""),
    (4, "Mercados Espanoles", "mercados", "FF55-", "", ""),
    (5, "Amsterdam", "amsterdam", "1rA", "", "Amsterdam"),
    (6, "Paris", "paris", "1rP", "ENXTPA", "Paris"),
    (7, "Deutsche Borse", "xetra", "1z", "", ""),
    (8, "Bruxelle", "bruxelle", "FF11_", "", "Brussels"),
    (9, "Australie", "asx", "", "ASX", ""),
    (100, "International", "int", "", "", ""),
]

MARKET_COLUMNS = [f.name for f in MARKETS.fields]


def market_dimension(spark: SparkSession, markets: DataFrame | None = None) -> DataFrame:
    """The typed market dimension, in stored column order.

    With no ``markets`` frame the default seed is used. Blank codes stay empty strings.
    """
    if markets is None:
        return spark.createDataFrame(DEFAULT_MARKETS, MARKETS)
    return markets.select(*[markets[c].cast(f.dataType).alias(c) for c, f in zip(MARKET_COLUMNS, MARKETS.fields)])
