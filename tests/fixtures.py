"""Small hand-made feeds with known results.

All names, symbols, ISINs and prices here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import LISTING_COLUMNS, LISTINGS, SNAPSHOTS

SNAP_FILE = "snap 2020-01-02 09:00:00.500000.pkl"

SNAPSHOT_ROWS = [
    ("2020-01", SNAP_FILE, "1rPAAA", "ALPHA", "10.00(c)", 100.0),
    ("2020-01", SNAP_FILE, "1rABBB", "BETA", "1 234.50", 5.0),
    ("2020-01", SNAP_FILE, "1rPAAANV", "ALPHA NV", "9", 7.0),
    ("2020-01", SNAP_FILE, "1rPCCC", "GAMMA", "3", 0.0),
    ("2020-01", SNAP_FILE, "FF11_DDD", "DELTA", "-", 2.0),
    ("2020-01", SNAP_FILE, "1gEEE", "EPSILON", "12,5", 1.0),
]

# (file name, {column: text}) per listing line; the first two files use different synonyms.
F1 = "Euronext_Equities_A_2020-01-02.csv"
F2 = "Euronext_Equities_A_2020-01-03.csv"
F3 = "Euronext_Equities_A_2020-01-06.xlsx"
LISTING_LINES = [
    (F1, {"name": "banner text"}),
    (F1, {"name": "ALPHA", "isin": "FR0000000001", "ticker": "AAA", "currency": "EUR", "open": "10", "high": "12", "low": "9", "volume": "1000"}),
    (F1, {"name": "ALPHA", "isin": "FR0000000001", "ticker": "AAA", "currency": "EUR", "open": "10", "high": "12", "low": "9", "volume": "1000"}),
    (F1, {"name": "ZETA", "isin": "FR0000000002", "ticker": "ZZZ", "currency": "USD", "open": "5", "high": "6", "low": "4", "volume": "50"}),
    (F2, {"company_name": "ALPHA", "isin": "FR0000000001", "symbol": "AAA", "trading_currency": "eur", "open_price": "11", "high_price": "13", "low_price": "10", "volume": "1,500"}),
    (F2, {"company_name": "ZETA", "isin": "FR0000000002", "symbol": "ZZZ", "trading_currency": "USD", "open_price": "-", "high_price": "-", "low_price": "-", "volume": "-"}),
    (F3, {"company": "ALPHA", "isin": "FR0000000001", "ticker": "AAA", "currency": "EUR", "open": "12", "high": "14", "low": "11", "volume": "900"}),
    (F3, {"company": "ZETA", "isin": "FR0000000002", "ticker": "ZZZ", "currency": "USD", "open": "7", "high": "8", "low": "6", "volume": "70"}),
    ("export_2020-01-02.csv", {"name": "NOT A LISTING", "isin": "XX0000000000", "ticker": "XXX", "open": "1", "high": "1", "low": "1"}),
]


def snapshots(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(SNAPSHOT_ROWS + (extra or []), SNAPSHOTS)


def listings(spark: SparkSession) -> DataFrame:
    rows = [(f, *[cells.get(c) for c in LISTING_COLUMNS]) for f, cells in LISTING_LINES]
    return spark.createDataFrame(rows, LISTINGS)
