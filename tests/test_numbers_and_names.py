import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions import (
    capture_time,
    clean_number,
    decimal_comma_number,
    is_euro,
    normalized_header,
    strict_number,
    trading_day,
    vendor_prefix,
    vendor_ticker,
)

NBSP_TEXT = "1\u00a0234"  # a no-break space between the digit groups

# text, free-text reading, decimal-comma reading
NUMBER_CASES = [
    ("12.5", 12.5, 12.5),
    ("1 234.50", 1234.5, 1234.5),
    ("1,234.50", 1234.5, None),
    ("12,5", 125.0, 12.5),
    ("12.5(c)", 12.5, None),
    ("-3.2", -3.2, -3.2),
    ("+.5", 0.5, 0.5),
    ("1e-05", 1.0, 0.00001),
    (NBSP_TEXT, 1.0, None),
    ("-", None, None),
    ("nan", None, None),
    ("NaN", None, None),
    ("", None, None),
    (None, None, None),
    ("12.", 12.0, 12.0),
    ("1.2.3", 1.2, None),
]


def _collect(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_clean_number_table(spark):
    got = _collect(spark, [c[0] for c in NUMBER_CASES], clean_number)
    assert got == pytest.approx([c[1] for c in NUMBER_CASES])


def test_decimal_comma_table(spark):
    got = _collect(spark, [c[0] for c in NUMBER_CASES], decimal_comma_number)
    assert got == pytest.approx([c[2] for c in NUMBER_CASES])


def test_strict_number(spark):
    values = ["-", " 12.5 ", "1,234.50", "12,5", "1e3", "1.5d", "Infinity", None, "abc", "-4"]
    got = _collect(spark, values, strict_number)
    assert got == [None, 12.5, None, None, 1000.0, None, None, None, None, -4.0]


def test_capture_time(spark):
    names = [
        "snap 2020-01-02 09:00:00.500000.pkl",
        "snap 2020-01-02 09:00:00.5.pkl",
        "snap 2020-01-02 09:00:00.pkl",
        "snap_retry_12_1234567.pkl",
        "snap 2020-02-30 09:00:00.1.pkl",
        "x 2021-03-04 10:15:30.25 y 2022-01-01 00:00:00.1",
    ]
    got = _collect(spark, names, capture_time)
    assert got == [
        dt.datetime(2020, 1, 2, 9, 0, 0, 500000),
        dt.datetime(2020, 1, 2, 9, 0, 0, 500000),
        None,
        None,
        None,
        dt.datetime(2021, 3, 4, 10, 15, 30, 250000),
    ]


def test_trading_day(spark):
    names = ["Euronext_Equities_X1_2020-01-03.csv", "Euronext_Equities_X1_latest.csv", "a_2020-13-01_2020-01-01.csv"]
    got = _collect(spark, names, trading_day)
    assert got == [dt.datetime(2020, 1, 3), None, None]


def test_symbol_cut(spark):
    df = spark.createDataFrame([("FF11_X",), ("1rPAAA",), ("ab",), (None,)], "s string")
    rows = df.select(vendor_prefix("s"), vendor_ticker("s")).collect()
    assert [tuple(r) for r in rows] == [("FF1", "1_X"), ("1rP", "AAA"), ("ab", ""), (None, None)]


def test_euro_flag(spark):
    got = _collect(spark, ["EUR", "eur", " EUR", "EUR ", "USD", None], is_euro)
    assert got == [True, True, False, False, False, False]


def test_header_normalisation(spark):
    got = _collect(spark, [" Last Trade MIC Time", "Last Date/Time\r", "ISIN", "Open  Price"], normalized_header)
    assert got == ["last_trade_mic_time", "last_date/time", "isin", "open__price"]
