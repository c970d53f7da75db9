"""Bars from ticks and the comparison of both feeds, on small hand-written rows."""

from datetime import date, datetime

import pytest

from quotelake.operators.bars import feed_reconciliation, intraday_bars

TICKS = "date timestamp_ntz, cid long, value double, volume double"
BARS = "date timestamp_ntz, cid long, open double, close double, high double, low double, volume double"


def at(hour, minute=0):
    return datetime(2024, 1, 2, hour, minute)


def test_bars_average_repeats_and_put_boundaries_in_the_later_bar(spark):
    rows = [(at(9), 1, 10.0), (at(9), 1, 12.0), (at(9, 29), 1, 8.0), (at(9, 30), 1, 9.0)]
    rows += [(at(9, 31), 1, None), (at(9, 32), 1, float("nan")), (None, 1, 5.0), (at(12), 2, None)]
    stocks = spark.createDataFrame([(*r, 0.0) for r in rows], TICKS)
    got = sorted(map(tuple, intraday_bars(stocks).collect()))
    assert got == [(at(9), 1, 11.0, 11.0, 8.0, 8.0, 2), (at(9, 30), 1, 9.0, 9.0, 9.0, 9.0, 1)]
    assert sorted(map(tuple, intraday_bars(stocks.union(stocks)).collect())) == got
    assert [r.ticks for r in intraday_bars(stocks, 1440).collect()] == [3]
    with pytest.raises(ValueError):
        intraday_bars(stocks, 7)


def test_reconciliation_keeps_days_of_either_feed(spark):
    day = date(2024, 1, 2)
    ticks = [(at(9), 1, 10.0), (at(9), 1, 10.0), (at(10), 1, 3.0), (at(9), 2, None), (at(9), -1, 1.0), (None, 1, 1.0)]
    stocks = spark.createDataFrame([(*r, 0.0) for r in ticks], TICKS)
    bars = [(at(0), 1, 5.0, 5.0, 9.0, 3.0, 1.0), (at(0), 1, 5.0, 5.0, None, 4.0, 1.0), (at(0), 3, 1.0, 1.0, None, None, 1.0)]
    got = sorted(map(tuple, feed_reconciliation(stocks, spark.createDataFrame(bars, BARS)).collect()))
    assert got == [
        (day, 1, 3, 3.0, 10.0, 2, 3.0, 9.0, 2),
        (day, 2, 0, None, None, 0, None, None, 0),
        (day, 3, 0, None, None, 1, None, None, 0),
    ]
