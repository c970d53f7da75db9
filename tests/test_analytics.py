import datetime as dt

import pytest

import fixtures
from quotelake.operators.series import average_duplicate_ticks, price_pivot, select_range, trailing_period, zoom_range
from quotelake.operators.summary import daily_report, daily_summary
from quotelake.plans.feeds import clean_listings, clean_snapshots
from quotelake.plans.model import build_companies, build_daystocks, build_stocks
from quotelake.schemas import DAYSTOCKS, STOCKS
from quotelake.sources.markets import market_dimension

T0 = dt.datetime(2021, 3, 1, 9, 0, 0)


def _ticks(spark, values, cid=1, step_minutes=1):
    rows = [(T0 + dt.timedelta(minutes=i * step_minutes), cid, v, 1.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, STOCKS)


def test_duplicates_average(spark):
    rows = [(T0, 1, 1.0, 1.0), (T0, 1, 3.0, 1.0), (T0, 1, None, 1.0)]
    out = average_duplicate_ticks(spark.createDataFrame(rows, STOCKS)).collect()
    assert [(r.value, r.n) for r in out] == [(2.0, 3)]


def _fixture_tables(spark):
    snaps = clean_snapshots(fixtures.snapshots(spark))
    lists = clean_listings(fixtures.listings(spark))
    companies = build_companies(snaps, lists, market_dimension(spark))
    return build_stocks(snaps, companies), build_daystocks(lists, companies)


def test_end_bound_is_midnight(spark):
    stocks, bars = _fixture_tables(spark)
    assert select_range(stocks, [0, 1, 2, 3], "2020-01-01", "2020-01-02").count() == 0
    assert select_range(bars, [1], "2020-01-01", "2020-01-02").count() == 1


def test_summary_groups_on_prices(spark):
    day = dt.datetime(2021, 3, 1)
    rows = [
        (day, 1, 10.0, 11.0, 12.0, 9.0, 100.0, 10.5, 3.0),
        (day, 1, 10.0, 11.0, 12.5, 8.0, 200.0, 10.5, 3.0),
        (day, 2, 10.0, 11.0, 12.0, 9.0, 100.0, 10.5, 3.0),
        (day, 2, 10.5, 11.0, 12.0, 9.0, 100.0, 10.5, 3.0),
    ]
    bars = spark.createDataFrame(rows, DAYSTOCKS)
    out = daily_summary(bars, None, "2021-01-01", "2021-12-31").collect()
    assert sorted((r.cid, r.min, r.max) for r in out) == [(1, 8.0, 12.5), (2, 9.0, 12.0), (2, 9.0, 12.0)]
    report = daily_report(daily_summary(bars, [1], "2021-01-01", "2021-12-31")).collect()
    assert [(r.date, r.min, r.mean) for r in report] == [("2021-03-01", "8.00", "10.50")]


def test_report_rounding(spark):
    day = dt.datetime(2021, 3, 1)
    bars = spark.createDataFrame([(day, 1, 0.125, 2.675, 1.0, -0.001, 1.0, None, 1234567.891)], DAYSTOCKS)
    row = daily_report(daily_summary(bars, None, "2021-01-01", "2021-12-31")).first()
    assert (row.begin, row.end, row.min, row.mean, row.std) == ("0.12", "2.67", "-0.00", None, "1234567.89")


def test_trailing_period_months_clamp(spark):
    rows = [(dt.datetime(2021, 3, 31, 12), 1, 1.0, 1.0), (dt.datetime(2021, 2, 28, 12), 1, 2.0, 1.0), (dt.datetime(2021, 2, 28, 11), 1, 3.0, 1.0)]
    ticks = spark.createDataFrame(rows, STOCKS)
    assert sorted(r.value for r in trailing_period(ticks, [1], "1M").collect()) == [1.0, 2.0]
    assert trailing_period(ticks, [1], "all").count() == 3
    assert trailing_period(ticks, [], "1W").count() == 0


def test_zoom_keeps_current_range_on_bad_bounds(spark):
    ticks = _ticks(spark, [1.0, 2.0, 3.0])
    assert zoom_range(ticks, [1], "2021-03-01", "2021-03-02", "2021-03-01 08:00:00", None).count() == 3
    assert zoom_range(ticks, [1], "2021-03-01", "2021-03-02", "garbage", "2021-03-02").count() == 3
    assert zoom_range(ticks, [1], "2021-03-01", "2021-03-02", "2021-03-02", "2021-03-03").count() == 0


def test_pivot_keeps_requested_ids(spark):
    rows = [(T0, 1, 1.0, 1.0), (T0, 1, 3.0, 1.0), (T0, 2, 5.0, 1.0)]
    wide = price_pivot(spark.createDataFrame(rows, STOCKS), [2, 1, 9], "2021-01-01", "2021-12-31")
    assert wide.columns == ["date", "c2", "c1", "c9"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(5.0, 2.0, None)]


def test_listing_order_is_isin_then_date(spark):
    from quotelake.operators.series import listing_chronological_order

    rows = [("B", dt.datetime(2021, 1, 2)), ("A", None), ("A", dt.datetime(2021, 1, 3)), (None, dt.datetime(2021, 1, 1)), ("A", dt.datetime(2021, 1, 1))]
    out = listing_chronological_order(spark.createDataFrame(rows, "isin string, date timestamp_ntz")).collect()
    assert [(r.isin, r.date and r.date.day) for r in out] == [("A", 1), ("A", 3), ("A", None), ("B", 2), (None, 1)]


def test_pivot_wider_than_sparks_own_limit(spark):
    import datetime as dt

    from quotelake.operators.series import price_pivot
    from quotelake.schemas import STOCKS

    stocks = spark.createDataFrame([(dt.datetime(1850, 1, 4), c, float(c), 1.0) for c in range(5)], STOCKS)
    spark.conf.set("spark.sql.pivotMaxValues", "3")
    try:
        row = price_pivot(stocks, None, "0001-01-01", "9999-12-31").first()
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
    assert [row[f"c{c}"] for c in range(5)] == [0.0, 1.0, 2.0, 3.0, 4.0]


def test_pivot_of_many_companies_makes_wide_rows_last(spark):
    # 3,000 made-up companies, two at each time, over many dates; one has no price at all.
    rows = [(T0 + dt.timedelta(minutes=t), c, float(c + t) if c else None, 1.0) for t in range(1500) for c in (2 * t, (2 * t + 1) % 3000)]
    rows += [(T0, 0, None, 1.0), (T0, 1, 3.0, 1.0)]
    wide = price_pivot(spark.createDataFrame(rows, STOCKS), None, "0001-01-01", "9999-12-31")
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "pivotfirst" not in plan.lower()
    found = wide.toPandas().sort_values("date").set_index("date")
    assert found.shape == (1500, 3000) and list(found)[:3] == ["c0", "c1", "c2"]
    assert found["c0"].isna().all() and found["c1"].iloc[0] == 2.0
    assert found.notna().sum().sum() == 2999
    assert all(found[f"c{2 * t}"].iloc[t] == 3.0 * t for t in range(1, 1500, 97))
