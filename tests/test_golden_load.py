import datetime as dt

from pyspark.sql import functions as F

import fixtures
from quotelake.operators.matching import listed_names_only, unmatched_tick_audit
from quotelake.plans.feeds import clean_listings, clean_snapshots, merged_feeds
from quotelake.plans.model import build_companies, build_daystocks, build_stocks
from quotelake.sources.markets import market_dimension

TICK_TIME = dt.datetime(2020, 1, 2, 9, 0, 0, 500000)


def _loaded(spark, extra=None):
    snaps = clean_snapshots(fixtures.snapshots(spark, extra))
    lists = clean_listings(fixtures.listings(spark))
    markets = market_dimension(spark)
    companies = build_companies(snaps, lists, markets)
    return snaps, lists, companies


def test_clean_feeds(spark):
    snaps = clean_snapshots(fixtures.snapshots(spark))
    assert sorted(r.name for r in snaps.collect()) == ["ALPHA", "BETA", "DELTA", "EPSILON"]
    lists = clean_listings(fixtures.listings(spark)).orderBy("name", "date").collect()
    assert [(r.name, r.date.day, r.pea, r.close) for r in lists] == [
        ("ALPHA", 2, True, "11"),
        ("ALPHA", 3, True, "12"),
        ("ZETA", 2, False, "-"),
    ]


def test_companies(spark):
    _, _, companies = _loaded(spark)
    rows = [tuple(r) for r in companies.orderBy("id").select("id", "name", "mid", "symbol", "isin", "boursorama", "euronext").collect()]
    assert rows == [
        (0, "DELTA", 8, "1_DDD", None, "FF1", None),
        (1, "ALPHA", 6, "AAA", "FR0000000001", "1rP", "AAA"),
        (2, "BETA", 5, "BBB", None, "1rA", None),
        (3, "EPSILON", -1, "EE", None, "1gE", None),
        (4, "ZETA", -1, "ZZZ", "FR0000000002", None, "ZZZ"),
    ]
    flags = companies.select("pea", "sector1", "sector2", "sector3").distinct().collect()
    assert [tuple(r) for r in flags] == [(False, "", "", "")]


def test_fan_out_on_shared_names(spark):
    extra = [("2020-01", fixtures.SNAP_FILE, "1rAAAA", "ALPHA", "10.5", 3.0)]
    snaps, lists, companies = _loaded(spark, extra)
    alpha_ids = sorted(r.id for r in companies.where(F.col("name") == "ALPHA").collect())
    assert len(alpha_ids) == 2
    ticks = build_stocks(snaps, companies).where(F.col("cid").isin(alpha_ids)).collect()
    assert len(ticks) == 4  # two ALPHA ticks, each under both ids
    bars = build_daystocks(lists, companies).where(F.col("cid").isin(alpha_ids)).collect()
    assert len(bars) == 4


def test_merged_feeds(spark):
    snaps = clean_snapshots(fixtures.snapshots(spark))
    lists = clean_listings(fixtures.listings(spark))
    merged = merged_feeds(snaps, lists).collect()
    assert len(merged) == 4
    alpha_tick = [r for r in merged if r.directory is not None]
    assert [(r.name, r.isin) for r in alpha_tick] == [("ALPHA", "FR0000000001")]
    assert merged_feeds(snaps, lists, keep_unlisted=True).count() == 7
    assert listed_names_only(snaps, lists).count() == 1


def test_unmatched_audit(spark):
    snaps, _, _ = _loaded(spark)
    companies = spark.createDataFrame([(0, "ALPHA"), (1, "ALPHA"), (2, "BETA")], "id long, name string")
    row = unmatched_tick_audit(snaps, companies).first()
    assert (row.unmatched, row.matched) == (2, 2)
