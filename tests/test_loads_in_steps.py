"""Loads that run again after a stop, and bars that don't depend on how files are split.

All companies, files and prices here are made up for the tests.
"""

import itertools
import random

import pytest
from pyspark.sql import functions as F

import fixtures
from quotelake.operators.files import snapshot_path
from quotelake.plans import bar_loads, warehouse
from quotelake.plans.feeds import clean_listings, clean_snapshots
from quotelake.plans.model import build_daystocks, build_stocks
from quotelake.schemas import COMPANIES, LISTING_COLUMNS, LISTINGS, LOADED_FILES, MARKETS

ROOT = "/landing/intraday"
STORED = [(7, "ALPHA", 1, "AAA", "FR0000000001", "1rP", "AAA", False, "", "", "")]


class Stopped(Exception):
    pass


def stop_before_write(monkeypatch, module, number):
    """Let the ``number``th write from now on, and all later ones, fail."""
    writes = itertools.count()
    for name in ("partitioned_write", "table_write"):
        write = getattr(module, name)

        def counted(*args, write=write, **kwargs):
            if next(writes) >= number:
                raise Stopped
            return write(*args, **kwargs)

        monkeypatch.setattr(module, name, counted)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def stored(spark):
    """A warehouse whose companies lack some of the feeds' names, with one of two files loaded."""
    later = ("2020-02", "snap 2020-02-03 09:00:00.pkl", "1rABBB", "BETA", "9", 1.0)
    snapshots = fixtures.snapshots(spark, [later])
    loaded = snapshots.where("directory = '2020-01'").select(snapshot_path(ROOT).alias("name")).distinct()
    ledger = loaded.withColumns({"batch_id": F.lit(0).cast("long"), "loaded_at": F.lit("2020-01-03").cast("timestamp_ntz")})
    wh = warehouse.Warehouse(spark, warehouse.scratch_folder(spark, "test"))
    companies = spark.createDataFrame(STORED, COMPANIES)
    ticks = build_stocks(clean_snapshots(snapshots.where("directory = '2020-01'")), companies)
    wh.store({"companies": companies, "stocks": ticks, "loaded_files": ledger.select(*LOADED_FILES.fieldNames())})
    return wh, snapshots


def refresh(spark, wh, snapshots):
    markets = spark.createDataFrame([(1, "", "", "1rP", "", "")], MARKETS)
    return warehouse.company_refresh(spark, snapshots, fixtures.listings(spark), markets, wh.root, ROOT)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_company_refresh_after_a_stop(spark, stored, monkeypatch, writes):
    wh, snapshots = stored
    with monkeypatch.context() as patched:
        stop_before_write(patched, warehouse, writes)
        if writes < 2:
            with pytest.raises(Stopped):
                refresh(spark, wh, snapshots)
        else:
            assert refresh(spark, wh, snapshots).count() == 3
    refresh(spark, wh, snapshots)
    companies = wh.read("companies")
    assert companies.where("id = 7").count() == 1 and companies.select("id").distinct().count() == companies.count()
    assert [r.id for r in companies.orderBy("id").collect()] == list(range(7, 7 + companies.count()))
    loaded = snapshots.where("directory = '2020-01'")
    assert rows(wh.read("stocks")) == rows(build_stocks(clean_snapshots(loaded), companies))
    assert refresh(spark, wh, snapshots).isEmpty()


def listing_files(spark, days=24, seed=2):
    """Listings of a few months, with late, repeated and undated files."""
    rng = random.Random(seed)
    lines = []
    for day in range(days):
        name = f"Euronext_Equities_{2020 + day // 12}-{day % 12 + 1:02d}-{rng.choice(['05', '20'])}"
        for isin in rng.sample(["FR0000000001", "FR0000000002", "FR0000000003"], 2):
            cells = {"isin": isin, "ticker": "T", "open": str(rng.choice(["-", 1, 2, 3])), "high": "4", "low": "1", "volume": "5"}
            lines += [(f"{name}{copy}.csv", cells) for copy in rng.choice([[""], ["", "_copy"]])]
    lines += [("Euronext_Equities_latest.csv", {"isin": "FR0000000001", "ticker": "T", "open": "9", "high": "4", "low": "1", "volume": "5"})]
    return spark.createDataFrame([(f, *[cells.get(c) for c in LISTING_COLUMNS]) for f, cells in lines], LISTINGS)


@pytest.mark.parametrize("parts", [1, 4])
def test_bars_do_not_depend_on_the_order_of_files(spark, parts):
    listings = listing_files(spark)
    wh = warehouse.Warehouse(spark, warehouse.scratch_folder(spark, "test"))
    wh.store({"companies": spark.createDataFrame(STORED, COMPANIES)})
    for part in range(parts):
        bars = bar_loads.incremental_bar_load(spark, listings.where(F.pmod(F.xxhash64("file_name"), F.lit(parts)) == part), wh.root)
    expected = rows(build_daystocks(clean_listings(listings), wh.read("companies")))
    assert rows(bars) == expected
    assert rows(bar_loads.incremental_bar_load(spark, listings, wh.root)) == expected


def test_bar_load_after_a_stop_at_each_write(spark, monkeypatch):
    listings = listing_files(spark)
    early = F.col("file_name") < "Euronext_Equities_2021"
    wh = warehouse.Warehouse(spark, warehouse.scratch_folder(spark, "test"))
    wh.store({"companies": spark.createDataFrame(STORED, COMPANIES)})
    before = rows(bar_loads.incremental_bar_load(spark, listings.where(early), wh.root))
    for writes in range(3):
        with monkeypatch.context() as patched:
            stop_before_write(patched, bar_loads, writes)
            with pytest.raises(Stopped):
                bar_loads.incremental_bar_load(spark, listings, wh.root)
        assert rows(wh.read("daystocks")) == before
    expected = rows(build_daystocks(clean_listings(listings), wh.read("companies")))
    assert rows(bar_loads.incremental_bar_load(spark, listings, wh.root)) == expected != before
