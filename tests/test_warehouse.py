import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import fixtures
from quotelake.operators.files import snapshot_path
from quotelake.plans.warehouse import (
    Warehouse,
    full_load,
    incremental_tick_load,
    partitioned_write,
    read_partitioned,
    table_write,
    warehouse_series,
)
from quotelake.schemas import DAYSTOCKS, FEED_FILES, SNAPSHOTS, STOCKS
from quotelake.sources.markets import market_dimension

ROOT = "/landing/intraday"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="quotelake-test-")


def _stocks(spark):
    rows = [
        (dt.datetime(2021, 1, 4, 10), 1, 10.0, 5.0),
        (dt.datetime(2021, 1, 4, 10), 1, 10.0, 5.0),
        (dt.datetime(2021, 2, 1, 10), 2, None, None),
        (None, 3, 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, STOCKS)


def test_table_write_modes(spark):
    path = os.path.join(_scratch(), "t")
    stocks = _stocks(spark)
    table_write(stocks, path, mode="overwrite")
    table_write(stocks.select(*reversed(stocks.columns)), path, mode="append")
    with pytest.raises(Exception):
        table_write(stocks, path, mode="error")
    back = spark.read.parquet(path)
    assert back.columns == STOCKS.fieldNames()
    assert back.count() == 8
    assert back.where(F.col("cid") == 1).select("value").distinct().collect()[0][0] == 10.0


def test_partitioned_layout(spark):
    path = os.path.join(_scratch(), "stocks")
    partitioned_write(_stocks(spark), path)
    months = sorted(d for d in os.listdir(path) if d.startswith("month="))
    assert months == ["month=2021-01", "month=2021-02", "month=__HIVE_DEFAULT_PARTITION__"]
    back = read_partitioned(spark, path, STOCKS)
    assert back.count() == 4
    assert back.where(F.col("month").isNull()).count() == 1
    plan = back.where((F.col("month") == "2021-01") & (F.col("cid") == 1))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "PushedFilters: [IsNotNull(cid), EqualTo(cid,1)]" in plan


def test_range_reads_prune_month_folders(spark):
    from quotelake.operators.series import select_range, tick_series

    root = _scratch()
    partitioned_write(_stocks(spark), os.path.join(root, "stocks", "load=0"))
    facts = Warehouse(spark, root).facts("stocks")
    kept = select_range(facts, [1], "2021-01-01", "2021-01-31")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan and ">= 2021-01)" in plan
    assert kept.count() == 2
    assert [r.value for r in tick_series(facts, [1, 2], "2021-01-01", "2021-02-02").collect()] == [10.0, 10.0, None]


def _manifest(spark, snapshots):
    rows = snapshots.select("directory", "file_name").distinct().collect()
    data = [(f"{ROOT}/{r.directory}/{r.file_name}", "intraday", r.directory, r.file_name, 1, dt.datetime(2021, 1, 1), None) for r in rows]
    return spark.createDataFrame(data, FEED_FILES)


def test_full_then_incremental_load_is_restartable(spark):
    wh_root = _scratch()
    snaps = fixtures.snapshots(spark)
    counts = {r.table: r.rows for r in full_load(spark, snaps, fixtures.listings(spark), market_dimension(spark), wh_root, ROOT).collect()}
    assert counts == {"markets": 10, "companies": 5, "daystocks": 2, "stocks": 4}
    again = {r.table: r.rows for r in full_load(spark, snaps, fixtures.listings(spark), market_dimension(spark), wh_root, ROOT).collect()}
    assert again == counts

    later = "snap 2020-01-03 09:00:00.250000.pkl"
    new_rows = [("2020-01", later, "1rPAAA", "ALPHA", "10.5", 50.0), ("2020-01", later, "1rABBB", "BETA", "1 300", 6.0)]
    all_snaps = snaps.unionByName(spark.createDataFrame(new_rows, SNAPSHOTS))
    manifest = _manifest(spark, all_snaps)
    wh = Warehouse(spark, wh_root)

    # A stop after the ticks are written but before the ledger update: the rerun rewrites the
    # same batch folder instead of appending it a second time.
    first = incremental_tick_load(spark, all_snaps, manifest, wh_root, ROOT)
    assert sorted(r.value for r in first.collect()) == [10.5, 1300.0]
    ledger = spark.read.parquet(wh.path("loaded_files"))
    batch = ledger.agg(F.max("batch_id")).first()[0]
    ledger.where(F.col("batch_id") < batch).write.mode("overwrite").parquet(wh.path("loaded_files") + "_rolled_back")
    spark.read.parquet(wh.path("loaded_files") + "_rolled_back").write.mode("overwrite").parquet(wh.path("loaded_files"))
    rerun = incremental_tick_load(spark, all_snaps, manifest, wh_root, ROOT)
    assert rerun.count() == 2
    assert wh.read("stocks").count() == 6
    nothing_new = incremental_tick_load(spark, all_snaps, manifest, wh_root, ROOT)
    assert nothing_new.count() == 0
    assert wh.read("stocks").count() == 6
    names = {r.name for r in spark.read.parquet(wh.path("loaded_files")).collect()}
    assert names == {r.path for r in manifest.collect()}
    assert {r.id for r in wh.read("companies").collect()} == {0, 1, 2, 3, 4}

    # A new full load starts over: earlier incremental batches and ledger entries are gone.
    rebuilt = {r.table: r.rows for r in full_load(spark, snaps, fixtures.listings(spark), market_dimension(spark), wh_root, ROOT).collect()}
    assert rebuilt == counts
    assert {r.batch_id for r in spark.read.parquet(wh.path("loaded_files")).collect()} == {0}


def test_streaming_ingest_is_exactly_once(spark):
    from quotelake.streaming.ingest import read_ingested, start_tick_ingest

    base = _scratch()
    landing = os.path.join(base, "landing")
    snaps = fixtures.snapshots(spark)
    companies = spark.createDataFrame([(0, "ALPHA"), (1, "BETA"), (2, "DELTA")], "id long, name string")
    snaps.repartition(3).write.parquet(landing)
    q = start_tick_ingest(spark, landing, companies, os.path.join(base, "stocks"), os.path.join(base, "cp"), max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    # A second run over the same landing folder finds nothing new.
    q = start_tick_ingest(spark, landing, companies, os.path.join(base, "stocks"), os.path.join(base, "cp"), max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    got = sorted((r.cid, r.value) for r in read_ingested(spark, os.path.join(base, "stocks")).collect())
    assert got == [(0, 10.0), (1, 1234.5), (2, None)]


def test_stream_into_a_loaded_warehouse_keeps_its_ticks(spark):
    from quotelake.streaming.ingest import start_tick_ingest

    base = _scratch()
    wh = Warehouse(spark, os.path.join(base, "warehouse"))
    snaps = fixtures.snapshots(spark)
    full_load(spark, snaps, fixtures.listings(spark), market_dimension(spark), wh.root, ROOT)
    before = wh.read("stocks").count()
    late = [("2020-01", "snap 2020-01-03 09:00:00.250000.pkl", "1rPAAA", "ALPHA", "10.5", 50.0)]
    streamed = spark.createDataFrame(late, SNAPSHOTS)
    streamed.write.parquet(os.path.join(base, "landing"))
    query = start_tick_ingest(
        spark, os.path.join(base, "landing"), wh.read("companies"), wh.path("stocks"), os.path.join(base, "cp"),
        available_now=True, ledger=wh, intraday_root=ROOT,
    )
    query.awaitTermination()
    assert wh.read("stocks").count() == before + 1
    everything = snaps.unionByName(streamed)
    assert incremental_tick_load(spark, everything, _manifest(spark, everything), wh.root, ROOT).count() == 0
    assert wh.read("stocks").count() == before + 1


def test_series_from_the_warehouse_read_only_their_months(spark):
    wh = Warehouse(spark, _scratch())
    partitioned_write(_stocks(spark), wh.batch_path("stocks", 0))
    later = [(dt.datetime(2021, 1, 5), 1, 12.0, 1.0), (dt.datetime(2021, 1, 5, 9), 1, 13.0, 1.0)]
    partitioned_write(spark.createDataFrame(later, STOCKS), wh.batch_path("stocks", 1))
    bars = [(dt.datetime(2021, 1, d), 1, 1.0, 10.0 + d, 3.0, 1.0, 9.0, 2.0, 0.5) for d in (5, 4, 6)]
    partitioned_write(spark.createDataFrame(bars, DAYSTOCKS), wh.batch_path("daystocks", 0))
    found = warehouse_series(spark, wh.root, [1], "2021-01-04", "2021-01-05")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(month") == 2
    rows = [tuple(r) for r in found.collect()]
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)
    at = dt.datetime(2021, 1, 5)
    assert {r for r in rows if r[1] == at} == {("tick", at, 1, 12.0, None, None), ("daily", at, 1, 15.0, 2.0, 0.5)}
    assert ("daily", dt.datetime(2021, 1, 4), 1, 14.0, 2.0, 0.5) in rows and max(r[1] for r in rows) == at
