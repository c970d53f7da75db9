"""Landed files kept as bytes. Names and prices in the small files are made up for the test."""

import pickle
import uuid

import pandas as pd
from pyspark.sql import functions as F

from quotelake.plans import jobs
from quotelake.plans.warehouse import Warehouse, landed_tick_load, partitioned_write, scratch_folder
from quotelake.schemas import COMPANIES, LISTING_COLUMNS, LOADED_FILES, STOCKS
from quotelake.sources.raw_files import decode_raw_files, feed_rows, skipped_files

DAILY = "/landing/daily/Euronext_Equities_"
SNAP = "/landing/intraday/2020-01/snap 2020-01-02 09:0{}:00.000000.pkl"


def _snapshot(**columns) -> bytes:
    return pickle.dumps(pd.DataFrame(columns))


def _files(spark, files: dict):
    return spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary")


def test_headers_quotes_and_missing_values(spark):
    files = {
        DAILY + "a.csv": '﻿"Name"\t"Last Date/Time"\tOpen \tOther\r\n"A\tB"\t09:00\t\tx\r\nnan\t\t1,5\ty\r\n'.encode(),
        DAILY + "b.CSV": b'Name\tISIN\nCut\t"FR00',
        DAILY + "c.txt": b"Name\nC\n",
        DAILY + "d.xlsx": b"PK no workbook",
        DAILY + "e.csv": b"",
        SNAP.format(1): _snapshot(volume=[1.0, None], last=["1.5", None], name=["nan", "B"], symbol=["1rPB", "1rPC"]),
        SNAP.format(2): _snapshot(volume=[1.0], last=["1"], name=["C"], symbol=["1rPC"])[:-40],
    }
    decoded = decode_raw_files(_files(spark, files), trusted=True)
    rows = {(r.feed, r.name, r.last_date_time, r.open, r.last, r.snapshot_volume) for r in feed_rows(decoded).collect()}
    assert rows == {
        ("daily", "A\tB", "09:00", None, None, None),
        ("daily", "nan", None, "1,5", None, None),
        ("intraday", "nan", None, None, "1.5", 1.0),
        ("intraday", "B", None, None, None, None),
    }
    skipped = {r.path: r.reason for r in skipped_files(decoded).collect()}
    assert set(skipped) == set(files) - {DAILY + "a.csv", SNAP.format(1)} and all(skipped.values())


def test_decoded_files_hold_the_lines_of_the_tables(spark, sf001):
    rows = jobs.raw_landing_decode(spark, sf001).cache()
    for feed, table, columns in (
        ("daily", "listings", ["file_name", *LISTING_COLUMNS]),
        ("intraday", "snapshots", ["directory", "file_name", "symbol", "name", "last", "volume"]),
    ):
        own = rows.where(F.col("feed") == feed)
        if feed == "intraday":
            own = own.withColumn("volume", F.col("snapshot_volume"))
        stored = spark.read.parquet(f"{sf001}/{table}.parquet")
        both = stored.select("file_name").intersect(own.select("file_name"))
        own, stored = (t.join(both, "file_name", "left_semi").select(columns) for t in (own, stored))
        assert own.count() > 100
        assert own.exceptAll(stored).count() == 0 and stored.exceptAll(own).count() == 0


def test_unreadable_snapshot_is_loaded_once_it_can_be_read(spark):
    root = scratch_folder(spark, f"landed-test-{uuid.uuid4().hex}")
    wh = Warehouse(spark, root)
    spark.createDataFrame([(7, "B", *[None] * 9)], COMPANIES).write.parquet(wh.path("companies"))
    spark.createDataFrame([], LOADED_FILES).write.parquet(wh.path("loaded_files"))
    partitioned_write(spark.createDataFrame([], STOCKS), wh.batch_path("stocks", 0))
    first = _snapshot(symbol=["1rPB"], name=["B"], last=["1.5"], volume=[10.0])
    second = _snapshot(symbol=["1rPB"], name=["B"], last=["2.5"], volume=[20.0])

    def load(**content):
        files = _files(spark, {SNAP.format(k[1:]): v for k, v in content.items()})
        ticks = landed_tick_load(spark, files, root, "/landing/intraday", trusted=True)
        return [(r.cid, r.value, r.volume) for r in ticks.collect()]

    assert load(_1=first, _2=second[:-40]) == [(7, 1.5, 10.0)]
    assert [r.path for r in spark.read.parquet(wh.path("skipped_files")).collect()] == [SNAP.format(2)]
    assert load(_1=first, _2=second) == [(7, 2.5, 20.0)]
    assert load(_1=first, _2=second) == []
    assert wh.read("stocks").count() == 2 and wh.read("loaded_files").count() == 2
