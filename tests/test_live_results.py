"""Bars and bands kept current by batches that come in any order."""

import datetime as dt
import os
import random
import tempfile

import pytest

from oracle import compare, duckdb_over
from quotelake.operators.bars import intraday_bars
from quotelake.plans import jobs
from quotelake.plans import reference_sql as sql
from quotelake.schemas import STOCKS
from quotelake.streaming.live import live_bands, live_bars, start_live_result


def _ticks():
    """Made-up ticks of four companies (one without an id) over two months, with repeats and gaps."""
    rng = random.Random(5)
    start = dt.datetime(2021, 1, 30, 9)
    rows = []
    for cid in (1, 2, 3, None):
        for _ in range(90):
            at = start + dt.timedelta(days=rng.choice([0, 1, 2, 9]), minutes=rng.randrange(0, 480, 7))
            rows.append((at, cid, rng.choice([None, 5.0, float(rng.randrange(1, 99))]), 1.0))
    rows += rows[:20] + [(None, 1, 3.0, 1.0)]
    rng.shuffle(rows)
    return rows


def _same(got, want):
    assert not (problems := compare(got.toPandas(), want.toPandas())), "\n".join(problems)


def test_a_late_tick_rewrites_only_what_it_reaches(spark):
    at = dt.datetime(2021, 1, 4, 9)
    rows = [(at + dt.timedelta(hours=h, minutes=m), 1, float(h + m), 1.0) for h in range(8) for m in range(15)]
    result = live_bands(tempfile.mkdtemp())
    result.update(spark.createDataFrame(rows, STOCKS), 0)
    result.update(spark.createDataFrame([(at + dt.timedelta(hours=2, minutes=30), 1, 7.0, 1.0)], STOCKS), 1)
    rebuilt = spark.read.parquet(os.path.join(result.root, "rebuilt", "load=1")).collect()
    assert sorted(r.slot.hour for r in rebuilt) == [11, 12, 13]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_streamed_bands_match_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = duckdb_over(path).sql(sql.BOLLINGER_ROLLING_SQL).df()
    assert not (problems := compare(jobs.streaming_bands(spark, path).toPandas(), want)), "\n".join(problems)
