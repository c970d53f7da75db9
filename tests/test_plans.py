"""Plan shape and result properties over the smallest scale."""

import os

import pytest
from pyspark.sql import functions as F

from quotelake.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_range_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.tick_series(spark, small, ids=[1, 2], start="2020-01-01", end="2020-02-01"))
    assert "In(cid, [1,2])" in plan
    assert "GreaterThanOrEqual(date,2020-01-01T00:00)" in plan
    assert "LessThanOrEqual(date,2020-02-01T00:00)" in plan
    assert "ReadSchema: struct<date:timestamp_ntz,cid:bigint,value:double>" in plan


def test_dimension_joins_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(jobs.build_stocks(spark, small))
    assert "BroadcastHashJoin" in _plan(jobs.build_daystocks(spark, small))


@pytest.mark.parametrize(
    "name",
    ["clean_snapshots", "clean_listings", "build_stocks", "build_daystocks", "merged_feeds", "bollinger_rolling",
     "moving_average", "daily_report", "match_companies", "tolerant_listing_scan", "normalize_headers"],
)
def test_no_python_on_executors(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_company_pairs_are_not_shuffled(spark, small):
    spark.conf.set("quotelake.correlation.blockCompanies", "9")
    try:
        matrix = jobs.correlation_matrix(spark, small)
        plan = _plan(matrix)
        companies = matrix.select("cid_a").distinct().count()
        assert matrix.count() == companies**2 > 81
    finally:
        spark.conf.unset("quotelake.correlation.blockCompanies")
    assert "Exchange" not in plan[: plan.index("MapInPandas")]


def _text(v) -> str:
    # Sums of floats may differ in the last bits with the partitioning; compare 10 digits.
    if v is None:
        return ""
    return f"{v:.10g}" if isinstance(v, float) else str(v)


def _rows(df):
    return sorted(tuple(_text(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["bollinger_rolling", "dense_company_ids", "clean_listings", "correlation_matrix", "moving_stddev"])
def test_results_do_not_depend_on_partitioning(spark, small, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(jobs, name)(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = _rows(getattr(jobs, name)(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_bands_bracket_the_mean(spark, small):
    bands = jobs.bollinger_rolling(spark, small).where(F.col("sma").isNotNull())
    assert bands.count() > 0
    assert bands.where((F.col("lower") > F.col("sma")) | (F.col("sma") > F.col("upper"))).count() == 0


def test_correlation_is_symmetric(spark, small):
    corr = jobs.correlation_matrix(spark, small)
    mirrored = corr.select(F.col("cid_b").alias("cid_a"), F.col("cid_a").alias("cid_b"), F.col("n").alias("n2"), F.col("corr").alias("c2"))
    joined = corr.join(mirrored, ["cid_a", "cid_b"])
    assert joined.count() == corr.count()
    assert joined.where((F.col("n") != F.col("n2")) | (F.abs(F.col("corr") - F.col("c2")) > 1e-12)).count() == 0
    assert joined.where(F.col("corr").isNull() != F.col("c2").isNull()).count() == 0
    diagonal = corr.where(F.col("cid_a") == F.col("cid_b")).select("corr").distinct().collect()
    assert {r.corr for r in diagonal} <= {1.0, None}


def test_dense_ids_have_no_gaps(spark, small):
    ids = [r.id for r in jobs.dense_company_ids(spark, small).collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_small_buckets_split_hot_companies_without_changing_results(spark, small):
    # The company present at every capture time spans many 50-row buckets here.
    whole = _rows(jobs.moving_stddev(spark, small))
    spark.conf.set("quotelake.rolling.bucketRows", "50")
    try:
        split = _rows(jobs.moving_stddev(spark, small))
    finally:
        spark.conf.unset("quotelake.rolling.bucketRows")
    assert split == whole
