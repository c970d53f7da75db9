"""Every job against its reference SQL, over the odd-rows tables and the smallest scale."""

import os

import pytest

from oracle import compare, duckdb_over
from quotelake.plans import jobs
from quotelake.plans import reference_sql as sql

# job name -> reference SQL constant; jobs whose results are not fixed row for row (a top-k
# with ties at the cut, a pivot whose columns depend on the data) are tested elsewhere.
CASES = {
    name: getattr(sql, f"{name.upper()}_SQL")
    for name in [
        "clean_snapshots", "clean_listings", "merged_feeds", "build_companies", "build_stocks",
        "build_daystocks", "full_load", "price_view", "tick_series", "daily_close_series",
        "candlestick_series", "daily_summary", "daily_report", "correlation_matrix",
        "bollinger_rolling", "bollinger_stored", "adhoc_sql", "snapshot_manifest", "snapshot_scan",
        "listing_tsv_scan", "listing_xlsx_scan", "tolerant_listing_scan", "market_dimension",
        "table_write", "partitioned_write", "parameterized_sql", "feed_file_counts",
        "normalize_headers", "coalesce_synonyms", "company_defaults", "drop_nv_symbols",
        "drop_zero_volume", "require_isin", "drop_incomplete_bars", "dedupe_listings",
        "next_open_as_close", "pea_eligibility", "snapshot_timestamps", "listing_dates",
        "split_symbols", "clean_numbers", "clean_decimal_comma_numbers", "dash_to_null",
        "bar_midpoint_range", "union_files", "union_feeds", "file_limit", "listed_names_only",
        "backfill_isin", "match_companies", "assign_market", "ticks_to_companies",
        "listings_to_companies", "distinct_identities", "first_market_per_prefix",
        "dense_company_ids", "unmatched_tick_audit", "select_range", "zoom_range",
        "trailing_period", "name_prefix_search", "average_duplicate_ticks", "moving_average",
        "moving_stddev", "chronological_order", "company_directory", "bollinger_close_bars",
        "pending_snapshot_files", "late_snapshot_files", "copied_snapshot_files", "unmatched_names",
        "extend_companies", "intraday_bars", "feed_reconciliation", "company_refresh",
        "incremental_tick_load", "monthly_correlation", "tick_change_since_close",
        "streaming_intraday_bars",
    ]
}

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections():
    root = os.environ["TEST_DATA_DIR"]
    return {f: (os.path.join(root, f), duckdb_over(os.path.join(root, f))) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, connections, folder, name):
    path, con = connections[folder]
    got = getattr(jobs, name)(spark, path).toPandas()
    want = con.sql(CASES[name]).df()
    problems = compare(got, want)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_pivot_matches_duckdb_pivot(spark, connections, folder):
    path, con = connections[folder]
    got = jobs.price_pivot(spark, path).toPandas()
    want = con.sql(
        "PIVOT (SELECT date, 'c' || cid AS c, value FROM stocks WHERE date IS NOT NULL) "
        "ON c USING avg(value) GROUP BY date"
    ).df()
    assert sorted(got.columns) == sorted(want.columns)
    ids = [int(c[1:]) for c in got.columns[1:]]
    assert ids == sorted(ids)
    problems = compare(got, want[list(got.columns)])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", FOLDERS)
def test_earliest_rows_take_the_smallest_dates(spark, connections, folder):
    path, con = connections[folder]
    got = jobs.earliest_rows(spark, path, n=50).toPandas()
    want = con.sql(
        f"WITH cs AS ({sql.CLEAN_SNAPSHOTS_SQL}) SELECT date FROM cs ORDER BY date ASC NULLS LAST LIMIT 50"
    ).df()
    assert list(got["date"].astype(str)) == list(want["date"].astype(str))
