"""The daily table: grouped bars and their display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.series import in_time_order, select_range

SUMMARY_KEYS = ["date", "cid", "open", "close", "mean", "std"]


def daily_summary(daystocks: DataFrame, ids, start, end) -> DataFrame:
    """Lowest low and highest high per (date, cid, open, close, mean, std) group.

    Grouping on the prices as well as the keys means only bars equal in all six merge (nulls
    equal nulls). Output ``date, cid, min, max, begin, end, mean, std`` in date order.
    """
    grouped = (
        select_range(daystocks, ids, start, end)
        .groupBy(*SUMMARY_KEYS)
        .agg(F.min("low").alias("min"), F.max("high").alias("max"))
    )
    return in_time_order(
        grouped.select(
            "date",
            "cid",
            "min",
            "max",
            F.col("open").alias("begin"),
            F.col("close").alias("end"),
            "mean",
            "std",
        )
    )


REPORT_NUMBERS = ["min", "max", "begin", "end", "mean", "std"]


def two_decimals(col: str):
    """Two-decimal text of a double: exact binary value, ties to even, no grouping."""
    return F.expr(f"format_number(`{col}`, '0.00')")


def daily_report(summary: DataFrame) -> DataFrame:
    """The daily summary as display text: ``YYYY-MM-DD`` dates, numbers with two decimals."""
    return summary.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "cid",
        *[two_decimals(c).alias(c) for c in REPORT_NUMBERS],
    )
