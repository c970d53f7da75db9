"""Bars rolled up from ticks, and the comparison of ticks with daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _number(name: str) -> Column:
    """A double column with NaN read as null."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def intraday_bars(stocks: DataFrame, minutes: int = 30) -> DataFrame:
    """Open, high, low and close per company and bar of ``minutes``, counted from midnight.

    Ticks of one company and capture time first become one price, their mean, so batches loaded
    twice change nothing. ``ticks`` counts the capture times with a price; bars without any are
    left out. A price exactly on a boundary belongs to the later bar.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError(f"a bar must divide the day's 1440 minutes, not last {minutes}")
    valued = stocks.select("date", "cid", _number("value").alias("value")).where("date is not null and value is not null")
    prices = valued.groupBy("date", "cid").agg(F.avg("value").alias("value"))
    bars = prices.groupBy(F.window("date", f"{minutes} minutes").alias("bar"), "cid").agg(
        F.min_by("value", "date").alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", "date").alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(F.col("bar.start").alias("date"), "cid", "open", "high", "low", "close", "ticks")


def feed_reconciliation(stocks: DataFrame, daystocks: DataFrame) -> DataFrame:
    """Per company and day: counts and price ranges of both feeds, and ticks outside the bar.

    A day that only one feed has appears with a count of 0 for the other. Rows without a date or
    company (-1) are left out. Equal prices of a day are counted before the feeds are joined, so
    repeated ticks are not shuffled.
    """
    dated = lambda df: df.where("date is not null and cid <> -1").withColumn("day", F.to_date("date"))
    ticks = dated(stocks).groupBy("day", "cid", _number("value").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    bars = dated(daystocks).groupBy("day", "cid").agg(
        F.count(F.lit(1)).alias("bars"), F.min(_number("low")).alias("bar_low"), F.max(_number("high")).alias("bar_high")
    )
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    both = ticks.join(bars, ["day", "cid"], "full").groupBy("day", "cid", "bars", "bar_low", "bar_high")
    outside = (F.col("value") < F.col("bar_low")) | (F.col("value") > F.col("bar_high"))
    found = both.agg(
        total(F.col("value").isNotNull()).alias("ticks"),
        F.min("value").alias("tick_low"),
        F.max("value").alias("tick_high"),
        total(outside).alias("outside"),
    )
    return found.select(
        "day", "cid", "ticks", "tick_low", "tick_high", F.coalesce("bars", F.lit(0)).alias("bars"), "bar_low", "bar_high", "outside"
    )


def change_since_close(stocks: DataFrame, daystocks: DataFrame) -> DataFrame:
    """Each dated tick with the close of its company's last bar before that day.

    Returns ``date``, ``cid``, ``value``, ``bar_date``, ``close`` and ``change`` (0.02 for 2 % more).
    Of bars at one time the greatest close counts; bars without a date or close don't. Ticks without
    an earlier bar, and those of no company (-1), have none.

    The bar is looked up once for each company and day, in slices of a month; the last bar of each
    month is handed on to the later ones, so no task reads the whole history of a company.
    """
    none = F.lit(None).cast("timestamp_ntz")
    closes = daystocks.where(F.col("date").isNotNull() & _number("close").isNotNull() & (F.col("cid") != -1))
    bars = closes.groupBy("cid", F.col("date").alias("at")).agg(F.max("close").alias("close")).withColumn("bar_date", F.col("at"))
    day = F.date_trunc("day", "date").cast("timestamp_ntz")
    ticks = stocks.where("date is not null").select("date", "cid", "value", day.alias("at"))
    days = ticks.where("cid <> -1").select("cid", "at").distinct().withColumns({"close": F.lit(None).cast("double"), "bar_date": none})
    both = bars.unionByName(days).withColumn("month", F.trunc(F.to_date("at"), "month"))
    bar = F.when(F.col("bar_date").isNotNull(), F.struct("bar_date", "close"))
    # A bar at midnight is no earlier one for its own day, so it comes after the day's lookup.
    order = Window.partitionBy("cid", "month").orderBy("at", F.col("bar_date").isNotNull())
    placed = both.withColumn("bar", F.last(bar, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    months = both.groupBy("cid", "month").agg(F.max(bar).alias("last"))
    earlier = Window.partitionBy("cid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("cid", "month", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = placed.where("bar_date is null").join(carried, ["cid", "month"]).select("cid", "at", F.coalesce("bar", "carried").alias("bar"))
    change = F.when(F.col("bar.close") != 0, _number("value") / F.col("bar.close") - 1)
    return ticks.join(found, ["cid", "at"], "left").select("date", "cid", "value", "bar.bar_date", "bar.close", change.alias("change"))
