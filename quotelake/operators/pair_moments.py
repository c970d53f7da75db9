"""How the prices of each pair of companies move together, in figures that add up over time.

For each month and pair: the number of shared capture times, both means, and the sums of squared
and of mixed deviations from them. Rows of several months merge into those of the whole period,
so correlations over any run of months need no ticks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.correlation import BLOCK_CONF, runs
from quotelake.operators.joins import checked_broadcast
from quotelake.operators.storage import settle

# Ship this module's executor-side code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS = ["n", "mean_a", "mean_b", "ss_a", "ss_b", "sp"]
_SUMS = "month long, cid_a long, cid_b long, n long, mean_a double, mean_b double, ss_a double, ss_b double, sp double"

# Prices that one task compares, and price pairs that it holds at a time.
_TASK_ROWS = 1 << 21
_VISITED = 1 << 20


def _moments(pair: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """``MOMENTS`` of the prices x and y of each pair, by its number.

    Prices are taken relative to one of their own, so a constant side has exactly zero deviations.
    """
    n = np.bincount(pair)
    means, apart = [], []
    for v in (x, y):
        base = np.zeros(len(n))
        base[pair] = v
        means.append(base + np.bincount(pair, v - base[pair]) / n)
        apart.append(v - means[-1][pair])
    a, b = apart
    return [n, *means, np.bincount(pair, a * a), np.bincount(pair, b * b), np.bincount(pair, a * b)]


def _fold(prices: pd.DataFrame) -> Iterator[list[np.ndarray]]:
    """Companies and moments of the pairs in ``date, cid, value, own``.

    With two blocks (``own``), only pairs across them count. All prices of one company are compared at
    once, those of a few companies at a time, so every pair comes out whole.
    """
    prices = prices.sort_values(["date", "own", "cid"], ignore_index=True)
    date, cid, value, own = (prices[c].to_numpy() for c in ("date", "cid", "value", "own"))
    cids, company = np.unique(cid, return_inverse=True)
    rows = np.arange(len(prices))
    end = np.searchsorted(date, date, "right")
    first = rows + 1
    if own.min() != own.max():
        later = np.append(0, np.cumsum(own == own.max()))
        first = end - np.where(own == own.max(), 0, later[end] - later[np.searchsorted(date, date)])
    order = np.argsort(company, kind="stable")
    count = (end - first)[order]
    after = np.cumsum(count)
    # Cuts lie between companies.
    cuts = np.searchsorted(company[order], company[order][np.searchsorted(after, np.arange(_VISITED, after[-1], _VISITED))])
    for s, e in zip([0, *cuts], [*cuts, len(order)]):
        own_count = count[s:e]
        if not own_count.any():
            continue
        i = np.repeat(order[s:e], own_count)
        j = np.arange(len(i)) + np.repeat(first[order[s:e]] - np.cumsum(own_count) + own_count, own_count)
        pairs, number = np.unique(company[i] * len(cids) + company[j], return_inverse=True)
        n, mean_a, mean_b, ss_a, ss_b, sp = _moments(number, value[i], value[j])
        a, b = pairs // len(cids), pairs % len(cids)
        turned = a > b
        swap = lambda p, q: (np.where(turned, q, p), np.where(turned, p, q))
        yield [*swap(cids[a], cids[b]), n, *swap(mean_a, mean_b), *swap(ss_a, ss_b), sp]


def _month_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in _SUMS.split(", ")]
    for (month, _, _), prices in runs(batches, _TASK):
        for columns in _fold(prices):
            yield pd.DataFrame(dict(zip(names[1:], columns))).assign(month=month)[names]


# What a task compares: the prices of one month, or of two company blocks in it.
_TASK = ["month", "block_a", "block_b"]


def correlation(n: Column, ss_a: Column, ss_b: Column, sp: Column) -> Column:
    """Pearson correlation of moments; null with fewer than two times or a constant side."""
    scale = F.sqrt(ss_a) * F.sqrt(ss_b)
    return F.when((n >= 2) & (scale > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sp / scale)))


def monthly_correlation(stocks: DataFrame, block: int | None = None) -> DataFrame:
    """Moments and correlation of each pair of companies in each month with shared capture times.

    Prices are first averaged for each capture time and company, without nulls and NaN; rows
    without a date don't count. Returns ``month`` (its first day), ``cid_a`` < ``cid_b``, ``n``,
    ``mean_a``, ``mean_b``, ``ss_a``, ``ss_b``, ``sp`` and ``corr``.

    A task has the prices of a month and returns its pairs as they are stored. Only a month with very
    many prices, or more than ``block`` companies, is divided by pairs of company blocks.
    """
    block = block or int(stocks.sparkSession.conf.get(BLOCK_CONF, None) or 1 << 20)
    value = F.nanvl("value", F.lit(None).cast("double"))
    # Months since 1970.
    month = ((F.year("date") - 1970) * 12 + F.month("date") - 1).cast("long")
    valued = stocks.where(F.col("date").isNotNull() & value.isNotNull()).select("date", "cid", "value")
    rows = F.count(F.lit(1))
    sizes = valued.groupBy(month.alias("month")).agg(
        F.greatest(F.when(rows > _TASK_ROWS, F.ceil(2 * rows / _TASK_ROWS)).otherwise(1), F.ceil(F.count_distinct("cid") / block)).alias("blocks")
    )
    sizes = settle(sizes)
    tasks = sizes.agg(F.sum(F.expr("blocks * (blocks + 1) div 2"))).first()[0] or 1
    priced = valued.groupBy("date", "cid").agg(F.avg("value").alias("value")).withColumn("month", month)
    spread = (
        priced.join(checked_broadcast(sizes), "month")
        .withColumns({"own": F.pmod(F.xxhash64("cid"), "blocks"), "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
        .select("month", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "date", "cid", "value", "own")
    )
    # The number is given because a task makes far more rows than it reads.
    dealt = spread.repartition(int(min(2 * tasks, 4096)), *_TASK).sortWithinPartitions(*_TASK)
    folded = dealt.mapInPandas(_month_moments, _SUMS)
    first_day = F.make_date(F.floor(F.col("month") / 12 + 1970).cast("int"), (F.pmod("month", F.lit(12)) + 1).cast("int"), F.lit(1))
    return folded.withColumn("month", first_day).withColumn("corr", correlation(F.col("n"), F.col("ss_a"), F.col("ss_b"), F.col("sp")))


def over_months(monthly: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """The same figures for each pair over all months from ``first`` to ``last`` (days in them).

    A pair has one row for each month, and they are merged in order.
    """
    if first:
        monthly = monthly.where(F.col("month") >= F.trunc(F.lit(first).cast("date"), "month"))
    if last:
        monthly = monthly.where(F.col("month") <= F.lit(last).cast("date"))

    def merge(x: Column, y: Column) -> Column:
        n = x["n"] + y["n"]
        apart_a, apart_b = y["mean_a"] - x["mean_a"], y["mean_b"] - x["mean_b"]
        weight = x["n"] * y["n"] / n
        merged = {
            "n": n,
            "mean_a": x["mean_a"] + apart_a * y["n"] / n,
            "mean_b": x["mean_b"] + apart_b * y["n"] / n,
            "ss_a": x["ss_a"] + y["ss_a"] + apart_a * apart_a * weight,
            "ss_b": x["ss_b"] + y["ss_b"] + apart_b * apart_b * weight,
            "sp": x["sp"] + y["sp"] + apart_a * apart_b * weight,
        }
        return F.struct(*(c.alias(name) for name, c in merged.items()))

    months = F.array_sort(F.collect_list(F.struct("month", *MOMENTS)))
    rows = monthly.groupBy("cid_a", "cid_b").agg(F.transform(months, lambda m: F.struct(*(m[c].alias(c) for c in MOMENTS))).alias("months"))
    total = F.aggregate(F.slice("months", F.lit(2), F.size("months")), F.col("months")[0], merge)
    rows = rows.select("cid_a", "cid_b", total.alias("total")).select("cid_a", "cid_b", "total.*")
    return rows.withColumn("corr", correlation(F.col("n"), F.col("ss_a"), F.col("ss_b"), F.col("sp")))
