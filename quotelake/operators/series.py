"""Range selection and the series a price chart or table asks for.

The range rule shared by every series: keep rows whose company id is among the chosen ids and
whose date lies between the start and end days, both taken as midnight. The end day's bar (at
midnight) is therefore included and its intraday ticks are not. The rule is a plain ``isin``
and comparison on the scanned columns, so Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotelake.functions import midnight

# Ship this module's executor-side code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Day = str | dt.date


def in_time_order(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Sort by date (nulls last), breaking ties on the other columns.

    Ties are open in every series, but breaking them lets the range partitioning behind a
    global sort split a capture time shared by many companies across several tasks.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c != date_col]
    return df.orderBy(F.col(date_col).asc_nulls_last(), *rest)


def range_condition(ids: Iterable[int] | None, start: Day, end: Day, id_col: str = "cid", date_col: str = "date") -> Column:
    """The range rule as a predicate; ``ids=None`` means every company."""
    cond = (F.col(date_col) >= midnight(start)) & (F.col(date_col) <= midnight(end))
    if ids is not None:
        chosen = list(ids)
        if not chosen:
            return F.lit(False)
        cond = F.col(id_col).isin(chosen) & cond
    return cond


def _day_text(day: Day) -> str:
    return day[:10] if isinstance(day, str) else day.strftime("%Y-%m-%d")


def select_range(df: DataFrame, ids: Iterable[int] | None, start: Day, end: Day) -> DataFrame:
    """Rows of the chosen companies between two days (midnight bounds); columns unchanged.

    On a fact table read from the warehouse layout (with its ``month`` partition column) the
    same bounds are also applied to ``month``, which lets Spark skip whole month folders; it
    cannot derive that filter from the one on ``date``.
    """
    cond = range_condition(ids, start, end)
    if "month" in df.columns:
        cond = cond & F.col("month").between(F.lit(_day_text(start)[:7]), F.lit(_day_text(end)[:7]))
    return df.where(cond)


def tick_series(stocks: DataFrame, ids, start: Day, end: Day) -> DataFrame:
    """``date, cid, value`` of the chosen companies' ticks, in date order."""
    return in_time_order(select_range(stocks, ids, start, end).select("date", "cid", "value"))


def daily_close_series(daystocks: DataFrame, ids, start: Day, end: Day) -> DataFrame:
    """``date, cid, value, mean, std`` where value is each bar's close, in date order."""
    return in_time_order(
        select_range(daystocks, ids, start, end).select("date", "cid", F.col("close").alias("value"), "mean", "std")
    )


CANDLE_COLUMNS = ["date", "cid", "open", "low", "high", "close"]
CANDLE_EXTRA_COLUMNS = ["volume", "mean", "std"]


def candlestick_series(daystocks: DataFrame, ids, start: Day, end: Day, narrow: bool = False) -> DataFrame:
    """Daily bars as stored, in date order; ``narrow`` keeps only open, low, high, close."""
    cols = CANDLE_COLUMNS if narrow else CANDLE_COLUMNS + CANDLE_EXTRA_COLUMNS
    return in_time_order(select_range(daystocks, ids, start, end).select(*cols))


def chronological_order(df: DataFrame, date_col: str = "date") -> DataFrame:
    """All rows in date order, null dates last; equal dates in any order."""
    return in_time_order(df, date_col)


def listing_chronological_order(listings: DataFrame) -> DataFrame:
    """Listing rows ordered by ISIN, then date, nulls last."""
    return listings.orderBy(F.col("isin").asc_nulls_last(), F.col("date").asc_nulls_last())


def average_duplicate_ticks(stocks: DataFrame) -> DataFrame:
    """One row per (date, cid): the mean of the non-null values and the number of rows.

    The aggregation is partial on the map side, so repeated captures shrink before the
    shuffle and a hot company does not load one reducer.
    """
    return stocks.groupBy("date", "cid").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")
    )


# Cells of the wide rows that a task holds at a time.
_PIVOT_CELLS = 1 << 22


def _wide_rows(ids: list[int]):
    """A function from ``date, cid, value`` rows sorted by date to one row per date, a column per id."""
    order = np.argsort(ids, kind="stable")
    ascending = np.array(ids, np.int64)[order]
    names = ["date", *(f"c{i}" for i in ids)]
    height = max(1, _PIVOT_CELLS // max(1, len(ids)))

    def rows(dates: np.ndarray, at: np.ndarray, column: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        cells, filled = np.zeros((len(ids), len(dates))), np.zeros((len(ids), len(dates)), bool)
        cells[column, at], filled[column, at] = value, True
        bits = np.packbits(filled, axis=1, bitorder="little")
        empty = pa.nulls(len(dates), pa.float64())
        some = filled.any(axis=1)
        columns = [
            pa.Array.from_buffers(pa.float64(), len(dates), [pa.py_buffer(bits[i]), pa.py_buffer(cells[i])]) if some[i] else empty
            for i in range(len(ids))
        ]
        return pa.RecordBatch.from_arrays([pa.array(dates), *columns], names)

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if not held or (batch is not None and not batch.num_rows):
                continue
            table = pa.Table.from_batches(held)
            date = table.column("date").to_numpy()
            starts = np.flatnonzero(np.append(True, date[1:] != date[:-1])) if len(date) else np.zeros(0, int)
            # The last date may go on in the next batch.
            whole = len(starts) if batch is None else len(starts) - 1
            bounds = np.append(starts, len(date))
            number = np.searchsorted(ascending, table.column("cid").to_numpy())
            column, value = order[number], table.column("value")
            filled, value = value.is_valid().to_numpy(), value.to_numpy()
            for first in range(0, whole, height):
                last = min(first + height, whole)
                own = np.arange(bounds[first], bounds[last])
                at = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
                priced = filled[own]
                yield rows(date[starts[first:last]], at[priced], column[own][priced], value[own][priced])
            held = table.slice(bounds[whole]).to_batches()

    return widen


def price_pivot(stocks: DataFrame, ids, start: Day, end: Day) -> DataFrame:
    """One row per capture time, one column ``c<id>`` per company holding its mean price.

    With an explicit id list the columns follow it, and an id with no rows still gets a column
    of nulls. ``ids=None`` pivots every company present in the range, in ascending id order;
    their ids are gathered first (one row per company), as any pivot needs its column list.
    No number of companies is refused.
    Prices are averaged per (date, cid), with map-side partial aggregation, and shuffled as such. Wide
    rows, which are mostly empty with many companies, are only made from them a few at a time.
    """
    kept = select_range(stocks, ids, start, end).where(F.col("date").isNotNull() & F.col("cid").isNotNull())
    if ids is None:
        ids = [r[0] for r in kept.select("cid").distinct().orderBy("cid").collect()]
    ids = list(dict.fromkeys(int(i) for i in ids))
    averaged = kept.groupBy("date", "cid").agg(F.avg("value").alias("value"))
    schema = StructType([kept.schema["date"], *(StructField(f"c{i}", DoubleType()) for i in ids)])
    return averaged.repartition("date").sortWithinPartitions("date").mapInArrow(_wide_rows(ids), schema)


def company_directory(companies: DataFrame) -> DataFrame:
    """``id, name, symbol, label`` with label ``name-symbol``, ordered by name then id."""
    return companies.select(
        "id", "name", "symbol", F.concat(F.col("name"), F.lit("-"), F.col("symbol")).alias("label")
    ).orderBy(F.col("name").asc_nulls_last(), F.col("id").asc_nulls_last())


def earliest_rows(df: DataFrame, n: int, date_col: str = "date") -> DataFrame:
    """The ``n`` rows with the smallest dates (null dates last), in date order.

    Spark plans ``orderBy + limit`` as a distributed top-k: each partition keeps its own n
    best rows and only those meet in the final merge.
    """
    return df.orderBy(F.col(date_col).asc_nulls_last()).limit(n)


def name_prefix_search(listings: DataFrame, prefix: str, start: Day | None = None, end: Day | None = None) -> DataFrame:
    """Cleaned listing rows whose name starts with ``prefix`` (exact, case-sensitive).

    Optional start and end days bound the date (inclusive, midnight). Ordered by date.
    """
    cond = F.col("name").startswith(prefix)
    if start is not None:
        cond = cond & (F.col("date") >= midnight(start))
    if end is not None:
        cond = cond & (F.col("date") <= midnight(end))
    return in_time_order(listings.where(cond).select("date", "name", "isin", "ticker", "open", "close", "high", "low"))


# Trailing periods: days for the week, calendar months otherwise.
PERIODS = {"1W": "INTERVAL 7 DAYS", "1M": "INTERVAL 1 MONTH", "3M": "INTERVAL 3 MONTHS", "6M": "INTERVAL 6 MONTHS"}


def trailing_period(stocks: DataFrame, ids, period: str) -> DataFrame:
    """The chosen companies' ticks within a trailing period before their latest tick.

    ``period`` is ``'1W'``, ``'1M'``, ``'3M'``, ``'6M'`` or ``'all'``. The end is the greatest
    date of the chosen rows, computed as a scalar subquery, so the cut stays a pushed-down
    comparison and no row is brought to the driver. Months are calendar months with the day
    clamped to the month's length.
    """
    chosen = stocks.where(F.col("date").isNotNull())
    if ids is not None:
        id_list = list(ids)
        chosen = chosen.where(F.col("cid").isin(id_list) if id_list else F.lit(False))
    if period == "all":
        return chosen.select("date", "cid", "value")
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(PERIODS)} or 'all'")
    latest = chosen.select(F.max("date")).scalar()
    cutoff = latest - F.expr(PERIODS[period])
    return chosen.where(F.col("date") >= cutoff).select("date", "cid", "value")


def _zoom_day(text: str | None) -> Column:
    if text is None:
        return F.lit(None).cast("date")
    return F.to_date(F.lit(text).try_cast("timestamp_ntz"))


def zoom_range(
    stocks: DataFrame,
    ids,
    current_start: Day,
    current_end: Day,
    zoom_start: str | None,
    zoom_end: str | None,
) -> DataFrame:
    """Tick series over a zoomed range truncated to calendar days.

    Both zoom bounds must be present and read as a date or timestamp; otherwise the current
    range is kept. The bounds are literals, so the chosen range folds to constants before the
    scan.
    """
    zs, ze = _zoom_day(zoom_start), _zoom_day(zoom_end)
    valid = zs.isNotNull() & ze.isNotNull()
    start = F.when(valid, zs).otherwise(midnight(current_start).cast("date")).cast("timestamp_ntz")
    end = F.when(valid, ze).otherwise(midnight(current_end).cast("date")).cast("timestamp_ntz")
    cond = (F.col("date") >= start) & (F.col("date") <= end)
    if ids is not None:
        id_list = list(ids)
        cond = (F.col("cid").isin(id_list) if id_list else F.lit(False)) & cond
    return in_time_order(stocks.where(cond).select("date", "cid", "value"))
