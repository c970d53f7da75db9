"""Daily bars kept up to date from listing files as they land.

The close of a quote is the open of the next quote of its ISIN, which may land much later, and a
late file can come between two quotes. So each load stores its quotes, finds the months in which
a close can have changed, and writes the bars of those months anew in a folder of its own:

- ``quotes/load=<n>/month=<YYYY-MM>``: the distinct rows of the files that load n took;
- ``daystocks/load=<n>/month=<YYYY-MM>``: bars of the months that load n wrote anew;
- ``loaded_listings``: the files each load took and the months it wrote, in one file for each load.

A load counts once its ledger file is there. Until then the next run takes the same number and
replaces both folders, so a stop loses nothing and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.feed_cleaning import dedupe_listings
from quotelake.plans.feeds import closed_listings, listing_quotes
from quotelake.plans.model import build_daystocks
from quotelake.plans.warehouse import UNDATED, Warehouse, partitioned_write, read_partitioned, table_exists, table_write
from quotelake.schemas import LOADED_LISTINGS, QUOTES


def changed_months(quotes: DataFrame, load: int) -> list[str]:
    """Months with quotes of ``load``, and those of the quotes just before them, in order."""
    slices = quotes.groupBy("isin", "month").agg(F.max(F.col("load") == load).alias("touched"))
    before = F.lag("month").over(Window.partitionBy("isin").orderBy("month"))
    touched = slices.withColumn("months", F.array_compact(F.array("month", before))).where("touched")
    return [r.month for r in touched.select(F.explode("months").alias("month")).distinct().orderBy("month").collect()]


def incremental_bar_load(spark: SparkSession, listings: DataFrame, warehouse_root: str) -> DataFrame:
    """Bring the daily bars up to date with the listing files that no earlier load took.

    Returns all bars. They equal ``build_daystocks`` over the files of all loads, whatever the
    order in which they landed and however they were split: a quote becomes a bar once the next
    one brings its close, a late file corrects the bars it touches, and a quote that is delivered
    again counts once.
    """
    wh = Warehouse(spark, warehouse_root)
    started = table_exists(spark, wh.path("loaded_listings"))
    ledger = wh.read("loaded_listings") if started else spark.createDataFrame([], LOADED_LISTINGS)
    last = ledger.agg(F.max("load")).first()[0]
    load = 0 if last is None else last + 1
    new = listings.join(ledger.select("file_name").where("file_name is not null"), "file_name", "left_anti")
    partitioned_write(listing_quotes(new), wh.batch_path("quotes", load), key="isin")

    quotes = read_partitioned(spark, wh.path("quotes"), QUOTES, extra=["load"]).withColumn("month", F.coalesce("month", F.lit(UNDATED)))
    months = changed_months(quotes, load)
    # Later quotes bring the closes of the last ones of each month.
    from_first = quotes.where(F.col("month") >= min(months, default=UNDATED)).select(*QUOTES.fieldNames())
    changed = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit(UNDATED)).isin(months)
    closed = closed_listings(dedupe_listings(from_first)).where(changed)
    partitioned_write(build_daystocks(closed, wh.read("companies")), wh.batch_path("daystocks", load))
    files = new.select("file_name").where("file_name is not null").distinct().withColumn("month", F.lit(None).cast("string"))
    written = spark.createDataFrame([(None, m) for m in months], "file_name string, month string")
    entries = files.union(written).select(F.lit(load).cast("long").alias("load"), "file_name", "month", F.localtimestamp().alias("loaded_at"))
    table_write(entries.repartition(1), wh.path("loaded_listings"))
    return wh.read("daystocks")
