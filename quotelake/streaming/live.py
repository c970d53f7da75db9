"""Bars and bands that stay current while ticks arrive, whatever their order.

Results are kept in slots: the rows of one company within a fixed span of the day. A batch of new
ticks is stored first; then the slots that it touches are computed again from all stored ticks and
written to a folder of their own, ``load=<batch>``. Readers take each slot from the batch that wrote
it last. So a file that lands months late corrects its old slots and leaves all others alone, and a
batch repeated after a restart replaces its own folders.

Tables under the folder of a result:

- ``ticks``: dated ticks, by batch and month.
- ``counts``: ``cid, slot, n`` of each batch, the ticks it brought to each slot.
- ``results``: computed rows, by batch and month.
- ``rebuilt``: ``cid, slot`` of each batch, written last; results without such an entry don't count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotelake.operators.bars import intraday_bars
from quotelake.operators.rolling import bollinger_rolling
from quotelake.operators.storage import settle
from quotelake.plans.warehouse import partitioned_write, read_partitioned, table_exists
from quotelake.schemas import BANDS, BARS, STOCKS


@dataclass(frozen=True)
class LiveResult:
    """A result of ticks, kept under ``root`` in slots of ``minutes`` (a divisor of 1440).

    ``compute`` turns ticks into rows of ``schema``, which has ``date`` and ``cid``. A row may depend
    on the ticks of its own slot and on the ``reach`` ticks of its company before it.
    """

    root: str
    compute: Callable[[DataFrame], DataFrame]
    schema: StructType
    minutes: int
    reach: int = 0

    def _with_slot(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slot", F.window("date", f"{self.minutes} minutes")["start"])

    def _in_slots(self, df: DataFrame, slots: DataFrame) -> DataFrame:
        rows, wanted = self._with_slot(df), slots.select("cid", "slot")
        same = rows["cid"].eqNullSafe(wanted["cid"]) & (rows["slot"] == wanted["slot"])
        return rows.join(wanted, same, "left_semi").select(*df.columns)

    def _touched(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Slots to read for a batch (``cid``, ``slot``); ``stale`` ones are to be written again."""
        counts = spark.read.schema("cid long, slot timestamp_ntz, n long, load long").parquet(f"{self.root}/counts")
        new = counts.where(F.col("load") == batch_id)
        if not self.reach:
            return new.select("cid", "slot", F.lit(True).alias("stale"))
        companies = new.select("cid").distinct()
        slots = counts.join(companies, counts["cid"].eqNullSafe(companies["cid"]), "left_semi").groupBy("cid", "slot")
        slots = slots.agg(F.sum("n").alias("n"), F.max(F.col("load") == batch_id).alias("changed"))
        # One row for each slot of a company, so these windows stay small however many ticks it has.
        forward, back = (Window.partitionBy("cid").orderBy(o) for o in (F.asc("slot"), F.desc("slot")))
        until = lambda order, last: order.rowsBetween(Window.unboundedPreceding, last)
        slots = slots.withColumn("end", F.sum("n").over(until(forward, 0))).withColumn("first", F.col("end") - F.col("n"))
        changed_end = F.max(F.when(F.col("changed"), F.col("end"))).over(until(forward, -1))
        slots = slots.withColumn("stale", F.col("changed") | F.coalesce(F.col("first") - changed_end < self.reach, F.lit(False)))
        stale_first = F.min(F.when(F.col("stale"), F.col("first"))).over(until(back, -1))
        slots = slots.withColumn("near", F.coalesce(stale_first - F.col("end") < self.reach, F.lit(False)))
        return slots.where("stale or near").select("cid", "slot", "stale")

    def update(self, ticks: DataFrame, batch_id: int) -> None:
        """Store a batch of ticks and compute again what it changes. Ticks without a date are left out."""
        spark = ticks.sparkSession
        own = lambda table: f"{self.root}/{table}/load={batch_id}"
        partitioned_write(ticks.where("date is not null").select(*STOCKS.fieldNames()), own("ticks"))
        arrived = self._with_slot(read_partitioned(spark, own("ticks"), STOCKS))
        arrived.groupBy("cid", "slot").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(own("counts"))
        touched = settle(self._touched(spark, batch_id))
        # Calendar months, which are few, so that only their folders are read.
        months = [r[0] for r in touched.select(F.date_format("slot", "yyyy-MM")).distinct().collect()]
        stored = read_partitioned(spark, f"{self.root}/ticks", STOCKS, extra=["load"]).where(F.col("month").isin(months))
        # The batch's own ticks touch all their slots, so only earlier ones are matched with these.
        new, earlier = (stored.where(which).select(*STOCKS.fieldNames()) for which in (F.col("load") == batch_id, F.col("load") != batch_id))
        rows = self.compute(new.unionByName(self._in_slots(earlier, touched)))
        stale = touched.where("stale").select("cid", "slot")
        partitioned_write(self._in_slots(rows, stale) if self.reach else rows, own("results"))
        stale.write.mode("overwrite").parquet(own("rebuilt"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, each in its last state."""
        if not table_exists(spark, f"{self.root}/rebuilt"):
            return spark.createDataFrame([], self.schema)
        rebuilt = spark.read.schema("cid long, slot timestamp_ntz, load long").parquet(f"{self.root}/rebuilt")
        latest = rebuilt.groupBy("cid", "slot").agg(F.max("load").alias("load"))
        rows = self._with_slot(read_partitioned(spark, f"{self.root}/results", self.schema, extra=["load"]))
        same = rows["cid"].eqNullSafe(latest["cid"]) & (rows["slot"] == latest["slot"]) & (rows["load"] == latest["load"])
        return rows.join(latest, same, "left_semi").select(*self.schema.fieldNames())


def live_bars(root: str, minutes: int = 30) -> LiveResult:
    """Open, high, low and close of each company and ``minutes``, as ``intraday_bars`` has them."""
    return LiveResult(root, lambda ticks: intraday_bars(ticks, minutes), BARS, minutes)


def live_bands(root: str, window: int = 20, width: float = 2.0) -> LiveResult:
    """Each tick with the bands of the last ``window`` ticks, as ``bollinger_rolling`` has them.

    A late tick takes its place by capture time and corrects the ``window - 1`` ticks after it.
    """
    return LiveResult(root, lambda ticks: bollinger_rolling(ticks, window, width), BANDS, 60, window - 1)


def start_live_result(
    stream: DataFrame,
    to_ticks: Callable[[DataFrame], DataFrame],
    result: LiveResult,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep ``result`` current with a stream whose batches ``to_ticks`` turns into ticks.

    ``available_now`` takes what is there and stops; otherwise the stream is polled every
    ``processing_time``. The checkpoint belongs to the result's folder: use both or neither again.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: result.update(to_ticks(batch), batch_id))
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
