"""Continuous tick ingest with Structured Streaming.

Snapshot files landing in a folder are read as a stream with the declared snapshot schema.
Each micro-batch is cleaned, keyed by the stored company dimension and written to its own
``load=<-1 - batch>`` folder of the ticks table with overwrite; full and incremental loads own the
folders from 0 up. The stream's checkpoint records which
files each batch took, and a batch replayed after a restart rewrites the same folder, so every
landed file ends up in the ticks exactly once whatever the arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.files import snapshot_path
from quotelake.plans.feeds import clean_snapshots
from quotelake.plans.model import build_stocks
from quotelake.plans.warehouse import Warehouse, partitioned_write, read_partitioned
from quotelake.schemas import SNAPSHOTS, STOCKS


def snapshot_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Landed snapshot files (Parquet, snapshot schema) as a streaming DataFrame."""
    return (
        spark.readStream.schema(SNAPSHOTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_path)
    )


def start_tick_ingest(
    spark: SparkSession,
    landing_path: str,
    companies: DataFrame,
    stocks_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 100,
    available_now: bool = False,
    processing_time: str = "1 minute",
    ledger: Warehouse | None = None,
    intraday_root: str = "",
) -> StreamingQuery:
    """Start ingesting landed snapshot files into the ticks table at ``stocks_path``.

    ``available_now`` processes every file present, in as many micro-batches as the file cap
    requires, and stops; otherwise the query polls every ``processing_time``. With ``ledger``, the
    files of each batch are recorded there as paths under ``intraday_root``, so that incremental
    loads of that warehouse skip them.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ticks = build_stocks(clean_snapshots(batch), companies)
        load = -1 - batch_id
        partitioned_write(ticks, f"{stocks_path}/load={load}", mode="overwrite")
        if ledger is not None:
            ledger.record_loaded(batch.select(snapshot_path(intraday_root).alias("path")).distinct(), load)

    writer = (
        snapshot_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"tick_ingest_{abs(hash(stocks_path)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, stocks_path: str) -> DataFrame:
    """The ticks written by the ingest, ``date, cid, value, volume``."""
    return read_partitioned(spark, stocks_path, STOCKS, extra=["load"]).select(*STOCKS.fieldNames())
