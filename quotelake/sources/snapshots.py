"""Snapshot feed scans over landed quote lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.operators.feed_cleaning import stamp_capture_time


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row, unchanged, stamped with its file's capture time as ``date``."""
    return stamp_capture_time(snapshots)
