"""Dimension joins with a checked broadcast.

A dimension is broadcast only after its row count is measured and found under a bound;
otherwise the join is left to Spark's planner, where adaptive execution can still switch to a
broadcast at run time or split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a dimension we broadcast, overridable per session.
BROADCAST_ROWS_CONF = "quotelake.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def checked_broadcast(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(dim)`` when its measured row count is within ``max_rows``; else ``dim``.

    The count is one small job over the dimension (Parquet answers it from metadata for a
    stored table). Above the bound the dimension is joined by shuffle.
    """
    limit = broadcast_limit(dim) if max_rows is None else max_rows
    return F.broadcast(dim) if dim.count() <= limit else dim
