"""Connected components of a graph whose links are rows of a DataFrame.

Two star steps alternate until nothing changes: every node first links its larger neighbours,
then its smaller ones, to the smallest node it knows. Each step is an aggregation and a join,
and the tables joined are stored first, so that Spark can split the rows of a node with very
many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.storage import settle


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node (column ``a``) to the least node among them and itself."""
    least = settle(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
    joined = links.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("least").alias("b")))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    roots = links.select(F.col("b").alias("a")).distinct().join(ends, "a", "left_semi")
    return ends.where("n > 1").select("a").union(roots).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) of all nodes with links.

    ``links`` has the integer columns ``a`` and ``b``; repeated, reversed and self links are
    allowed. Roots themselves may be missing from ``node``.
    """
    links = links.where("a <> b").select("a", "b")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = settle(_star(both, larger=True).distinct())
        if not _is_settled(links):
            links = settle(_star(links, larger=False).distinct())
            if not _is_settled(links):
                continue
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
