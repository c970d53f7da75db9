"""Assign documents to shards of bounded size by extendible hashing.

A directory of hash prefixes names the shards. A shard that is too large is split on the next
bit of the hash, and no other shard changes, until every one fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.storage import settle



def shards(docs: DataFrame, max_bytes: int, bits_at_once: int = 10) -> DataFrame:
    """The shard of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``shard`` (the hash prefix, in bits),
    ``depth`` (its number of bits) and ``shard_bytes``. No shard has more than ``max_bytes``,
    except one that holds a single larger row. The first 40 bits depend on id and text only, so
    a document's shard is the same in every run; the last 24 tell repeated rows apart. Null
    texts have no bytes. An empty table gives no rows.

    The directory is searched ``bits_at_once`` bits at a time: sizes are added up for the longest
    prefixes first and for all shorter ones from those sums.
    """
    bits = lambda column, n: F.right(F.lpad(F.bin(column), 64, "0"), F.lit(n))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = settle(rows.select("doc_id", "n_bytes", F.concat(bits("key", 40), bits(F.xxhash64("row"), 24)).alias("bits")))
    placed, depth = [], 0
    while True:
        longest = min(64, depth + bits_at_once)
        rows = rows.withColumn("leaf", F.left("bits", F.lit(longest)))
        leaves = settle(rows.groupBy("leaf").agg(F.sum("n_bytes").alias("size"), F.count(F.lit(1)).alias("rows")))
        each = leaves.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(longest))))
        each = each.withColumn("shard", F.expr("left(leaf, depth)"))
        sums = each.groupBy("depth", "shard").agg(F.sum("size").alias("shard_bytes"), F.sum("rows").alias("n"))
        fitting = sums.where((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == 64)).drop("n")
        best = F.min(F.struct("depth", "shard", "shard_bytes")).alias("best")
        directory = settle(each.select("leaf", "depth", "shard").join(fitting, ["depth", "shard"]).groupBy("leaf").agg(best))
        placed.append(rows.join(directory, "leaf").select("doc_id", "n_bytes", "best.shard", "best.depth", "best.shard_bytes"))
        if longest == 64:
            break
        rows = settle(rows.join(directory, "leaf", "left_anti").drop("leaf"))
        if rows.isEmpty():
            break
        depth = longest
    return reduce(DataFrame.union, placed)

