"""Find secrets in every version of every file, scanning each distinct content once.

A ledger keeps the findings of each content (its SHA-256) under a digest of the rules. A
scan reads only contents that the ledger lacks, appends them, and joins findings back to all
paths that hold the content. Only DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are findings if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# To be raised when the same rules come to be applied in another way.
RULES_VERSION = "1"
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
_LEDGER = "blob string, rules string, spans array<struct<start:long,rank:int,end:long,kind:string>>"


def rules_digest(rules: tuple[Rule, ...], version: str = RULES_VERSION) -> str:
    """The name under which a ledger keeps findings of ``rules``: other rules have another one."""
    return hashlib.sha256(json.dumps([version, *map(astuple, rules)]).encode()).hexdigest()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The findings stored at ``path``; empty if nothing was stored yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _parts(rank: int, rule: Rule) -> Column:
    """For each match of a rule in ``text``: lengths of the text before it and of the match."""
    pattern = F.lit(rule.pattern)
    zipped = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("before"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    return F.transform(
        zipped,
        lambda p: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.length(p["before"]).cast("long").alias("before"),
            F.length(p["match"]).cast("long").alias("length"),
            (F.length(p["value"]) >= rule.least).alias("valid"),
        ),
    )


def findings(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` (ascending) of all distinct contents (``blob``, ``text``).

    The text between matches and the matches themselves, put end to end, give the positions,
    counted in characters from 0 with the end exclusive.
    """
    found = [_parts(rank, rule) for rank, rule in enumerate(rules)]
    hits = F.filter(F.flatten(F.array(*found)), lambda p: p["length"].isNotNull())
    parts = blobs.select("blob", F.posexplode(hits).alias("number", "part")).select("blob", "number", "part.*")
    so_far = Window.partitionBy("blob", "rank").orderBy("number")
    end = F.sum(F.col("before") + F.col("length")).over(so_far)
    spans = parts.withColumn("end", end).where("valid").select("blob", F.struct((F.col("end") - F.col("length")).alias("start"), "rank", "end", "kind").alias("span"))
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Findings of every row of ``versions`` (``doc_id``, ``text``), updating the ledger.

    Returns ``doc_id``, ``blob`` and ``spans``: start, end and kind of each finding, ordered by
    start and by the order of the rules, empty if there are none. A null text is an empty one.
    Repeated rows are reported once each, and an empty table gives no rows. Contents that the
    ledger knows under other rules or another ``rules_version`` are scanned again.
    """
    spark = versions.sparkSession
    digest = rules_digest(rules, rules_version)
    text = F.coalesce("text", F.lit(""))
    named = versions.select("doc_id", F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))
    seen = read_ledger(spark, ledger).where(F.col("rules") == digest).select("blob")
    unseen = named.select("blob", "text").join(seen, "blob", "left_anti")
    # Contents without any match need no sorting or positions.
    matching = unseen.where(reduce(or_, (F.col("text").rlike(r.pattern) for r in rules))).dropDuplicates(["blob"])
    found = unseen.select("blob").distinct().join(findings(matching, rules), "blob", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,rank:int,end:long,kind:string>>"))
    found.select("blob", F.lit(digest).alias("rules"), spans.alias("spans")).write.mode("append").parquet(ledger)
    known = read_ledger(spark, ledger).where(F.col("rules") == digest).select("blob", "spans")
    return named.select("doc_id", "blob").join(known, "blob", "left")
