"""Which companies are the same, and which stored company an unknown name may mean."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import components
from quotelake.operators.joins import checked_broadcast
from quotelake.operators.storage import settle

# Ship this module's executor-side code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Texts sharing a run that one part holds at most, on average.
_MEET = 2000


def company_groups(companies: DataFrame) -> DataFrame:
    """Companies that share an ISIN, a name or a vendor symbol, directly or through others.

    Texts are compared exactly; nulls and blank texts link nothing. Returns for each company
    ``id``, ``name``, ``main_id`` (the least id of its group) and ``members``. Each text links its
    companies to one of them only, so a name that very many share costs one link for each.
    """
    keys = {"isin": F.col("isin"), "name": F.col("name"), "symbol": F.concat("boursorama", "symbol")}
    entries = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), text.alias("text")) for kind, text in keys.items())))
    shared = settle(companies.select("id", entries.alias("key")).select("id", "key.*").where(r"text rlike '(?U)\\S'"))
    least = shared.groupBy("kind", "text").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = shared.join(settle(least), ["kind", "text"]).select(F.col("id").alias("a"), F.col("least").alias("b"))
    roots = components(settle(links.distinct()))
    main = F.coalesce("root", "id").alias("main_id")
    grouped = settle(companies.join(roots, F.col("id") == F.col("node"), "left").select("id", "name", main))
    sizes = grouped.groupBy("main_id").agg(F.count(F.lit(1)).alias("members"))
    return grouped.join(sizes, "main_id").select("id", "name", "main_id", "members")


def folded_name(name: str) -> str:
    """A name without accents, case and punctuation, with one space around each word."""
    plain = (c.lower() for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    kept = "".join(c if unicodedata.category(c[0])[0] == "L" or unicodedata.category(c[0]) == "Nd" else " " for c in plain)
    return f" {' '.join(kept.split())} " if kept.strip() else ""


def _with_folded_names(names: DataFrame) -> DataFrame:
    """``names`` (one text column ``name``) with their folded texts."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("name")
            yield pa.RecordBatch.from_arrays([names, pa.array(map(folded_name, names.to_pylist()), pa.string())], names=["name", "folded"])

    return names.select("name").mapInArrow(fold, "name string, folded string")


def name_candidates(names: DataFrame, companies: DataFrame, least: float = 0.6) -> DataFrame:
    """Companies whose names resemble some of ``names`` (column ``name``), with their ``score``.

    Names are compared by the runs of three characters in their folded texts: the score is the
    share of runs that both have among those that either has. Returns ``name``, ``cid``,
    ``company`` and ``score`` for each pair with ``least`` or more.

    Two texts this similar share one of their rarest runs, so only texts that meet there are
    compared. Names that fold to the same text are compared once.
    """
    asked = settle(_with_folded_names(names.where("name is not null").distinct()))
    stored = settle(_with_folded_names(companies.select("name").where("name is not null").distinct()))
    texts = asked.select("folded").union(stored.select("folded")).where("folded <> ''").distinct()
    runs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("folded") - 2), lambda i: F.substring("folded", i, F.lit(3))))
    texts = texts.withColumn("runs", runs)
    single = settle(texts.select("folded", F.explode("runs").alias("run")))
    counts = settle(single.groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    ranked = single.join(counts, "run").groupBy("folded").agg(F.array_sort(F.collect_list(F.struct("n", "run"))).alias("ranked"))
    size = F.size("ranked")
    # A tiny allowance keeps rounding from cutting a run off.
    rarest = F.slice("ranked", F.lit(1), size - F.ceil(least * size - 1e-9).cast("int") + 1)
    keyed = settle(ranked.select("folded", F.col("ranked")["run"].alias("runs"), F.explode(rarest["run"]).alias("run")))
    met_at = settle(keyed.groupBy("run").agg(F.ceil(F.count(F.lit(1)) / _MEET).alias("parts")))
    tasks = met_at.agg(F.sum(F.when(F.col("parts") > 1, F.col("parts") * F.col("parts")))).first()[0] or 1
    # Texts that share a frequent run are divided, and each part of one side meets each of the other.
    parted = keyed.join(checked_broadcast(met_at), "run").withColumn("own", F.pmod(F.xxhash64("folded"), "parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    meeting = ["run", "part_x", "part_y"]

    def side(texts: DataFrame, own: str, other: str) -> DataFrame:
        rows = parted.join(texts.select("folded").distinct(), "folded", "left_semi").withColumn(own, F.col("own")).withColumn(other, others)
        rows = rows.select("folded", "runs", *meeting)
        return rows.repartition(int(min(tasks, 4096)), *meeting) if tasks > 1 else rows

    x, y = side(asked, "part_x", "part_y").alias("x"), side(stored, "part_y", "part_x").alias("y")
    size_x, size_y = F.size("x.runs"), F.size("y.runs")
    close = F.least(size_x, size_y) >= (least - 1e-9) * F.greatest(size_x, size_y)
    both = F.size(F.array_intersect("x.runs", "y.runs"))
    met = x.join(y, meeting).where(close).select(F.col("x.folded").alias("folded"), F.col("y.folded").alias("other"), (both / (size_x + size_y - both)).alias("score"))
    alike = settle(met.where(F.col("score") >= least).distinct())
    matches = asked.join(alike, "folded").select("name", F.col("other").alias("folded"), "score")
    matches = matches.join(stored.withColumnRenamed("name", "company"), "folded").drop("folded")
    return matches.join(companies.select(F.col("id").alias("cid"), F.col("name").alias("company")), "company").select("name", "cid", "company", "score")
