"""One job for each text operator over a folder of ``<table>.parquet`` files.

Each job applies its operator to the whole table and returns a digest of the result that is
small enough to compare: ids, counts, and checksums of texts, token ids and spans.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    collocations,
    decontamination,
    exact_dedup,
    language,
    licenses,
    main_text,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    secrets,
    sharding,
)
from quotelake.operators.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens: each piece's place and a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_sequences(_table(spark, folder, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, the document of each that stays, and the text's digest."""
    copies = exact_dedup.exact_copies(_table(spark, folder, "documents"))
    return copies.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was kept from training."""
    docs = _table(spark, folder, "documents")
    found = language.languages(docs, language.train_language_model(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which items."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in repeated passages, and a digest of the others."""
    clean = passage_dedup.without_repeated_passages(_table(spark, folder, "documents"))
    return clean.withColumn("kept_sha256", F.sha2(F.col("clean_text").cast("binary"), 256)).drop("clean_text")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and which are probably good and not toxic."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grades = labels.select("doc_id", quality.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    return quality.expected_grades(docs, quality.train_quality_model(docs, grades), least_grade=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    texts = main_text.page_texts(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts for each kind, and all places as text and digest."""
    ledger = f"{shared_folder(spark)}/secret-ledger/{uuid.uuid4().hex}"
    found = secrets.scan_versions(_table(spark, folder, "documents"), ledger)
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(places.cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, places.alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of at most 32 MiB of text for every document."""
    return sharding.shards(_table(spark, folder, "documents"), max_bytes=32 << 20)


# Notices that count as a licence wherever their words stand unchanged.
PLAIN_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: where the plain ones stand, and all labels found."""
    found = licenses.license_notices(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: (s["edits"] == 0) & s["phrase"].isin(PLAIN_NOTICES))
    found = found.withColumn("plain", plain)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.col(spans)["label"])), ",")
    likeness = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["phrase"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.col("plain")["first_word"]).alias("first_word"),
        F.array_max(F.col("plain")["first_word"]).alias("last_word"),
        labels("plain").alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
