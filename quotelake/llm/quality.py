"""Document quality as an ordinal grade, by cumulative-link regression on hashed words.

One weight for each hashed word gives a document a position on a single scale, and ascending
thresholds cut that scale into grades. The probability of every grade follows, hence an expected
grade, and the probability of at least a given grade for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shared import slices, text_column
from quotelake.llm.words import words_of

Features = list[tuple[np.ndarray, np.ndarray]]


def text_features(texts: pa.Array, bits: int) -> Features:
    """Hashed words of each text, A-Z lowered, and the square roots of their shares."""
    words = words_of(texts, fold_case=True)
    places = (words.hashes >> np.uint64(64 - bits)).astype(np.int64)
    out = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        found, counts = np.unique(places[a:b], return_counts=True)
        out.append((found, np.sqrt(counts / max(b - a, 1))))
    return out


def _above(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class OrdinalModel:
    """Word weights shared by all grades, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    @classmethod
    def trained(cls, features: Features, grades: np.ndarray, bits: int, steps: int = 300, decay: float = 1e-5) -> OrdinalModel:
        """Fit by gradient steps on the cumulative-link likelihood of grades 0, 1, 2 and so on."""
        top = int(max(grades, default=0))
        owner = np.repeat(np.arange(len(features)), [len(f) for f, _ in features])
        places = np.concatenate([f for f, _ in features] or [np.zeros(0, np.int64)])
        values = np.concatenate([v for _, v in features] or [np.zeros(0)])
        # Thresholds start at the observed shares and stay apart, as gaps are exponentials.
        p = {"weights": np.zeros(1 << bits), "first": np.zeros(1), "gaps": np.zeros(max(top - 1, 0))}
        mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        each = np.ones(len(grades)) / np.maximum(np.bincount(grades, minlength=top + 1), 1)[grades] / (top + 1)
        for step in range(1, steps + 1 if top else 1):
            thresholds = np.cumsum(np.append(p["first"], np.exp(p["gaps"])))
            position = np.bincount(owner, values * p["weights"][places], len(features))
            # P(grade >= k) for k = 0 to top + 1
            tail = np.hstack([np.ones((len(grades), 1)), _above(position[:, None] - thresholds), np.zeros((len(grades), 1))])
            slope = tail * (1 - tail)
            row = np.arange(len(grades))
            chance = np.maximum(tail[row, grades] - tail[row, grades + 1], 1e-9)
            low, high = each * slope[row, grades] / chance, each * slope[row, grades + 1] / chance
            d_threshold = np.bincount(grades, low, top + 2)[1 : top + 1] - np.bincount(grades + 1, high, top + 2)[1 : top + 1]
            after = np.cumsum(d_threshold[::-1])[::-1]
            grads = {
                "weights": np.bincount(places, values * (high - low)[owner], 1 << bits) + decay * p["weights"],
                "first": after[:1],
                "gaps": after[1:] * np.exp(p["gaps"]),
            }
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                p[k] -= 0.1 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-9)
        return cls(p["weights"], np.cumsum(np.append(p["first"], np.exp(p["gaps"])))[:top], bits)

    def tails(self, features: Features) -> np.ndarray:
        """Probability of at least grade 1, 2 and so on for each text."""
        position = np.array([v @ self.weights[f] for f, v in features]).reshape(-1, 1)
        return _above(position - self.thresholds)


def train_quality_model(docs: DataFrame, grades: DataFrame, samples: int = 2000, bits: int = 18) -> OrdinalModel:
    """Train on ``grades`` (``doc_id``, ``grade`` from 0 up), joined to ``docs`` by id.

    At most ``samples`` documents of each grade are taken, chosen by the hash of their ids.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(samples)).alias("slot")
    chosen = grades.where("grade is not null and doc_id is not null").groupBy("grade", slot).agg(F.min("doc_id").alias("doc_id"))
    # At most ``samples`` ids of each grade: small enough to broadcast, so that no text is shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            places, shares = zip(*text_features(text_column(batch, "text"), bits))
            columns = [batch.column("doc_id"), batch.column("grade"), pa.array(places, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "grade", "places", "shares"])

    fields = rows.select("doc_id", "grade").schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    features = rows.select("doc_id", "grade", "text").mapInArrow(read, f"{kinds}, places array<long>, shares array<double>")
    # Only hashed words of the bounded sample reach the driver, in a fixed order.
    learned = sorted(features.collect(), key=lambda r: (r.doc_id, r.grade, r.places))
    found = [(np.array(r.places, np.int64), np.array(r.shares)) for r in learned]
    return OrdinalModel.trained(found, np.array([r.grade for r in learned], np.int64), bits)


def expected_grades(docs: DataFrame, model: OrdinalModel, least_grade: int, least_chance: float = 0.5) -> DataFrame:
    """Grades of each row's whole ``text``.

    Returns ``doc_id``, ``expected_grade``, ``tail`` (the probability of ``least_grade`` or
    better) and ``selected`` (whether that is ``least_chance`` at least). A null or empty text
    has no words and is never selected; its grade and tail are 0. If all training grades were
    equal, so is every expected grade, 0. Repeated rows are graded once each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in (s for b in batches for s in slices(b, "text")):
            features = text_features(text_column(batch, "text"), own.bits)
            tails = own.tails(features) * np.array([[len(f) > 0] for f, _ in features]).reshape(-1, 1)
            tail = tails[:, least_grade - 1] if 0 < least_grade <= tails.shape[1] else np.zeros(len(tails))
            columns = [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tail)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "expected_grade", "tail"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    graded = docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {kind}, expected_grade double, tail double")
    return graded.withColumn("selected", F.col("tail") >= least_chance)


def grade_of(quality: Column, toxic: Column) -> Column:
    """0 for toxic documents, 1 for other poor ones, 2 for good ones; null if either is null."""
    return F.when(toxic == 1, 0).when(toxic.isNotNull(), quality + 1).cast("int")
