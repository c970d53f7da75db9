"""Language identification by a bidirectional gated recurrent network over bytes.

One recurrent layer reads a stretch of bytes forwards, one backwards; together they label every
position, and the label probabilities of all positions of a text are averaged. The network is
trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shared import slices, text_column, unused_name
from quotelake.llm.words import text_bytes

UNKNOWN = "und"
Params = dict[str, np.ndarray]


def _run(x: np.ndarray, p: Params, way: str, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer over byte numbers ``x`` (steps by texts).

    States have texts last, so that every operation runs over long contiguous rows.
    """
    inputs, recurrent = p[f"in_{way}"], p[f"re_{way}"]
    size = recurrent.shape[1]
    states = np.zeros((len(x), size, x.shape[1]), np.float32)
    h = np.zeros((size, x.shape[1]), np.float32)
    for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
        own, past = inputs.take(x[t], axis=0, mode="clip").T.copy(), recurrent @ h
        gates = own[: 2 * size]
        gates += past[: 2 * size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:size], gates[size:]
        new = np.tanh(own[2 * size :] + reset * past[2 * size :])
        if keep is not None:
            keep.append((t, h, update, reset, new, past[2 * size :]))
        h = states[t] = new + update * (h - new)
    return states


def _back(x: np.ndarray, p: Params, way: str, kept: list, outer: np.ndarray, grads: Params) -> None:
    """Backpropagation through time: add the gradients for the loss gradient ``outer`` of states."""
    recurrent = p[f"re_{way}"]
    carried = np.zeros_like(outer[0])
    inner = np.empty((len(recurrent), *x.shape), np.float32)
    for t, h, update, reset, new, past in reversed(kept):
        d = outer[t] + carried
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (h - new) * update * (1 - update)
        d_reset = d_new * past * reset * (1 - reset)
        inner[:, t] = np.concatenate([d_update, d_reset, d_new])
        d_past = np.concatenate([d_update, d_reset, d_new * reset])
        grads[f"re_{way}"] += d_past @ h.T
        carried = d * update + recurrent.T @ d_past
    for row, d in zip(grads[f"in_{way}"].T, inner):
        row += np.bincount(x.ravel(), d.ravel(), 256)


def _labels(ahead: np.ndarray, back: np.ndarray, p: Params) -> np.ndarray:
    """Label probabilities (steps by labels by texts) from the states of both layers."""
    size = ahead.shape[1]
    e = p["out"][:, :size] @ ahead + p["out"][:, size:] @ back + p["bias"]
    e -= e.max(axis=1, keepdims=True)
    np.exp(e, out=e)
    e /= e.sum(axis=1, keepdims=True)
    return e


# Bytes, with all ASCII characters but letters as spaces.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint16)
_NO_LETTER = 32 << 8 | 32


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of the pair that each byte of the texts in lower case makes with the next, and where texts begin."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    folded = _FOLDED[raw]
    pairs = folded << 8 | np.append(folded[1:], np.uint16(32))[: len(folded)]
    pairs[bounds[1:][np.diff(bounds) > 0] - 1] = _NO_LETTER
    return pairs, bounds


@dataclass
class LetterPairs:
    """How much each pair of bytes surprises the learned languages, and how much their own texts do.

    The network only divides texts among the languages that it knows, and is often sure about
    one in none of them. Such a text shows by pairs of letters that none of them uses.
    """

    surprise: np.ndarray  # of each pair, to the language that expects it most
    usual: np.ndarray  # mean of each language's texts, each judged by the others
    between: np.ndarray  # deviation of the means of texts
    within: np.ndarray  # deviation of single pairs

    @classmethod
    def learned(cls, texts: list[bytes], languages: list[str], unseen: float = 0.1) -> LetterPairs:
        names = sorted(set(languages))
        parts = [_pairs(pa.array([t.decode()], pa.string()))[0] for t in texts]
        parts = [p[p != _NO_LETTER] for p in parts]
        counts = np.zeros((len(names), 1 << 16))
        for part, language in zip(parts, languages):
            counts[names.index(language)] += np.bincount(part, minlength=1 << 16)
        totals = counts.sum(axis=1, keepdims=True) + unseen * (1 << 16)
        each = np.log(totals) - np.log(counts + unseen)
        usual, between, within = np.full((3, len(names)), np.inf)
        for i, name in enumerate(names):
            others = np.delete(each, i, axis=0).min(axis=0, initial=np.inf)
            found = []
            for part in (p for p, language in zip(parts, languages) if language == name and len(p)):
                _, at, own = np.unique(part, return_inverse=True, return_counts=True)
                left = np.log(totals[i] - len(part)) - np.log(counts[i, part] - own[at] + unseen)
                found.append(np.minimum(left, others[part]))
            if found:
                pairs = np.concatenate(found)
                usual[i], between[i], within[i] = pairs.mean(), np.std([f.mean() for f in found]), pairs.std()
        return cls(each.min(axis=0, initial=np.inf), usual, between, within)

    def fit(self, texts: pa.Array, labels: np.ndarray, deviations: float = 24) -> np.ndarray:
        """Whether each text is no stranger than texts of its language (``labels``) can be.

        Short texts vary more, so they have more room; the limit is wide enough for a sentence with
        a long key in it, and far below the surprise of an unlearned script.
        """
        pairs, bounds = _pairs(texts)
        counted = pairs != _NO_LETTER
        count, total = (np.diff(np.append(0, np.cumsum(v))[bounds]) for v in (counted, np.where(counted, self.surprise[pairs], 0)))
        count = np.maximum(count, 1)
        room = np.sqrt(self.between[labels] ** 2 + self.within[labels] ** 2 / count)
        return total / count <= self.usual[labels] + deviations * room


@dataclass
class ByteLanguageModel:
    """A trained network, the languages that its outputs stand for, and their pairs of letters."""

    languages: list[str]
    params: Params
    stretch: int
    letters: LetterPairs

    @classmethod
    def trained(
        cls, texts: list[bytes], languages: list[str], size: int = 10, stretch: int = 64, steps: int = 400, batch: int = 128
    ) -> ByteLanguageModel:
        """Learn from texts of at least one byte each; every language weighs the same."""
        names = sorted(set(languages))
        random = np.random.default_rng(7)
        p = {"out": random.normal(0, 0.3, (len(names), 2 * size)), "bias": np.zeros((len(names), 1))}
        for way in ("ahead", "back"):
            p[f"in_{way}"] = random.normal(0, 0.3, (256, 3 * size))
            p[f"re_{way}"] = random.normal(0, size**-0.5, (3 * size, size))
        p = {k: v.astype(np.float32) for k, v in p.items()}
        of = {name: [t for t, own in zip(texts, languages) if own == name] for name in names}
        mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(names) > 1 else 1):
            labels = random.integers(0, len(names), batch)
            x = np.full((stretch, batch), 32, np.uint8)
            for i, label in enumerate(labels):
                text = of[names[label]][random.integers(len(of[names[label]]))]
                start = random.integers(max(1, len(text) - stretch + 1))
                part = np.frombuffer(text[start : start + stretch], np.uint8)
                x[: len(part), i] = part
            kept: dict[str, list] = {"ahead": [], "back": []}
            states = {way: _run(x, p, way, kept[way]) for way in kept}
            error = _labels(states["ahead"], states["back"], p)
            error[:, labels, np.arange(batch)] -= 1
            error /= stretch * batch
            grads = {k: np.zeros_like(v) for k, v in p.items()}
            both = np.concatenate([states["ahead"], states["back"]], axis=1)
            grads["out"] += np.tensordot(error, both, ([0, 2], [0, 2]))
            grads["bias"] += error.sum(axis=(0, 2))[:, None]
            outer = p["out"].T @ error
            _back(x, p, "ahead", kept["ahead"], outer[:, :size], grads)
            _back(x, p, "back", kept["back"], outer[:, size:], grads)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
        return cls(names, p, stretch, LetterPairs.learned(texts, languages))

    def probabilities(self, texts: pa.Array, together: int = 1024) -> np.ndarray:
        """Mean label probabilities over all bytes of each text; zeros for an empty one."""
        raw, bounds = text_bytes(texts)
        counts = -(-np.diff(bounds) // self.stretch)
        owner = np.repeat(np.arange(len(counts)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = bounds[owner] + number * self.stretch, bounds[owner + 1]
        total = np.zeros((len(counts), len(self.languages)))
        for i in range(0, len(owner), together):
            at = starts[i : i + together] + np.arange(self.stretch)[:, None]
            inside = at < ends[i : i + together]
            x = np.where(inside, raw[np.minimum(at, len(raw) - 1)], np.uint8(32))
            labels = _labels(_run(x, self.params, "ahead"), _run(x, self.params, "back"), self.params)
            labels *= inside[:, None]
            np.add.at(total, owner[i : i + together], labels.sum(axis=0).T)
        return total / np.maximum(np.diff(bounds), 1)[:, None]


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def train_language_model(docs: DataFrame, samples: int = 400, sample_chars: int = 400) -> ByteLanguageModel:
    """Train on documents with a language (``lang``) that aren't held out.

    At most ``samples`` stretches of ``sample_chars`` characters are taken of each language,
    one from each document chosen by the hash of its id.
    """
    key = F.xxhash64("doc_id")
    start = F.pmod(key, F.greatest(F.length("text") - sample_chars, F.lit(1))) + 1
    usable = docs.where(~held_out(F.col("doc_id"))).where("lang is not null and doc_id is not null and length(text) > 0")
    part = F.substring(F.col("text"), start.cast("int"), F.lit(sample_chars))
    picked = usable.select("lang", key.alias("key"), part.alias("part"))
    picked = picked.groupBy("lang", F.pmod("key", F.lit(samples)).alias("slot")).agg(F.min_by("part", "key").alias("part"))
    rows = sorted((r.lang, r.slot, r.part) for r in picked.collect())
    return ByteLanguageModel.trained([r[2].encode() for r in rows], [r[0] for r in rows])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _named(model: ByteLanguageModel, batch: pa.RecordBatch, has_letter: str, only_learned: bool) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row's text; ``has_letter`` names a column that says so."""
    names = np.array([*model.languages, UNKNOWN], object)
    chances = model.probabilities(text_column(batch, "text"))
    chances = np.hstack([chances, np.full((len(chances), 1), -1.0)])
    letters = batch.column(has_letter).to_numpy(zero_copy_only=False)
    best = np.where(letters, chances[:, :-1].argmax(axis=1) if model.languages else -1, -1)
    if only_learned and model.languages:
        best[~model.letters.fit(text_column(batch, "text"), best)] = -1
    return names[best], np.clip(chances[np.arange(len(best)), best], 0, 1)


def languages(docs: DataFrame, model: ByteLanguageModel, only_learned: bool = False) -> DataFrame:
    """The language of each row's whole ``text``.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the mean probability of that language over
    all bytes. A null text, one without any letter, and every text if the model has learned no
    language is ``und`` with score 0; with ``only_learned`` also one whose letters fit none of the
    learned languages. Repeated rows are predicted once each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            names, score = _named(shared.value, batch, "has_letter", only_learned)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _has_letter().alias("has_letter")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: ByteLanguageModel, wanted: set[str] | None = None) -> DataFrame:
    """``docs`` without texts that have no language or one that the model has not learned.

    With ``wanted``, texts in other languages go too. Each row is judged by its own text while it
    is read, and stays with all its columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = set(model.languages) if wanted is None else wanted - {UNKNOWN}
    has_letter = unused_name(docs, "has_letter")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            names, _ = _named(shared.value, batch, has_letter, only_learned=True)
            yield batch.filter(pa.array([name in kept for name in names], pa.bool_())).drop_columns([has_letter])

    return docs.withColumn(has_letter, _has_letter()).mapInArrow(judge, docs.schema)
