"""Licence notices in documents, also with a few typing errors.

A notice with at most k edits still holds one of k + 1 parts of its phrase unchanged. Those parts
are looked up as plain bytes, and only the surroundings of each are matched with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quotelake.llm.shared import slices, text_column

# Label and phrase of short notices, as lower-case words.
NOTICES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "apache license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("lgpl-3", "gnu lesser general public license version 3"),
    ("agpl-3", "gnu affero general public license version 3"),
    ("mpl-2", "mozilla public license version 2"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
]

# A word is a run of ASCII letters and digits and of characters beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
SPANS = "array<struct<label string, phrase string, first_word long, end_word long, edits long>>"
_SPANS = pa.list_(
    pa.struct([("label", pa.string()), ("phrase", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int64())])
)


@dataclass
class Notice:
    """A phrase and the edits it may have: one for each ``letters_per_edit`` bytes, ``most_edits`` at most.

    Numbers and words of up to three letters tell licences apart, so they can't be edited.
    """

    label: str
    phrase: str
    letters_per_edit: int = 10
    most_edits: int = 3
    edits: int = field(init=False)
    exact: bytes = field(init=False)

    def __post_init__(self):
        self.edits = min(len(self.phrase) // self.letters_per_edit, self.most_edits)
        self.exact = f" {self.phrase} ".encode()
        fixed = lambda word: len(word) <= 3 or not word.isalpha()
        if all(map(fixed, self.phrase.split())):
            self.edits = 0
        body, size = self.exact[1:-1], self.edits + 1
        cuts = [len(body) * i // size for i in range(size + 1)]
        self.seeds = [(a, body[a:b]) for a, b in zip(cuts, cuts[1:])]
        runs: list[list[str]] = []
        for word in self.phrase.split():
            if runs and not fixed(word) and not fixed(runs[-1][-1]):
                runs[-1].append(word)
            else:
                runs.append([word])
        parts = [r[0] if fixed(r[0]) else f"(?:{' '.join(r)}){{e<={self.edits}}}" for r in runs]
        self.pattern = regex.compile(f"(?e) {' '.join(parts)}(?= )".encode())

    def places(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of the notice in normalised text, spaces around it included."""
        at, exact = text.find(self.exact), []
        while at >= 0:
            exact.append(at)
            yield at, at + len(self.exact), 0
            at = text.find(self.exact, at + 1)
        if not self.edits:
            return
        around = []
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                first = at - offset - 1 - self.edits
                around.append((max(first, 0), first + len(self.exact) + 2 * self.edits))
                at = text.find(seed, at + 1)
        known = np.array(exact)
        for first, end in _joined(around):
            for found in self.pattern.finditer(text, first, end):
                a, b = found.start(), found.end() + 1
                if 0 < sum(found.fuzzy_counts) <= self.edits and not np.any((known < b - 1) & (known + len(self.exact) - 1 > a)):
                    yield a, b, sum(found.fuzzy_counts)


def _joined(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Overlapping ranges as one."""
    first = end = 0
    for a, b in sorted(ranges):
        if a > end:
            if end:
                yield first, end
            first = a
        end = max(end, b)
    if end:
        yield first, end


def spaced_words(text: str) -> bytes:
    """Lower-case words (A-Z only) with one space before and after each."""
    words = text.encode().translate(_WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence notices in each row of ``docs`` (``doc_id``, ``text``).

    ``notices`` are labels with phrases of lower-case words. Returns ``doc_id``, ``n_words`` and
    ``spans``: for each place of a phrase its label, phrase, first word, the word after its last,
    and its edits, which are 0 wherever the words stand unchanged. Places come in order of their
    first word. A phrase may have an edit for each ten letters and three at most, but short words and
    numbers must stay. Whole texts are read, in pieces of bounded size. Null and empty texts have no words;
    repeated rows give one row each, and an empty table none.
    """
    known = [Notice(*n) for n in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            counts, spans = [], []
            for text in text_column(batch, "text").to_pylist():
                text = spaced_words(text)
                found = [(*place, n) for n in known for place in n.places(text)]
                counts.append(max(text.count(b" ") - 1, 0))
                if found:
                    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
                    first, end = (np.searchsorted(spaces, [f[i] - i for f in found]).tolist() for i in (0, 1))
                    found = [(n.label, n.phrase, a, b, edits) for a, b, (_, _, edits, n) in zip(first, end, found)]
                spans.append([dict(zip(("label", "phrase", "first_word", "end_word", "edits"), f)) for f in sorted(found, key=lambda f: f[2:])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, _SPANS)], names=["doc_id", "n_words", "spans"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, spans {SPANS}")
