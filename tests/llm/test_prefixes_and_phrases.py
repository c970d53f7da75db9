"""The prefix trie, licence notices and collocations against plain statements of their rules.

All conversations, notices and texts here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import collocations, licenses, prefix_trie


def trie(conversations):
    """Nodes of the trie of {id: turns}, as rows of ``prefix_nodes``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    rows = []
    for p, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if conversations[c] == p)
        parent = min(members[p[:-1]]) if p else -1
        rows.append((min(own), len(p), parent, len(own), children[p], leaves[p], saved[p], sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def conversation_rows(conversations):
    return [(c, turn, role, text, "x") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, digest string"


@pytest.mark.parametrize("rows_per_block", [1, 3, 10_000])
def test_prefixes_equal_a_trie(spark, rows_per_block):
    rng = random.Random(rows_per_block)
    turns = [("user", "a"), ("user", "bé"), ("bot", "a"), ("", "")]
    conversations = {c: tuple(rng.choices(turns, k=rng.randint(1, 6))) for c in range(60)}
    conversations |= {c: (("user", "same"),) * 3 for c in range(100, 140)} | {200: (("user", "long"),) * 300}
    rows = spark.createDataFrame(conversation_rows(conversations), SCHEMA).repartition(5)
    silent = spark.createDataFrame([(c,) for c in [*conversations, 7000, None]], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_block)
    try:
        got = prefix_trie.prefix_nodes(prefix_trie.turn_digests(rows), silent).fillna(-1, ["parent_conv_id"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in got) == trie(conversations | {7000: ()})


def test_turns_with_nulls_come_first_and_count_as_empty(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, None, None, ""), (None, 0, "user", "b", ""), (2, 5, "", "", ""), (2, 9, "user", "b", "")]
    nodes = prefix_trie.prefix_nodes(prefix_trie.turn_digests(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((n.depth, n.n_convs) for n in nodes) == [(0, 2), (1, 2), (2, 2)]
    assert prefix_trie.prefix_nodes(prefix_trie.turn_digests(spark.createDataFrame([], SCHEMA))).isEmpty()


def test_range_minima_search_both_ways():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 100):
        values = np.append(rng.integers(0, 5, n - 1), -1)
        minima = prefix_trie.RangeMinima(values)
        for at in range(n):
            for bound in range(6):
                ahead = next(i for i in range(at, n) if values[i] < bound)
                behind = next((i + 1 for i in reversed(range(at)) if values[i] < bound), 0)
                assert minima.first_below(np.array([at]), np.array([bound]))[0] == ahead
                assert minima.run_before(np.array([at]), np.array([bound]))[0] == behind


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = sorted(licenses.license_notices(docs).collect())
    return [(r.n_words, [(s.label, s.first_word, s.end_word, s.edits) for s in r.spans]) for r in rows]


def test_notices_with_and_without_errors(spark):
    texts = [
        "Released under the MIT License.",
        "See: released UNDER-the mit licence!",
        "Apache Li-\ncense, Version 2.0",
        "apache license version 1, under the mpl license, cc by nd",
        "CC BY-NC, cc by nc cc by nc",
        "gnu genral public license version 3 é" + " word" * 50_000 + " under the mit license",
        None,
        "",
        "...",
    ]
    assert spans(spark, texts) == [
        (5, [("mit", 1, 5, 0)]),
        (6, [("mit", 2, 6, 1)]),
        (6, [("apache-2", 0, 5, 1)]),
        (11, []),
        (9, [("cc-by-nc", 0, 3, 0), ("cc-by-nc", 3, 6, 0), ("cc-by-nc", 6, 9, 0)]),
        (50_011, [("gpl-3", 0, 6, 1), ("mit", 50_007, 50_011, 0)]),
        (0, []),
        (0, []),
        (0, []),
    ]
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_every_single_edit_of_a_long_word_is_found():
    notice = licenses.Notice("x", "gnu general public license version 3")
    for at in range(5, 33):
        for edited in ("q", ""):
            text = notice.phrase[:at] + edited + notice.phrase[at + 1 :]
            found = list(notice.places(licenses.spaced_words(f"some words {text} and more")))
            assert [edits for *_, edits in found] == [1], text


def strongest(docs, longest, least, share, top):
    """The rules of ``collocations`` on (text, lang) pairs."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, n in counts.items():
        common = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in common.items():
            if not any(inside(p, q) and 100 * b >= share * a for q, b in common.items()):
                score, _, l, r = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, longest):
    rng = random.Random(longest)
    vocabulary = ["a", "B", "ß", "New York", "x\ty", ".", "z,", "\n", "É", "é"]
    docs = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(200)]
    docs += [(None, "en"), ("", None), ("same words here " * 3000, "en"), ("alone", "de")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, phrase string").repartition(4)
    got = collocations.collocations(table, longest=longest, least=5, top=40)
    assert sorted(tuple(r) for r in got.collect()) == strongest(docs, longest, 5, 50, 40)
    assert collocations.collocations(table.where("false")).isEmpty()


def test_small_summaries_lose_no_frequent_phrase(spark):
    rng = random.Random(3)
    docs = [(" ".join(f"w{int(rng.paretovariate(0.6)) % 4000}" for _ in range(300)), "en") for _ in range(60)]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(7)
    exact = lambda **options: {tuple(r) for r in collocations.phrase_counts(table, 2, 8, **options)[0].collect()}
    assert exact(block_bytes=1000, mass=200) == exact() != set()


def test_merged_summaries_keep_their_promise():
    rng = np.random.default_rng(5)
    keys = (rng.pareto(0.7, 60_000) * 50).astype(np.uint32)
    least, summary = 40, collocations.Summary(len(keys) // 40 + 1, 40)
    for part in np.array_split(keys, 30):
        summary.merge(*np.unique(part, return_counts=True))
    distinct, counts = np.unique(keys, return_counts=True)
    assert summary.lost > 0 and len(summary.keys) <= summary.capacity
    assert set(distinct[counts >= least]) <= set(summary.frequent())


def test_blocks_keep_whole_texts():
    texts, langs = pa.array(["one two", "", "three four five", "six"]), pa.array(["en", "en", None, "fr"])
    batch = pa.RecordBatch.from_arrays([texts, langs], names=["text", "lang"])
    blocks = list(collocations._blocks(iter([batch, batch]), 2, 8))
    assert sum(int(b.n_words.sum()) for b in blocks) == 12
