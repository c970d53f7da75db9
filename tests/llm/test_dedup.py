"""Deduplication operators against brute force on small, made-up documents."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from quotelake.llm import exact_dedup, near_dedup, passage_dedup
from quotelake.operators.components import components

SCHEMA = "doc_id long, text string, lang string, __id string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def documents(spark, texts):
    """Documents numbered from 0; a column with a clashing name rides along."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def varied_texts(seed=3, count=60):
    """Random texts with exact copies, near copies and shared passages (made up for the test)."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    texts = [None, "", " \t\n", "one", "One", "É", "é", "x " * 3000]
    for _ in range(count):
        own = rng.choices(words, k=rng.randint(1, 120))
        if rng.random() < 0.4:
            own[rng.randint(0, len(own)) :] = passage[rng.randint(0, 12) :]
        texts.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 3])):
            near = [w if rng.random() > 0.05 else rng.choice(words) for w in own]
            texts.append(rng.choice([" ", "\n"]).join(near))
    return texts + texts[10:14]


def test_exact_copies_match_grouping(spark):
    texts = varied_texts()
    rows = exact_dedup.exact_copies(documents(spark, texts), rows_per_section=16).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lowered(t), []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[lowered(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert bytes(r.digest) == sha256(lowered(texts[r.doc_id]).encode()).digest()


def test_exact_copies_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "", ""), (1, "A", "", ""), (None, "a", "", ""), (None, None, "", "")], SCHEMA)
    rows = exact_dedup.exact_copies(docs).collect()
    assert sorted(r.kept for r in rows) == [False, False, True, True]
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect())[0] == (0, "")
    assert kept.count() == 2


def test_merged_filters_equal_one_filter():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 12, 5000).astype(np.uint64)
    ones = np.ones(len(prints), np.int64)
    whole = exact_dedup.QuotientFilter.of(prints, ones, 6)
    halves = [exact_dedup.QuotientFilter.of(p, ones[: len(p)], 6) for p in (prints[:1700], prints[1700:])]
    merged = exact_dedup.QuotientFilter.merged(halves, 6)
    found, counts = np.unique(prints, return_counts=True)
    for f in (whole, merged):
        assert (f.fingerprints(6) == found).all() and (f.counts == counts).all()


def similar_components(texts, size, percent):
    sets = []
    for t in texts:
        words = WORD.findall(lowered(t))
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))], [len(s) for s in sets]


def test_near_duplicates_match_all_pairs(spark):
    texts = varied_texts(seed=5, count=40)
    roots, sizes = similar_components(texts, 2, 80)
    rows = near_dedup.near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (sizes[r.doc_id], roots[r.doc_id], roots[r.doc_id] == r.doc_id)


def test_large_groups_keep_links_far_from_their_middle(spark):
    """Copies with own changes around one text; some are linked only to each other."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(60)]

    def changed(words, count):
        words = list(words)
        for at in rng.sample(range(len(words)), count):
            words[at] = rng.choice(["", f"n{rng.randrange(40)}", f"{words[at]} n{rng.randrange(40)}"])
        return words

    far = [changed(base, 7) for _ in range(12)]
    texts = [" ".join(changed(base, rng.randrange(9))) for _ in range(60)]
    texts += [" ".join(changed(words, n)) for words in far for n in (0, 1, 2)]
    rng.shuffle(texts)
    roots, _ = similar_components(texts, 2, 80)
    rows = near_dedup.near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(roots))
    assert 1 < len(set(roots)) < len(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (150, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)} | {200: 150}
    assert {n: r for n, r in got.items() if n != r} == want


def without_passages(texts, size=20):
    seen, out = set(), []
    for text in texts:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_repeated_passages_match_all_windows(spark):
    texts = varied_texts(seed=8)
    want = without_passages(texts)
    rows = passage_dedup.without_repeated_passages(documents(spark, texts)).collect()
    assert sum(n for _, n, _ in want) > 100
    assert {r.doc_id: (r.n_words, r.n_removed, r.clean_text) for r in rows} == dict(enumerate(want))


def test_difference_cover_aligns_every_pair_of_positions():
    p, cover = passage_dedup.PERIOD, set(passage_dedup.COVER)
    for i in range(p):
        for j in range(p):
            assert any((i + d) % p in cover and (j + d) % p in cover for d in range(p))


def test_short_windows_are_refused(spark):
    with pytest.raises(ValueError):
        passage_dedup.without_repeated_passages(documents(spark, ["a"]), window=13)
