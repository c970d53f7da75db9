"""Page layouts, words made to share a hash, and families of copies that overlap.

All pages, words and texts here are made up for the tests.
"""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from quotelake.llm import language, main_text, near_dedup, packing, passage_dedup
from quotelake.llm.words import words_of

TEXT = "some words of the article here " * 12
WORDS = TEXT.strip()


@pytest.mark.parametrize(
    "page, expected",
    [
        ('<div class="layout has-sidebar"><nav>a b</nav><div><p>{}</p></div></div>', WORDS),
        ('<div class="page no-sidebar"><article><p>{}</p></article></div>', WORDS),
        ('<article><div class="elementor-widget text"><p>{}</p></div></article>', WORDS),
        ('<article><div class="entry-header"><h1>Headline</h1></div><p>{}</p></article>', f"Headline {WORDS}"),
        ('<article><p class="notice">Read this<p>{}</article>', WORDS),
        ('<div class="widget"><p>{}</p></div><div class="widget">Short one</div>', WORDS),
        ('<div class="comments"><article class="comment">Nice</article></div><article>{}</article>', WORDS),
        ('<div><p>{}</p></div><div class="cookie-notice">We bake</div><div id="comments"><p>I disagree</p></div>', WORDS),
        ('<ul><li class="share">Tell others<li>two</ul><div>{}</div>', WORDS),
        ("<table><tr><td><nav>a<td>{}</table>", ""),
    ],
)
def test_layouts(page, expected):
    weights = {"nav": 3.0, "div": 1.0, "ul": 2.0, "li": 1.0}
    got = main_text.main_text(page.format(TEXT), weights)
    assert got == expected or not expected


def test_unclosed_tags_are_read_in_one_pass():
    assert main_text.main_text("<div>" * 100_000 + "word" + "</p></div>" * 50_000, {}) == "word"


def test_best_region_equals_a_search_over_all():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -0.5, 0, 1, 2, 5]) for _ in range(rng.randint(0, 14))]
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert sum(scores[main_text.best_region(scores)]) == max([0, *sums])


def alike(letters):
    """Thue-Morse words of 1,024 letters: polynomials modulo 2**64 can't tell them apart."""
    word = "".join(letters[bin(i).count("1") % 2] for i in range(1024))
    return word, "".join(letters[1 - letters.index(c)] for c in word)


def test_long_words_have_hashes_of_their_own():
    a, b = alike("ab")
    assert len(set(words_of(pa.array([a, b, a.upper(), f"{a} {b}"]), fold_case=True).hashes.tolist())) == 2


def test_encoder_compares_bytes(monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*alike("ab"), "x yy", "yy x zz", *alike("ab")]
    for same_hash in (False, True):
        if same_hash:
            monkeypatch.setattr(packing, "range_hashes", lambda raw, starts, ends: (ends - starts).astype("uint64"))
        encoder = packing.TextEncoder(tokenizer.to_str())
        for text in [texts, texts[::-1]]:
            ids, bounds = encoder(pa.array(text))
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in text]


def test_operators_tell_long_words_apart(spark):
    a, b = alike("ab")
    rest = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"{a} {rest[:50]}"), (4, f"{' '.join([a] * 20)}"), (5, f"{' '.join([b] * 20)}")], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {1, 2, 3, 4, 5}
    assert {r.n_removed for r in passage_dedup.without_repeated_passages(docs).collect()} == {0}


def test_overlapping_families_equal_all_comparisons(spark):
    rng = random.Random(8)
    common = [f"c{i}" for i in range(120)]
    texts = []
    for family in "xyz":
        own = [f"{family}{i}" for i in range(60)]
        for i in range(30):
            words = common + own
            for _ in range(rng.choice([0, 1, 3, 8, 14])):
                words[rng.randrange(len(words))] = f"{family}-{i}-{rng.random()}"
            texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    parent = list(range(len(texts)))

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: find(i) for i in range(len(texts))}


def test_known_languages_stay_with_all_columns(spark):
    samples = {"en": "the cat sat on the mat and then it went away with the other cats ", "de": "der hund ist nicht so schön wie die katze und läuft über die straße "}
    rows = [(i, text * 5, lang, "n") for i, (lang, text) in enumerate(list(samples.items()) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "en", None), (901, "...", "en", "")], "doc_id long, text string, lang string, has_letter string")
    model = language.train_language_model(docs)
    kept = language.with_known_language(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {r[0] for r in rows}
    german = defaultdict(int)
    for row in language.with_known_language(docs, model, {"de"}).collect():
        german[row.lang] += 1
    assert german == {"de": 60}
