"""Company groups, name candidates, monthly correlation and changes since the last close.

All companies and prices here are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest

from quotelake.operators import identities
from quotelake.operators.bars import change_since_close
from quotelake.schemas import COMPANIES, DAYSTOCKS, STOCKS


def company(i, name, isin=None, prefix=None, symbol=None):
    return (i, name, -1, symbol, isin, prefix, None, False, "", "", "")


def test_groups_equal_union_find(spark):
    rng = random.Random(4)
    pick = lambda kind, n: rng.choice([None, "", " \t", " ", *(f"{kind}{i}" for i in range(n))])
    rows = [company(3 * i, pick("name", 90), pick("isin", 90), pick("p", 9), pick("s", 9)) for i in range(150)]
    rows += [company(1000 + i, "HOT NAME") for i in range(300)] + [company(2000, "HOT NAME", "isin5")]
    parent = {r[0]: r[0] for r in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i, name, _, symbol, isin, prefix, *_ in rows:
        for key in (("n", name), ("i", isin), ("s", prefix + symbol if None not in (prefix, symbol) else None)):
            if key[1] and key[1].strip():
                a, b = sorted((find(i), find(first.setdefault(key, i))))
                parent[b] = a
    roots = [find(r[0]) for r in rows]
    got = identities.company_groups(spark.createDataFrame(rows, COMPANIES).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], r[1], root, roots.count(root)) for r, root in zip(rows, roots))
    assert identities.company_groups(spark.createDataFrame([], COMPANIES)).isEmpty()


def runs(name):
    folded = identities.folded_name(name)
    return {folded[i : i + 3] for i in range(len(folded) - 2)}


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_candidates_equal_all_comparisons(spark, least):
    rng = random.Random(9)
    parts = ["Société", "SOCIETE", "générale", "Mines", "de", "du", "Nord", "nörd", "--", "S.A.", "1", "ß"]
    name = lambda: " ".join(rng.choices(parts, k=rng.randint(1, 4)))
    asked = [*{name() for _ in range(60)}, "", "...", None]
    rows = [company(i, n) for i, n in enumerate([name() for _ in range(80)] + ["", None, "a"])]
    got = identities.name_candidates(spark.createDataFrame([(n,) for n in asked], "name string"), spark.createDataFrame(rows, COMPANIES), least)
    want = []
    for a in filter(None, asked):
        for i, b, *_ in rows:
            either = runs(a) | runs(b or "")
            score = len(runs(a) & runs(b or "")) / len(either) if either else 0
            if score >= least:
                want.append((a, i, b, score))
    assert sorted(map(tuple, got.collect())) == sorted(want) != []


def test_frequent_runs_are_divided_without_losing_candidates(spark, monkeypatch):
    names = [f"KESTRANE {a}{b}" for a in "ABCDEFGH" for b in "ABCDEFGH"]
    asked = spark.createDataFrame([(n.lower(),) for n in names], "name string")
    stored = spark.createDataFrame([company(i, n) for i, n in enumerate(names)], COMPANIES)
    found = lambda: sorted(map(tuple, identities.name_candidates(asked, stored).collect()))
    whole = found()
    monkeypatch.setattr(identities, "_MEET", 5)
    assert found() == whole and len(whole) >= 64


def test_folded_names():
    assert identities.folded_name("  Société GÉNÉRALE (S.A.)") == " societe generale s a "
    assert identities.folded_name("--") == ""


def ticks(n_companies, n_times, seed):
    rng = random.Random(seed)
    start, rows = dt.datetime(2021, 1, 30), []
    for t in range(n_times):
        at = start + dt.timedelta(hours=7 * t)
        for cid in rng.sample(range(n_companies), n_companies // 2):
            price = 5.0 if cid == 1 else rng.choice([None, math.nan, *(1000 + rng.random() for _ in range(8))])
            rows += [(at, cid * 10, price, 1.0)] * rng.choice([1, 1, 2])
    return rows + [(None, 0, 1.0, 1.0)]


def test_last_close_equals_a_search_for_each_tick(spark):
    rng = random.Random(6)
    day = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
    closes = [None, math.nan, 0.0, 1.0, 2.0, 4.0]
    bars = [(rng.choice([None, day(), day(), day()]), rng.choice([-1, 1, 2, 3]), 1.0, rng.choice(closes), 1.0, 1.0, 1.0, 1.0, 1.0) for _ in range(60)]
    stocks = [(day() + dt.timedelta(hours=rng.choice([0, 9])), rng.choice([-1, 1, 2, 4]), rng.choice([None, math.nan, 3.0]), 1.0) for _ in range(300)]
    got = change_since_close(spark.createDataFrame(stocks, STOCKS), spark.createDataFrame(bars, DAYSTOCKS)).collect()
    want = []
    for at, cid, value, _ in stocks:
        midnight = at.replace(hour=0)
        found = [(b[0], b[3]) for b in bars if cid != -1 and b[1] == cid and b[0] and b[0] < midnight and b[3] is not None and b[3] == b[3]]
        bar, close = max(found, default=(None, None))
        priced = value is not None and value == value and close
        want.append((at, cid, value, bar, close, value / close - 1 if priced else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
