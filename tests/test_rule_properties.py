"""Readers, capture times and id order against plain-Python statements of the same rules, on random inputs."""

import random
import re

from quotelake.functions import clean_number, decimal_comma_number, strict_number

ALPHABET = "0123456789..,, +-eE(c)an \t"
WHOLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def first_number(text):
    if text is None:
        return None
    t = text.replace(" ", "").replace(",", "")
    if t == "-":
        return None
    m = re.search(r"[+-]?[0-9]*\.?[0-9]+", t)
    return float(m.group(0)) if m else None


def comma_number(text):
    if text is None:
        return None
    t = text.replace(",", ".").replace(" ", "")
    if t in ("-", "") or t.lower() == "nan":
        return None
    return float(t) if WHOLE.fullmatch(t) else None


def strict(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    return float(t) if t != "-" and WHOLE.fullmatch(t) else None


def _texts(n=3000, seed=7):
    rng = random.Random(seed)
    out = [None, "", "-", " - ", "nan", "NaN"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 12))))
    return out


def test_readers_match_their_rules(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", clean_number("t").alias("a"), decimal_comma_number("t").alias("b"), strict_number("t").alias("c")).collect()
    for r in rows:
        assert r.a == first_number(r.t), r.t
        assert r.b == comma_number(r.t), r.t
        assert r.c == strict(r.t), r.t


CAPTURE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}")


def capture(name):
    import datetime as dt

    m = CAPTURE.search(name)
    if not m:
        return None
    stamp, fraction = m.group(0).split(".")
    try:
        base = dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return base.replace(microsecond=int(fraction.ljust(6, "0")))


def test_capture_times_match_their_rule(spark):
    from quotelake.functions import capture_time

    rng = random.Random(11)
    names = []
    for _ in range(2000):
        stamp = (
            f"{rng.randint(2018, 2025)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d} "
            f"{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        )
        fraction = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 7)))
        tail = rng.choice([".pkl", " r2.pkl", "", ".tmp"])
        names.append(f"snap {stamp}{'.' + fraction if fraction else ''}{tail}")
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for r in df.select("n", capture_time("n").alias("d")).collect():
        assert r.d == capture(r.n), r.n


def test_dense_ids_follow_code_point_order_with_nulls_last(spark):
    from quotelake.operators.matching import IDENTITY_ORDER, dense_company_ids

    rng = random.Random(3)
    # Made-up identities: short texts with accents and nulls, some repeated.
    pool = [None, "", "A", "a", "Ab", "É", "e", "Z", "zz", "1_X", "ÿ"]
    rows = [tuple(rng.choice(pool) for _ in IDENTITY_ORDER) for _ in range(300)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in IDENTITY_ORDER))
    got = [tuple(r[c] for c in IDENTITY_ORDER) for r in dense_company_ids(df).orderBy("id").collect()]
    ids = sorted(r.id for r in dense_company_ids(df).collect())
    assert ids == list(range(len(rows)))
    assert got == sorted(rows, key=lambda t: tuple((v is None, v or "") for v in t))
