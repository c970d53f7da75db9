"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime, time

import duckdb
import pandas as pd

TABLES = ["markets", "companies", "stocks", "daystocks", "snapshots", "listings", "feed_files", "loaded_files"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime()
    if type(v) is date:  # DuckDB's frames hold dates as midnights
        return datetime.combine(v, time())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        elif isinstance(v, bool):
            key.append((2, str(v)))
        elif isinstance(v, int):
            key.append((1, f"{float(v):.6e}"))
        else:
            key.append((3, str(v)))
    return tuple(key)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9) -> list[str]:
    """Differences between two results; an empty list means they hold the same rows."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        if sorted(spark_pdf.columns) != sorted(duck_pdf.columns):
            return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
        problems.append(f"column order differs: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
    cols = list(duck_pdf.columns)
    left = sorted(_rows(spark_pdf, cols), key=_key)
    right = sorted(_rows(duck_pdf, cols), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    bad = 0
    for a, b in zip(left, right):
        if not all(_same(x, y, rel, abs_) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {a} vs duckdb {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
