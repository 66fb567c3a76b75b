"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["train_logs", "test_logs", "train_scores", "score_grid"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None, rel=1e-6, abs_=1e-9):
    """Same columns (in order), same rows; floats within a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = rows(got, cols)
    e = rows(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    sort_key = (lambda r: tuple((x is None, str(x)) for x in (r if key is None else [r[cols.index(k)] for k in key])))
    g.sort(key=sort_key)
    e.sort(key=sort_key)
    bad = [(x, y) for x, y in zip(g, e) if not (len(x) == len(y) and all(_close(p, q, rel, abs_) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
