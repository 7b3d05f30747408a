"""Compare a Spark result with a DuckDB reference statement as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["match_history", "season_lines", "fixture_requests"]


def sf_dir(name: str) -> str:
    """A data folder below the one named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v  # pandas turns nulls of float columns into NaN
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") or len(text) == 10 else text
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def _missing(x) -> bool:
    return not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)


def _sort_key(row, digits):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, digits))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def rows_of(df: pd.DataFrame, digits: int) -> list:
    out = [tuple(_norm(None if _missing(x) else x) for x in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: _sort_key(r, digits))


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, digits: int = 6) -> None:
    """Same columns and the same rows in any order; floats agree to within
    ``10 ** -digits`` (absolute or relative)."""
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, 3), rows_of(want, 3)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert _close(a, b, 10.0 ** -digits), (a, b)
