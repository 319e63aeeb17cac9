"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame or a pandas frame as tuples of plain Python values."""
    if isinstance(df, pd.DataFrame):
        return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    if isinstance(df, list):
        return [tuple(_norm(v) for v in row) for row in df]
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple("" if v is None else (repr(v) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual, expected, rel: float = 1e-9, ordered: bool = False) -> None:
    a = rows_of(actual)
    e = rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"{x} != {y}"
