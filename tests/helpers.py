"""Comparison helpers: expected results as DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(df) -> list[tuple]:
    if hasattr(df, "collect"):
        return [tuple(_norm(x) for x in r) for r in df.collect()]
    if isinstance(df, pd.DataFrame):
        return [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return [tuple(_norm(x) for x in r) for r in df]


def same_values(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and not isinstance(a, datetime) and isinstance(b, datetime):
        b = b.date()
    if isinstance(a, datetime) and not isinstance(b, datetime) and hasattr(b, "year"):
        a = a.date()
    return a == b


def assert_same_rows(spark_df, expected, key: list[int] | None = None, rel=1e-9):
    got = rows_of(spark_df)
    want = rows_of(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    k = key if key is not None else list(range(len(got[0]) if got else 0))
    sort = lambda r: tuple((x is None, repr(x)) for x in (r[i] for i in k))
    got, want = sorted(got, key=sort), sorted(want, key=sort)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for i, (x, y) in enumerate(zip(g, w)):
            assert same_values(x, y, rel), f"column {i}: {x!r} != {y!r} in {g} vs {w}"
