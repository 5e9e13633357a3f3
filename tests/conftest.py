"""Shared fixtures: one local Spark session and a DuckDB oracle over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from riskweave.session import build_session

TABLE_NAMES = ["access_log", "alerts", "live_events", "log_lines", "entity_registry"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v)
        except Exception:
            return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def rows_of(df_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df_rows]


def assert_same(spark_df, con, sql, keys=None, tol=1e-6, ordered=False):
    """Compare a Spark result with the oracle SQL, as multisets of rows (or in order)."""
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    exp_raw = rel.fetchall()
    assert names == cols, f"columns differ: {names} vs {cols}"
    exp = [tuple(_norm(v) for v in r) for r in exp_raw]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} oracle {len(exp)}"
    if not ordered:
        idx = [cols.index(k) for k in (keys or cols)]
        key = lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx))
        got, exp = sorted(got, key=key), sorted(exp, key=key)
    for g, e in zip(got, exp):
        assert all(_close(x, y, tol) for x, y in zip(g, e)), f"row differs:\n spark  {g}\n oracle {e}"
