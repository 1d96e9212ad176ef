"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["trx_log", "trx_feed", "score_batch"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=rtol)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, ignore=()) -> None:
    cols = [c for c in expected.columns if c not in ignore]
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rtol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]} (columns {cols})"


def spark_pdf(df) -> pd.DataFrame:
    """Collect a Spark DataFrame with timestamps as naive UTC."""
    return df.toPandas()
