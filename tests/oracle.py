"""Run the jobs' SQL statements in DuckDB over the stored tables and compare with Spark results."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ["plant_sites", "gen_daily", "weather_obs", "blocked_hours", "charge_sessions", "charge_log"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, cols: Sequence[str]) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: Sequence[str], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Compare a Spark result with expected rows on the Spark result's columns, matched by key."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert set(cols) <= set(expected.columns), f"missing columns: {set(cols) - set(expected.columns)}"
    g = sorted(rows(got, cols), key=lambda r: tuple((x is None, x) for x in (r[cols.index(k)] for k in keys)))
    e = sorted(rows(expected, cols), key=lambda r: tuple((x is None, x) for x in (r[cols.index(k)] for k in keys)))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for rg, re_ in zip(g, e):
        if not all(_same(a, b, rel, abs_) for a, b in zip(rg, re_)):
            bad.append((rg, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
