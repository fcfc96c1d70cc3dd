"""Compare a Spark result with DuckDB SQL over the same raw tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("raw_circuits", "raw_races", "raw_constructors", "raw_drivers", "raw_results",
              "raw_lap_times", "raw_pit_stops", "raw_qualifying", "raw_status")
OPEN_COLUMNS = {"ingestion_date", "created_date", "updated_date"}


def duckdb_rows(sql: str, feed_dir: str) -> list[tuple]:
    """Rows as plain Python values (None for NULL)."""
    return _connect(feed_dir).execute(sql).fetchall()


def _connect(feed_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(feed_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_frame(sql: str, feed_dir: str) -> pd.DataFrame:
    return _connect(feed_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, sql: str, feed_dir: str, ignore: set[str] = OPEN_COLUMNS):
    got = spark_df.toPandas()
    want = duckdb_frame(sql, feed_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = [c for c in got.columns if c not in ignore]
    g, w = rows_of(got, cols), rows_of(want, cols)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(w.values())} expected; "
                             f"missing {missing}; extra {extra}")
    return got
