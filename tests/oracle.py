"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("weekly_demand", "demand_requests", "meal_info", "center_info", "demand_csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.floor("us")
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(_plain(x)) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return v
    return v


def _plain(v):
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def normalise(df: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(_plain(v)) for v in rec))
    return rows


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return a list of differences (empty when equal)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing or len(cols) != len(want.columns):
        return [f"columns differ: spark={cols} duckdb={list(want.columns)}"]
    a, b = normalise(got, cols), normalise(want, cols)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark={len(a)} duckdb={len(b)}"]
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    return [f"{len(diffs)} rows differ; first: spark={diffs[0][0]} duckdb={diffs[0][1]}"] if diffs else []
