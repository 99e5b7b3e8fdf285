"""Comparing a Spark result with a DuckDB result as bags of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["crumb_messages", "stop_messages", "stop_pages", "breadcrumb_store", "trip_store", "stop_store"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    table = con.execute(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names, dtype=object)


def _cell(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_cell(v) for v in rec)] += 1
    return out


def spark_rows(sdf) -> tuple[list[str], Counter]:
    cols = sdf.columns
    data = [tuple(r) for r in sdf.collect()]
    pdf = pd.DataFrame(data, columns=cols, dtype=object)
    return cols, rows(pdf, cols)


def assert_same_bag(sdf, sql: str, tables_dir: str) -> None:
    cols, got = spark_rows(sdf)
    ref = duckdb_frame(sql, tables_dir)
    assert sorted(ref.columns) == sorted(cols), (list(ref.columns), cols)
    want = rows(ref, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
