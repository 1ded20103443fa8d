"""Helpers that compare a Spark result with a DuckDB reference as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TABLES = ["camera_messages", "cameras", "ride_profiles", "profile_hours", "sensor_lines", "text_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]").item()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, cols: list[str]) -> list[tuple]:
    return rows(pd.DataFrame([r.asDict() for r in sdf.select(*cols).collect()], columns=cols), cols)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    return rows(con.sql(sql).df(), cols)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} reference={len(b)}; only spark: {only_a}; only reference: {only_b}"


def row_groups(spark, name: str) -> list[tuple[int, int]]:
    """Rows and row groups of each file of the tables called ``name`` that jobs have staged."""
    files = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/{name}-*/{name}/*.parquet")
    return [(m.num_rows, m.num_row_groups) for m in (pq.ParquetFile(f).metadata for f in files)]
