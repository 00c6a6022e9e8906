"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
import unicodedata

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places) + 0.0
    if isinstance(value, (np.floating,)):
        return _norm(float(value), places)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())  # DuckDB hands dates over as times
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    return value


def rows_of(pdf: pd.DataFrame, columns, places: int = 6):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    out.sort(key=repr)
    return out


def spark_rows(df, places: int = 6):
    pdf = df.toPandas()
    return list(df.columns), rows_of(pdf, df.columns, places)


def sql_rows(data_dir: str, sql: str, columns, places: int = 6):
    con = duckdb_over(data_dir)
    pdf = con.execute(sql).fetchdf()
    return rows_of(pdf, columns, places)


def assert_same(df, data_dir: str, sql: str, places: int = 6):
    columns, got = spark_rows(df, places)
    want = sql_rows(data_dir, sql, columns, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def slug_text(title: str) -> str:
    """The same key computed in plain Python, for checks and small inputs."""
    value = unicodedata.normalize("NFKD", title).encode("ascii", "ignore").decode("ascii")
    value = re.sub(r"[^A-Za-z0-9_\s-]", "", value, flags=re.ASCII)
    value = re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+\Z", "", value).lower()
    return re.sub(r"[-\s]+", "-", value, flags=re.ASCII)
