"""Comparison of Spark results with DuckDB results as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def canon(value):
    """One comparable representation per value across Spark, pandas and DuckDB."""
    if value is None:
        return None
    try:
        import pandas as pd
        if value is pd.NA or value is pd.NaT:
            return None
    except ImportError:
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "item"):
        return canon(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of(df_rows, columns):
    return Counter(tuple(canon(r[c]) for c in columns) for r in df_rows)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_connection(tables_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    dicts = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(dicts, columns)


def diff(got: Counter, exp: Counter, limit: int = 5) -> str:
    missing = list((exp - got).items())[:limit]
    extra = list((got - exp).items())[:limit]
    return f"missing={missing} extra={extra} (got {sum(got.values())} rows, expected {sum(exp.values())})"
