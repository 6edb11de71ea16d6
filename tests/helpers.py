"""Comparison helpers: order-insensitive multisets with rounded doubles, and DuckDB views."""

import math
import os

import duckdb
import pandas as pd


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def multiset(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df):
    return multiset([tuple(r) for r in df.collect()])


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def sql_rows(con, sql):
    res = con.sql(sql)
    return res.columns, multiset(res.fetchall())
