"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["txn_messages", "stored_txns", "index_docs", "stored_day_totals",
          "stored_category_totals", "stored_month_totals"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def spark_rows(df, columns):
    return rows_of(tuple(r[c] for c in columns) for r in df.collect())


def duck_rows(con, sql, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    return rows_of(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())


def assert_same(got: Counter, want: Counter):
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, "
                             f"{sum((got - want).values())} extra\nmissing {missing}\nextra {extra}")
