"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return format(Decimal(v).normalize(), "f") if Decimal(v) != 0 else "0"
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return str(v)


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(df, con, sql: str, show: int = 10) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows; return the row count."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:show]}; "
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:show]}"
    )
    return sum(got.values())
