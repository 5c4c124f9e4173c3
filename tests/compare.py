"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(root: str, sql: str, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()
