"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if ordered:
        assert got == want
    else:
        cg, cw = Counter(got), Counter(want)
        missing = list((cw - cg).items())[:5]
        extra = list((cg - cw).items())[:5]
        assert cg == cw, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
