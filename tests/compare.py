"""Helpers comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, tables=("contract_rows", "place_codes", "framework_agreements", "export_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(spark_rows, duck_rows):
    a = Counter(tuple(norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(norm(x) for x in r) for r in duck_rows)
    return a == b, (a - b), (b - a)


def assert_matches(df, con, sql: str):
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert df.columns == names, (df.columns, names)
    got = df.collect()
    ok, extra, missing = same_rows([tuple(r) for r in got], rows)
    assert ok, f"extra={list(extra.items())[:5]} missing={list(missing.items())[:5]}"
