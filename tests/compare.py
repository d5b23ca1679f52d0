"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter


def _norm(v, ndigits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), ndigits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), ndigits)
    return v


def duck_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, ndigits: int = 9):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, tables_dir)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = Counter(tuple(_norm(v, ndigits) for v in r) for r in srows)
    b = Counter(tuple(_norm(v, ndigits) for v in r) for r in drows)
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    assert a == b, f"{len(srows)} spark rows vs {len(drows)} duckdb rows; only spark: {only_s}; only duckdb: {only_d}"
    return len(srows)
