"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLE_RE = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", re.IGNORECASE)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(set(TABLE_RE.findall(sql))):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(tuple(v))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, cols):
    return sorted((tuple(canon(r[i]) for i in range(len(cols))) for r in rows), key=_key)


def assert_same(df, root: str, sql: str, ordered: bool = False):
    """Row multiset (or sequence, when ``ordered``) and column names must match."""
    cols, drows = duck_rows(root, sql)
    srows = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if ordered:
        s = [tuple(canon(x) for x in r) for r in srows]
        d = [tuple(canon(x) for x in r) for r in drows]
    else:
        s = normalise(srows, cols)
        d = normalise(drows, cols)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert a == b, (a, b)
