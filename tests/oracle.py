"""Compare a Spark result with DuckDB running a job's reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from rxledger.sources.tables import TABLES, table_path


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    return tuple((t, repr(x) if t != "n" else round(x, 6)) if x is not None else ("", "")
                 for t, x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    ta, va = a
    tb, vb = b
    if ta != tb:
        return False
    if ta == "n" and va is not None and vb is not None:
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    if ta in ("a", "s") and len(va) == len(vb):
        return all(_close(x, y) for x, y in zip(va, vb))
    return False


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same rows and column names."""
    cols, expected = duck_rows(tables_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        g.sort(key=_key)
        e.sort(key=_key)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from DuckDB"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b) for a, b in zip(x, y)), f"row {i}: spark {got_row(x)} vs duckdb {got_row(y)}"
    return len(g)


def got_row(r):
    return tuple(x for _, x in r)
