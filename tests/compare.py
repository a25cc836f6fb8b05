"""Helpers that compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDED = [
    "quote_snapshots", "screener_snapshots", "income_lines", "balance_lines",
    "dividend_actions", "earnings_docs", "screen_requests",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row, idx):
    return tuple((x is None, str(x)) for x in (row[i] for i in idx))


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, sql: str, con, keys: list[str], rel: float = 1e-9) -> int:
    """Assert the Spark rows equal the SQL rows, matched by ``keys``; returns the row count."""
    cols = spark_df.columns
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel_sql = con.execute(sql)
    sql_cols = [d[0] for d in rel_sql.description]
    right_raw = rel_sql.fetchall()
    order = [sql_cols.index(c) for c in cols]
    right = [tuple(_norm(r[i]) for i in order) for r in right_raw]
    idx = [cols.index(k) for k in keys]
    assert len(left) == len(right), f"{len(left)} Spark rows, {len(right)} SQL rows"
    lmap = {_key(r, idx): r for r in left}
    rmap = {_key(r, idx): r for r in right}
    assert len(lmap) == len(left), "Spark rows repeat a key"
    assert set(lmap) == set(rmap), f"keys differ: {sorted(set(lmap) ^ set(rmap))[:5]}"
    bad = []
    for k, lr in lmap.items():
        rr = rmap[k]
        for c, a, b in zip(cols, lr, rr):
            if not same_value(a, b, rel):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:8]}"
    return len(left)
