"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("positions", "position_increments", "curated_positions", "position_rejects")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("f", round(v, 5))
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, ordered: bool = False) -> None:
    assert list(spark_cols) == list(duck_cols), f"columns differ: {spark_cols} vs {duck_cols}"
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left = sorted(left, key=lambda r: [_norm(v) for v in r])
        right = sorted(right, key=lambda r: [_norm(v) for v in r])
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
