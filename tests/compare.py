"""Compare a Spark DataFrame with rows from DuckDB by key, numbers with a tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("trip_rows", "trip_messages", "trip_csv_lines", "customer_changes", "customer")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isfinite(v):
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    cols, expected = duckdb_rows(sql, data_dir)
    actual = spark_df.select(*cols).collect()
    exp, act = normalise(expected), normalise([tuple(r) for r in actual])
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    diffs = [(a, e) for a, e in zip(act, exp) if a != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
    return len(act)
