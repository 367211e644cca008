"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("loan_records", "loan_updates", "loan_csv_lines", "loan_applications", "application_outcomes",
          "run_folders")


def duckdb_rows(root: str, sql: str):
    """(column names, rows as tuples) of ``sql`` over the tables under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (1, "nan")
        return (2, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, rel):
    if a == b:
        return True
    if a[0] == 2 and b[0] == 2:
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return False


def assert_same_rows(spark_df, expected, rel: float = 1e-9) -> None:
    names, want = expected
    assert names == spark_df.columns, (names, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    w = sorted(tuple(_norm(v) for v in r) for r in want)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
