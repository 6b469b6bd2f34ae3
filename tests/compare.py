"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "app_logs", "payments", "members", "load_ledger", "lake_objects", "job_specs", "step_logs",
    "events", "orders", "customer", "nation",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("dec", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(spark_df, sql: str, source_dir: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    names, expected = duckdb_rows(sql, source_dir)
    got_rows = spark_df.collect()
    if list(spark_df.columns) != names:
        return f"columns differ: {spark_df.columns} vs {names}"
    got, want = rows_of(got_rows), rows_of(expected)
    if got == want:
        return None
    extra, missing = got - want, want - got
    return (f"{sum(got.values())} rows vs {sum(want.values())}; extra {list(extra.items())[:2]}; "
            f"missing {list(missing.items())[:2]}")
