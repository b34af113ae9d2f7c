"""Helpers that compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("raw_transactions", "customer_profiles", "account_registry", "holidays", "alerts_sent", "fraud_cases")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(map(norm, v))
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    only_a, only_b = a - b, b - a
    return f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}\nsql-only {sum(only_b.values())}: {list(only_b)[:limit]}"
