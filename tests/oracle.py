"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{table}\" AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def compare(spark_df, data_dir: str, sql: str, digits: int = 6, max_report: int = 5) -> list[str]:
    """Differences between the two results as a bag of rows (empty if equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    d_rows = [tuple(_norm(v, digits) for v in r) for r in d_raw]
    a, b = Counter(s_rows), Counter(d_rows)
    only_s, only_d = a - b, b - a
    if only_s or only_d:
        problems.append(f"rows: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {sum(only_s.values())}, only duckdb {sum(only_d.values())}")
        for r in list(only_s)[:max_report]:
            problems.append(f"  spark only: {r}")
        for r in list(only_d)[:max_report]:
            problems.append(f"  duckdb only: {r}")
    return problems
