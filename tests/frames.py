"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["ngram_lines", "stop_words", "saved_counts", "model_lines", "prefix_requests", "documents"]


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    got = [c.lower() for c in rel.columns]
    want = [c.lower() for c in columns]
    if sorted(got) != sorted(want):
        raise AssertionError(f"columns differ: sql {got} vs spark {want}")
    picked = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    con.close()
    return picked


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, bool):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(sql_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only in spark: {only_spark}; only in sql: {only_sql}")
