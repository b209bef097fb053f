"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

TABLES = ("seed_ids", "frontier_log", "api_replies", "fetch_log", "visited_uris", "edge_lines",
          "vertex_lines", "adjacency_lines", "posts", "search_queries")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, column: str = ""):
    if value is None:
        return None
    if column == "json" and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return value
    if isinstance(value, float):
        return float(f"{value:.8g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    return value


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(norm(r[c], c) for c in cols) for r in df.collect())


def duck_rows(con, sql: str):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(norm(v, c) for v, c in zip(row, cols)) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
