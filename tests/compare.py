"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["stores", "title_words", "products", "tag_actions", "order_lines", "app_log_lines",
          "gateway_log_lines", "search_docs", "member_lines", "feature_rows"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return round(float(v), places)
    return v


def rows_of_spark(df, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_sql(tables_dir, sql, places=6):
    con = duck(tables_dir)
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, tables_dir, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(tables_dir, sql, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing e.g. {list(missing)[:3]}, "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}; "
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows")
