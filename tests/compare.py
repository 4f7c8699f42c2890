"""Helpers for comparing a Spark result with a DuckDB result as unordered row sets."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "languoids",
    "language_records",
    "geo_points",
    "source_files",
    "wh_families",
    "wh_genera",
    "wh_languages",
    "language_changes",
    "change_arrivals",
    "dim_changes",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_localize(None) if v.tzinfo else v)
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        return ("ts", pd.Timestamp(v).tz_localize(None) if v.tzinfo else pd.Timestamp(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def row_set(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = row_set(s_rows), row_set(d_rows)
    if a == b:
        return None
    only_a = [r for r in a if r not in set(b)][:limit]
    only_b = [r for r in b if r not in set(a)][:limit]
    return f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {only_a}; only sql {only_b}"
