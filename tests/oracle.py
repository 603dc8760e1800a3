"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "banner_shows", "banner_shows_next", "app_installs", "user_actions",
    "banner_catalog", "ad_campaigns", "campaign_changes", "app_users",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """True when the DataFrame and the statement return the same rows (and column names)."""
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return False, f"{len(got)} vs {len(expected)} rows; only spark {only_spark}; only duckdb {only_duck}"
