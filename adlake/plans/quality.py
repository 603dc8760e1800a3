"""Data-quality reports over the raw exports: unreadable values and parse coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.parse import budget_violation, parse_budget, parse_click_flag, parse_dotted_date, parse_timestamp

# Typed columns of each export, by cleaned header, and the parser that reads each.
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "banner_shows": {"timestamp": "timestamp", "is_clicked": "click_flag"},
    "app_installs": {"install_timestamp": "timestamp"},
    "user_actions": {"session_start": "timestamp"},
    "ad_campaigns": {"daily_budget": "budget", "start_date": "dotted_date", "end_date": "dotted_date"},
    "app_users": {"date_create": "timestamp", "date_end": "timestamp"},
}

REASONS = {
    "timestamp": "unreadable timestamp",
    "click_flag": "unreadable click flag",
    "budget": "unreadable or unstorable amount",
    "dotted_date": "unreadable dd.MM.yyyy date",
}


def _reads(kind: str, c: Column) -> Column:
    """True when a non-NULL raw value reads to a usable value."""
    if kind == "timestamp":
        return parse_timestamp(c).isNotNull()
    if kind == "click_flag":
        return parse_click_flag(c).isNotNull()
    if kind == "dotted_date":
        return parse_dotted_date(c).isNotNull()
    amount = parse_budget(c)
    return amount.isNotNull()


def _usable(kind: str, c: Column) -> Column:
    if kind == "budget":
        amount = parse_budget(c)
        return amount.isNotNull() & ~budget_violation(amount)
    return _reads(kind, c)


def _checked_values(df: DataFrame, table: str) -> DataFrame:
    """One row per typed value of the export: column, raw value, whether it reads and is usable."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            _reads(kind, F.col(name)).alias("reads"),
            _usable(kind, F.col(name)).alias("usable"),
            F.lit(REASONS[kind]).alias("reason"),
        )
        for name, kind in TYPED_COLUMNS[table].items()
    ]
    return df.select(F.explode(F.array(*checks)).alias("v")).select(F.lit(table).alias("table_name"), "v.*")


def quarantined_rows(exports: dict[str, DataFrame]) -> DataFrame:
    """Every raw value that is present but unusable, with table, column and reason."""
    parts = [_checked_values(exports[t], t).where(F.col("raw_value").isNotNull() & ~F.col("usable")) for t in TYPED_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "raw_value", "reason")


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def parse_failure_summary(exports: dict[str, DataFrame]) -> DataFrame:
    """Per typed column: values present, values that read, and values that do not."""
    parts = []
    for t in TYPED_COLUMNS:
        v = _checked_values(exports[t], t)
        parts.append(
            v.groupBy("table_name", "column_name").agg(
                F.count("raw_value").alias("present"),
                F.count_if(F.col("raw_value").isNotNull() & F.col("reads")).alias("parsed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "present", "parsed", (F.col("present") - F.col("parsed")).alias("failed"))
