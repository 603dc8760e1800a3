"""Table contracts of the six targets: column types, text length limits, primary keys and load date.

A load is checked against its contract *before* anything is written, so a rejected load never
touches its target. The checks are aggregates that Spark evaluates in one pass over a load's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.parse import MONEY_LIMIT


@dataclass(frozen=True)
class TargetColumn:
    name: str
    type: str
    length: int | None = None  # VARCHAR limit in characters; None for unlimited text


@dataclass(frozen=True)
class Target:
    name: str
    columns: tuple[TargetColumn, ...]
    key: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)

    def schema(self) -> str:
        return self.ddl()


def _s(name: str, length: int | None = 50) -> TargetColumn:
    return TargetColumn(name, "string", length)


_LOAD_DATE = TargetColumn("processing_date", "date")

# The six target tables, their columns in order, VARCHAR limits and primary keys.
TARGETS: dict[str, Target] = {
    "fct_banners": Target(
        "fct_banners",
        (
            _s("banner_id"),
            _s("campaign_id"),
            _s("user_id"),
            TargetColumn("event_timestamp", "timestamp_ntz"),
            _s("placement", 100),
            _s("device_type"),
            _s("os"),
            _s("geo"),
            TargetColumn("is_clicked", "int"),
            _LOAD_DATE,
        ),
    ),
    "installs": Target(
        "installs",
        (
            _s("user_id"),
            TargetColumn("install_timestamp", "timestamp_ntz"),
            _s("source", 100),
            _LOAD_DATE,
        ),
    ),
    "fct_actions": Target(
        "fct_actions",
        (
            _s("user_id"),
            TargetColumn("session_start", "timestamp_ntz"),
            _s("actions", None),
            _LOAD_DATE,
        ),
    ),
    "cd_banner": Target(
        "cd_banner",
        (
            _s("banner_id"),
            _s("creative_type"),
            _s("message", None),
            _s("size"),
            _s("target_audience_segment", 100),
            _LOAD_DATE,
        ),
        key="banner_id",
    ),
    "cd_campaign": Target(
        "cd_campaign",
        (
            _s("campaign_id"),
            TargetColumn("daily_budget", "decimal(15,2)"),
            TargetColumn("start_date", "date"),
            TargetColumn("end_date", "date"),
            TargetColumn("impressions", "bigint"),
            TargetColumn("clicks", "bigint"),
            TargetColumn("calculated_cpm", "decimal(15,2)"),
            TargetColumn("calculated_cpc", "decimal(15,2)"),
            _LOAD_DATE,
        ),
        key="campaign_id",
    ),
    "cd_user": Target(
        "cd_user",
        (
            _s("user_id"),
            _s("segment"),
            _s("tariff"),
            TargetColumn("date_create", "date"),
            TargetColumn("date_end", "date"),
            _LOAD_DATE,
        ),
        key="user_id",
    ),
}

#: What is kept of impressions that are only counted by campaign, user and time: their key, and what decides between re-sent ones.
COUNTED_IMPRESSIONS = Target(
    "counted_impressions",
    tuple(c for c in TARGETS["fct_banners"].columns if c.name in ("banner_id", "campaign_id", "user_id", "event_timestamp", "is_clicked")),
)

VIOLATION_SCHEMA = "table_name string, check string, column_name string, detail string, rows bigint"


class LoadRejected(RuntimeError):
    """A load broke its table contract; nothing was written."""


def resolve_run_date(run_date: dt.date | str | None) -> dt.date:
    """The single load date of a run: the given date, or today's UTC date."""
    if run_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


class UnknownColumn(LoadRejected):
    """A load produced a column its target does not have."""


def align_plan(target: Target, columns: list[str]) -> list[tuple[int, str, str]]:
    """Where each target column comes from: ``input`` (matched by name ignoring case), ``default``
    for the load date, else ``missing`` (loaded as NULL). Unknown input columns raise."""
    by_lower = {c.lower(): c for c in columns}
    known = {c.name.lower() for c in target.columns}
    unknown = [c for c in columns if c.lower() not in known]
    if unknown:
        raise UnknownColumn(f"{target.name}: columns {unknown} are not in the target table")
    plan = []
    for pos, col in enumerate(target.columns, start=1):
        if col.name == "processing_date":
            source = "default"
        elif col.name.lower() in by_lower:
            source = "input"
        else:
            source = "missing"
        plan.append((pos, col.name, source))
    return plan


def stored_text(c, length: int):
    """Text as a VARCHAR(length) column stores it: cut to the limit when only trailing spaces
    exceed it. Longer text is left whole here and reported by :func:`length_violations`."""
    c = F.col(c) if isinstance(c, str) else c
    fits = F.length(F.rtrim(c)) <= length
    return F.when(fits & (F.length(c) > length), F.substring(c, 1, length)).otherwise(c)


def to_target(df: DataFrame, target: Target, run_date: dt.date | str | None, keep: Sequence[str] = ()) -> DataFrame:
    """Select a load's columns in target order with target types.

    Missing columns load as typed NULLs, ``processing_date`` is the run date, and text longer than
    its limit only through trailing spaces is cut to the limit, as the table would store it.
    Over-long text itself is reported by :func:`length_violations`, not silently cut. The columns in
    ``keep`` follow unchanged.
    """
    by_lower = {c.lower(): c for c in df.columns}
    day = resolve_run_date(run_date)
    cols = []
    for pos, name, source in align_plan(target, [c for c in df.columns if c not in keep]):
        spec = target.columns[pos - 1]
        if source == "default":
            expr = F.lit(day)
        elif source == "missing":
            expr = F.lit(None).cast(spec.type)
        else:
            expr = F.col(by_lower[name.lower()]).cast(spec.type)
            if spec.length is not None:
                expr = stored_text(expr, spec.length)
        cols.append(expr.alias(name))
    return df.select(*cols, *keep)


def _longer(columns: Sequence[TargetColumn]) -> Column:
    """Whether any text is over its limit, trailing spaces included."""
    return reduce(or_, [F.length(F.col(c.name)) > c.length for c in columns])


def has_long_text(rows: DataFrame, target: Target) -> bool:
    """Whether rows may have a length violation. No row is moved to find out."""
    return bool(rows.agg(F.bool_or(_longer([c for c in target.columns if c.length is not None]))).first()[0])


def length_violations(rows: DataFrame, target: Target) -> DataFrame:
    """One row per (column, value) whose text, without trailing spaces, exceeds the column limit."""
    limited = [c for c in target.columns if c.length is not None and c.name in rows.columns]
    if not limited:
        return rows.sparkSession.createDataFrame([], "table_name string, column_name string, value string, rows bigint")
    offending = F.filter(
        F.array(
            *[
                F.when(F.length(F.rtrim(F.col(c.name))) > c.length, F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("value")))
                for c in limited
            ]
        ),
        lambda x: x.isNotNull(),
    )
    # Hardly any text is over its limit, and comparing lengths is cheap.
    return (
        rows.where(_longer(limited))
        .select(F.explode(offending).alias("v"))
        .groupBy("v.column_name", "v.value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(target.name).alias("table_name"), "column_name", "value", "rows")
    )


def key_violations(rows: DataFrame, target: Target) -> DataFrame:
    """One row per primary-key value that is NULL or occurs more than once, with its row count."""
    key = target.key
    return (
        rows.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("key_value").isNull() | (F.col("rows") > 1))
        .select(F.lit(target.name).alias("table_name"), "key_value", "rows")
    )


def amount_violations(rows: DataFrame, table: str, key: str, amounts: dict[str, str]) -> DataFrame:
    """One row per (key, amount column) whose unrounded double cannot be stored as DECIMAL(15,2).

    ``amounts`` names, for each column of the table, the column of ``rows`` with its unrounded value."""
    checks = F.filter(
        F.array(
            *[
                F.when(
                    F.isnan(F.col(exact)) | (F.abs(F.col(exact)) >= F.lit(MONEY_LIMIT)),
                    F.struct(F.lit(column).alias("column_name"), F.col(exact).cast("string").alias("detail")),
                )
                for column, exact in amounts.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        rows.select(F.col(key), F.explode(checks).alias("v"))
        .groupBy("v.column_name", "v.detail")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit("amount").alias("check"), "column_name", "detail", "rows")
    )


def violations(rows: DataFrame, target: Target) -> DataFrame:
    """Length and key violations of one load, in the common violation schema."""
    out = length_violations(rows, target).select(
        "table_name", F.lit("length").alias("check"), "column_name", F.col("value").alias("detail"), "rows"
    )
    if target.key:
        keys = key_violations(rows, target).select(
            "table_name", F.lit("key").alias("check"), F.lit(target.key).alias("column_name"), F.col("key_value").alias("detail"), "rows"
        )
        out = out.unionByName(keys)
    return out
