"""Cleaning operators shared by the loads: headers, required keys and one best row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adlake.functions.headers import canonical_names, clean_names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header in one projection."""
    return df.toDF(*clean_names(df.columns))


def canonical_columns(df: DataFrame, table: str) -> DataFrame:
    """Clean the headers of a raw export and apply its canonical renames in one projection."""
    return df.toDF(*canonical_names(table, df.columns))


def require_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL. Blank or space-only values are kept."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


@dataclass(frozen=True)
class Order:
    """One sort term of a survivor rule: ascending or descending, NULLs always last."""

    column: str
    descending: bool = False

    def rank(self, name: str) -> list[Column]:
        """Two columns to compare rows by: whether the value is missing, and under ``name`` the value."""
        c = F.col(self.column)
        value = -c.cast("long") if self.descending else c
        return [c.isNull().alias(f"{name}_missing"), value.alias(name)]

    def restored(self, rank: str, df: DataFrame) -> Column:
        """The column's value, read back from its ``rank``."""
        value = F.col(rank)
        return (-value).cast(df.schema[self.column].dataType) if self.descending else value


def asc(column: str) -> Order:
    return Order(column)


def desc(column: str) -> Order:
    """Descending order for numeric columns; NULL ranks lowest."""
    return Order(column, descending=True)


def best_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    count_as: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per ``keys`` value (NULL equal to NULL): the first by ``order``.

    Rows that tie on every ``order`` term must be equal in their other columns for the result to be
    fixed, so callers list every non-key column they care about. This is a grouped ``min`` over a
    struct of the sort terms and the other columns, so Spark combines duplicates on the map side before
    the shuffle: a key holding a large share of the rows is reduced to one row per task early. Columns
    that rank rows are read back from their rank, so the shuffle carries each column once.
    ``count_as`` adds the number of input rows each survivor stands for; ``extra`` adds further
    aliased aggregates over each key's rows, computed in the same pass.
    """
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as)) if count_as else df.select(*keys).distinct()
        return counted
    values = {
        o.column: o.restored(f"_best.r{i}", df)
        for i, o in enumerate(order)
        if o.column in payload and (not o.descending or isinstance(df.schema[o.column].dataType, IntegralType))
    }
    others = [c for c in payload if c not in values]
    ranked = F.struct(*[c for i, o in enumerate(order) for c in o.rank(f"r{i}")], *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    values |= {c: F.col(f"_best.c{i}") for i, c in enumerate(others)}
    aggs = [F.min(ranked).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += list(extra)
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [values[c].alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    extra_names = [c for c in out.columns if c not in keys and c not in ("_best", count_as)]
    return out.select(*cols, *extra_names)
