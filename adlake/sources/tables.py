"""File-backed tables whose every change is one commit, stored so that lookups read little.

A :class:`TableStore` keeps each table under ``<location>/<table>/``. Rows are always written to a new
``version=...`` folder that no reader knows about, and files of earlier versions stay as they are. One
record appended to ``<location>/_commits`` then makes the new folders part of the table. A table stored by
date takes its dates from different versions: a merge writes only the dates it touches, and its commit puts
them in the place of the old ones. Readers follow the commits, so they see the rows from before a change or
from after it, never a mix, and a write that was stopped leaves only a folder without readers.

Several tables can change in one commit. A location has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The column by which facts are partitioned: the UTC date of the event.
DATE = "event_date"
#: A share of a date's users. Rows are dealt out to tasks by date and share, so that no date is left to one task.
SHARE, SHARES = "_share_of_users", 4
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
COMMIT_SCHEMA = (
    "version bigint, table_name string, content_key string, columns string, whole boolean, "
    "parts array<struct<name: string, path: string, rows: bigint>>, changes map<string, bigint>, committed_at timestamp"
)


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out: one folder for each date if ``by_date``, sorted by ``order``, with Parquet
    bloom filters on these columns, so that a lookup by date or id skips most of the rows."""

    order: tuple[str, ...] = ()
    by_date: bool = False


LAYOUTS = {
    "fct_banners": Layout(("user_id", "campaign_id"), by_date=True),
    "counted_impressions": Layout(by_date=True),
    "installs": Layout(("user_id",)),
    "fct_actions": Layout(("user_id",)),
    "cd_user": Layout(("user_id",)),
}


@dataclass(frozen=True)
class Part:
    """A folder with rows of one table: those of one date, or all of them."""

    name: str
    path: str
    rows: int


@dataclass(frozen=True)
class Commit:
    """A table after one of its commits. ``changes`` holds counts that the writer wanted to keep with it."""

    table_name: str
    content_key: str
    columns: str
    parts: tuple[Part, ...]
    changes: dict[str, int] = field(default_factory=dict)
    whole: bool = True

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


def _schema(commit: Commit) -> StructType:
    return StructType.fromJson(json.loads(commit.columns))


class TableStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    # --- commits ---------------------------------------------------------------------------------

    def _records(self) -> list:
        """All commit records, oldest first: a few numbers for each folder ever written."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.location}/_commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(log.collect(), key=lambda record: record.version)

    def history(self) -> dict[str, list[Commit]]:
        """Every table's states, oldest first."""
        states: dict[str, list[Commit]] = {}
        for record in self._records():
            earlier = states.setdefault(record.table_name, [])
            parts = {} if record.whole or not earlier else {part.name: part for part in earlier[-1].parts}
            parts.update({part.name: Part(*part) for part in record.parts or []})
            earlier.append(Commit(record.table_name, record.content_key, record.columns, tuple(parts.values()), record.changes or {}, record.whole))
        return states

    def current_commit(self, table: str) -> Commit | None:
        """The latest state of ``table``."""
        return self.history().get(table, [None])[-1]

    def commit(self, *written: Commit) -> None:
        """Make written rows part of their tables, all at once."""
        now, version = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.time_ns()
        rows = [(version, c.table_name, c.content_key, c.columns, c.whole, [(p.name, p.path, p.rows) for p in c.parts], c.changes, now) for c in written]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.location}/_commits")

    # --- rows ------------------------------------------------------------------------------------

    def folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def write(self, table: str, rows: DataFrame, content_key: str, whole: bool = True, layout: Layout | None = None, dealt: bool = False) -> Commit:
        """Write rows that no reader sees until the result is committed.

        Rows of a table stored by date need the column ``event_date``. Without ``whole`` they replace only
        the dates they have. Columns whose names begin with ``_`` are stored beside the table's own: the
        writer can read them back, readers don't see them. Rows of one date, or one first id, share a file; adaptive
        execution splits files that would grow too large and joins small ones. Rows that are ``dealt`` out by
        :func:`dealt_by_date` and sorted by date and first id are neither moved nor sorted again.
        """
        layout = layout or LAYOUTS.get(table, Layout())
        path = f"{self.folder(table)}/version=v{uuid.uuid4().hex}"
        if (layout.by_date or layout.order) and not dealt:
            rows = rows.hint("rebalance", DATE if layout.by_date else layout.order[0])
        if layout.order and not dealt:
            rows = rows.sortWithinPartitions(*([DATE] if layout.by_date else []), *layout.order)
        writer = rows.write.mode("errorifexists").option("parquet.bloom.filter.adaptive.enabled", "true")
        for column in layout.order:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        (writer.partitionBy(DATE) if layout.by_date else writer).parquet(path)
        # Parquet footers hold row counts, so counting reads no values.
        stored = self.spark.read.schema(rows.schema).parquet(path)
        if layout.by_date:
            names = [(f"{DATE}={r[DATE] or _NO_DATE}", r["count"]) for r in stored.groupBy(DATE).count().collect()]
            parts = tuple(Part(name, f"{path}/{name}", n) for name, n in sorted(names))
        else:
            parts = (Part("", path, stored.count()),)
        return Commit(table, content_key, rows.schema.json(), parts, whole=whole)

    def read(self, table: str | Commit, hidden: bool = False) -> DataFrame:
        """The rows of a table as it is now, or after a given commit. A filter on ``event_date`` prunes folders."""
        commit = self.current_commit(table) if isinstance(table, str) else table
        if commit is None:
            raise LookupError(f"table {table!r} has no committed rows under {self.location}")
        schema = _schema(commit)
        names = [name for name in schema.names if hidden or not name.startswith("_")]
        paths = [part.path for part in commit.parts]
        if not paths:
            return self.spark.createDataFrame([], schema).select(*names)
        return self.spark.read.schema(schema).option("basePath", self.folder(commit.table_name)).parquet(*paths).select(*names)

    def replace(self, table: str, rows: DataFrame, content_key: str, resume: bool = True, dealt: bool = False) -> tuple[Commit, bool]:
        """Make ``rows`` the rows of ``table``. Returns the commit and whether rows were written now.

        If the table's rows were last written under the same content key, nothing is written again.
        ``resume=False`` always writes.
        """
        current = self.current_commit(table) if resume else None
        if current is not None and current.content_key == content_key:
            return current, False
        written = self.write(table, rows, content_key, dealt=dealt)
        self.commit(written)
        return written, True

    def empty_older_versions(self, tables: Iterable[str]) -> int:
        """Overwrite every version that holds no row of its table's latest state by an empty one; returns how many.

        That ends the history of these tables. Versions that stopped writes left behind are found as well.
        """
        emptied = 0
        states = self.history()
        for table in tables:
            commit = states[table][-1]
            kept = {piece for part in commit.parts for piece in part.path.split("/") if piece.startswith("version=")}
            every = self.spark.read.schema(_schema(commit)).option("recursiveFileLookup", "true").parquet(self.folder(table))
            versions = every.select(F.regexp_extract("_metadata.file_path", "/(version=v[0-9a-f]+)/", 1).alias("version")).distinct()
            for version in sorted(row.version for row in versions.collect()):
                if version not in kept:
                    nothing = self.spark.createDataFrame([], _schema(commit))
                    nothing.write.mode("overwrite").parquet(f"{self.folder(table)}/{version}")
                    emptied += 1
        return emptied


def dated(rows: DataFrame, time: str = "event_timestamp") -> DataFrame:
    """Rows with the date by which they are stored; it is NULL without a readable time."""
    return rows.withColumn(DATE, F.to_date(time))


def dealt_by_date(rows: DataFrame, time: str = "event_timestamp") -> DataFrame:
    """Rows with their date and share of users, dealt out to tasks by both.

    Grouping them by these and further columns moves no row again, nor does storing them by date.
    """
    share = F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).cast("int")
    return dated(rows, time).withColumn(SHARE, share).repartition(DATE, SHARE)


def on_dates(rows: DataFrame, dates: Sequence[dt.date | None]) -> DataFrame:
    """Rows of the given dates; the filter is on literals, so folders of other dates are not read."""
    found = F.col(DATE).isin([d for d in dates if d is not None])
    return rows.where(found | F.col(DATE).isNull() if None in dates else found)


def lookup(rows: DataFrame, start: dt.date | str, end: dt.date | str, **ids: str | None) -> DataFrame:
    """Fact rows dated in ``[start, end]`` (NULL times never match) with the given ids; an id of ``None`` is any.

    The date filter prunes folders; the id filters are pushed into the Parquet scan.
    """
    found = rows.where(F.col(DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    for name, value in ids.items():
        if value is not None:
            found = found.where(F.col(name) == value)
    return found.drop(DATE)
