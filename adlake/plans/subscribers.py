"""What the stored tables hold about single subscribers: reporting it to them, and erasing it."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators.contract import TARGETS
from adlake.plans.refresh import STAGED
from adlake.sources.tables import DATE, SHARE, Commit, TableStore, dealt_by_date

#: Tables with a ``user_id``, and the time of their events.
SUBSCRIBER_TABLES = {"fct_banners": "event_timestamp", "installs": "install_timestamp", "fct_actions": "session_start", "cd_user": None}
_ERASURE = "erasure"


def subscriber_data(store: TableStore, user_ids: Sequence[str]) -> DataFrame:
    """Every stored row of the given subscribers, with ``table_name``, ``event_time`` and the columns of all tables.

    Ids match as exact text, and an id given twice counts once. Columns that a table lacks are NULL. The tables
    are sorted by user and have bloom filters on the id, so few of their rows are read.
    """
    columns = {c.name: c.type for target in SUBSCRIBER_TABLES for c in TARGETS[target].columns}
    shown = [c for c in columns if c not in ("user_id", "processing_date", *SUBSCRIBER_TABLES.values())]
    found = None
    for table, time in SUBSCRIBER_TABLES.items():
        rows = store.read(table).where(F.col("user_id").isin(list(user_ids)))
        rows = rows.select(
            "user_id",
            F.lit(table).alias("table_name"),
            (F.col(time) if time else F.lit(None)).cast("timestamp_ntz").alias("event_time"),
            *[F.col(c) if c in rows.columns else F.lit(None).cast(columns[c]).alias(c) for c in shown],
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def ended_subscribers(users: DataFrame, before: dt.date | str) -> DataFrame:
    """Users all of whose rows ended before a date; a row without an end goes on."""
    ended = F.coalesce(F.col("date_end") < F.lit(before).cast("date"), F.lit(False))
    return users.groupBy("user_id").agg(F.min(ended).alias("_ended")).where("_ended").select("user_id")


def remaining_impressions(rows: DataFrame, ended: DataFrame) -> DataFrame:
    """Stored impressions without those of ended subscribers, dealt out and sorted as the fact is stored.

    A join by user would move every impression to its user and then back to its date. Here only users and dates are joined. What
    that finds marks the impressions that go, and meets them where they are dealt out to be stored.
    """
    marks = rows.select("user_id", DATE).join(ended, "user_id", "left_semi")
    marks = marks.select("user_id", F.col(DATE).cast("timestamp_ntz").alias("event_timestamp"), F.lit(True).alias("_erased"))
    marked = rows.withColumn("_erased", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    of_user = Window.partitionBy(DATE, "user_id", SHARE)
    kept = dealt_by_date(marked).withColumn("_erased", F.max("_erased").over(of_user)).where("NOT _erased")
    return kept.select(rows.columns).sortWithinPartitions(DATE, "user_id")


def erase_subscribers(store: TableStore, before: dt.date | str) -> DataFrame:
    """Delete every stored row of subscribers whose contract ended before a date.

    All tables are written without these rows and change in one commit. Then every older version, which
    still has them, is overwritten by an empty one, also those that stopped writes left behind. So an earlier state can't be
    restored any more. An erasure that was stopped is finished by the next. Returns for each table
    its rows before and after, the rows erased and how many users had them; a second erasure finds none.

    Ended subscribers have rows on almost every date, so whole tables are written. Intermediate results in the
    shared folder are not tables; they go when the cluster clears that folder. A later refresh from exports that
    still name these subscribers loads them again.
    """
    states = store.history()
    if states.get(_ERASURE, [None])[-1] == _log_entry("begun"):
        _finish(store)
    ended, report, written = ended_subscribers(store.read("cd_user"), before), [], []
    for table in SUBSCRIBER_TABLES:
        current = states[table][-1]
        rows = store.read(current)
        users = rows.select("user_id").join(ended, "user_id", "left_semi").distinct().count()
        after, by_date = current, table == "fct_banners"
        if users:
            left = remaining_impressions(rows, ended) if by_date else rows.join(ended, "user_id", "left_anti").select(rows.columns)
            after = store.write(table, left, _ERASURE, dealt=by_date)
            written += [after, replace(after, table_name=STAGED + table)]
        report.append((table, current.rows, current.rows - after.rows, users, after.rows))
    if written:
        store.commit(*written, _log_entry("begun"))
        _finish(store)
    return store.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, users_erased bigint, rows_after bigint")


def _log_entry(state: str) -> Commit:
    return Commit(_ERASURE, state, json.dumps({"type": "struct", "fields": []}), ())


def _finish(store: TableStore) -> None:
    store.empty_older_versions(SUBSCRIBER_TABLES)
    store.commit(_log_entry("finished"))
