"""Full refresh of the six targets: write every load beside its table, check all, then publish them at once.

Each export is read once, by the write of its load. The written rows are checked where they are, and one
commit makes all six loads the rows of their tables. A rejected refresh publishes nothing, so every target
keeps its previous rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Collection
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.contract import TARGETS, VIOLATION_SCHEMA, LoadRejected, resolve_run_date
from adlake.plans import loads as L
from adlake.session import fresh_location
from adlake.sources.raw import LOAD_SOURCES, read_exports
from adlake.sources.tables import Commit, TableStore

log = logging.getLogger(__name__)

# Write order of the targets.
TARGET_ORDER = ["fct_banners", "installs", "fct_actions", "cd_banner", "cd_campaign", "cd_user"]

# Cleaning stages each load reports.
STAGES = {
    "fct_banners": ["read", "with_user", "deduplicated"],
    "installs": ["read", "with_user"],
    "fct_actions": ["read", "with_user"],
    "cd_banner": ["read", "deduplicated"],
    "cd_campaign": ["read", "deduplicated"],
    "cd_user": ["read", "with_user"],
}

#: Stored beside the impressions: how many rows of the export each stands for.
ROWS = "_rows"
#: Prefix of the names under which loads are logged that are written but not published.
STAGED = "staged_"


def stage_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts of every load at each cleaning stage, as one DataFrame.

    ``read`` and ``with_user`` come from one aggregate over each export. ``deduplicated`` for the
    impressions comes from the same grouping that de-duplicates them: NULL-user rows are grouped too
    (they are few), so a single scan and shuffle yields all three counts. Impressions are dealt out by key
    first, so that no task holds the keys of a whole input split.
    """
    parts = []
    for table, export in LOAD_SOURCES.items():
        df = raw[export]
        if table == "fct_banners":
            typed = L.typed_impressions(df).withColumn("_has_user", F.col("user_id").isNotNull())
            groups = typed.select(*L.IMPRESSION_KEY, "_has_user").repartition(*L.IMPRESSION_KEY).groupBy(*L.IMPRESSION_KEY, "_has_user").agg(F.count(F.lit(1)).alias("_n"))
            agg = groups.agg(
                F.sum("_n").alias("read"),
                F.sum(F.when(F.col("_has_user"), F.col("_n")).otherwise(0)).alias("with_user"),
                F.count_if(F.col("_has_user")).alias("deduplicated"),
            )
        elif table == "cd_banner":
            agg = df.agg(F.count(F.lit(1)).alias("read"), F.count_distinct(F.col("banner_id")).alias("deduplicated"), F.max(F.col("banner_id").isNull().cast("int")).alias("_null_id"))
            agg = agg.select("read", (F.col("deduplicated") + F.coalesce(F.col("_null_id"), F.lit(0))).alias("deduplicated"))
        elif table == "cd_campaign":
            agg = df.agg(F.count(F.lit(1)).alias("read"), F.count_distinct(F.col("campaign_id")).alias("deduplicated"), F.max(F.col("campaign_id").isNull().cast("int")).alias("_null_id"))
            agg = agg.select("read", (F.col("deduplicated") + F.coalesce(F.col("_null_id"), F.lit(0))).alias("deduplicated"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("read"), F.count(F.col("user_id")).alias("with_user"))
        stages = STAGES[table]
        stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages]))
        parts.append(agg.select(F.lit(table).alias("table_name"), stacked.alias("s")).select("table_name", "s.stage", "s.rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_load(table: str, raw: dict[str, DataFrame], run_date: dt.date, fact: DataFrame | None = None) -> DataFrame:
    """The rows that one load writes. Campaigns are counted over ``fact``, the impressions of the same refresh."""
    export = raw[LOAD_SOURCES[table]]
    if table == "fct_banners":
        return L.impressions_load(export, run_date, ROWS)
    if table == "cd_campaign":
        return L.campaign_load(L.campaign_metrics(L.distinct_campaigns(export), fact), run_date)
    rows = {"installs": L.installs_fact, "fct_actions": L.actions_fact, "cd_banner": L.banner_dimension, "cd_user": L.user_dimension}
    return rows[table](export, run_date)


def stage_loads(store: TableStore, raw: dict[str, DataFrame], key: str, run_date: dt.date) -> dict[str, Commit]:
    """Write all six loads without publishing them; those that a stopped run already wrote under ``key`` are taken over."""
    earlier, staged = store.history(), {}
    for table in TARGET_ORDER:
        last = earlier.get(STAGED + table, [None])[-1]
        if last is not None and last.content_key == key:
            staged[table] = replace(last, table_name=table)
            continue
        fact = store.read(staged["fct_banners"]) if table == "cd_campaign" else None
        staged[table] = store.write(table, build_load(table, raw, run_date, fact), key, dealt=table == "fct_banners")
        store.commit(replace(staged[table], table_name=STAGED + table))
    return staged


def unknown_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Columns of the exports that their target tables don't have, as violations."""
    rows = []
    for table, export in LOAD_SOURCES.items():
        known = {c.lower() for c in TARGETS[table].column_names}
        rows += [(table, "column", c, c, 1) for c in raw[export].columns if c.lower() not in known]
    return next(iter(raw.values())).sparkSession.createDataFrame(rows, VIOLATION_SCHEMA)


def staged_violations(store: TableStore, staged: dict[str, Commit], raw: dict[str, DataFrame]) -> DataFrame:
    """Every contract violation of written loads: lengths, keys, amounts and unknown columns. Empty if they may be published."""
    found = unknown_columns(raw)
    for table, written in staged.items():
        found = found.unionByName(L.load_violations(store.read(written, hidden=True), table))
    return found


def check_all(raw: dict[str, DataFrame], run_date: dt.date | str | None = None) -> DataFrame:
    """Every contract violation of the six loads, found on a copy of their rows that no table uses."""
    spark, day = next(iter(raw.values())).sparkSession, resolve_run_date(run_date)
    store = TableStore(spark, fresh_location(spark, "validation"))
    return staged_violations(store, stage_loads(store, raw, "validation", day), raw)


def content_key(raw: dict[str, DataFrame], run_date: dt.date) -> str:
    """Names one refresh: its input files, with their sizes and times of change, and its load date.
    A rerun with the same inputs and date gets the same key, which is how a restarted refresh
    recognises targets it already wrote; a corrected file under the same name gives another key."""
    paths = sorted({unquote(f) for df in raw.values() for f in df.inputFiles()})
    found = []
    if paths:
        files = next(iter(raw.values())).sparkSession.read.format("binaryFile").load(paths)
        mark = F.xxhash64("path", "length", "modificationTime")
        found = files.agg(F.count("*"), F.bit_xor(mark), F.sum(mark.cast("decimal(38,0)"))).first()
    digest = hashlib.sha256(" ".join(map(str, [run_date.isoformat(), *found])).encode()).hexdigest()[:16]
    return f"{run_date.isoformat()}-{digest}"


def report_violations(problems: DataFrame) -> str:
    """Write all violations to the shared folder; their counts for each table, column and check, and the
    folder, as one line. Empty if there are none."""
    path = fresh_location(problems.sparkSession, "violations")
    problems.write.parquet(path)
    stored = problems.sparkSession.read.schema(problems.schema).parquet(path)
    counts = stored.groupBy("table_name", "column_name", "check").count().orderBy("table_name", "column_name", "check").collect()
    return "; ".join(f"{r.table_name}.{r.column_name} {r.check} x{r['count']}" for r in counts) + f"; listed in {path}" if counts else ""


def full_refresh(
    spark: SparkSession,
    root: str,
    location: str,
    run_date: dt.date | str | None = None,
    later_keys: Collection[str] = (),
) -> DataFrame:
    """Run the six loads from the exports under ``root`` into targets under ``location``.

    Each export is read once. All loads are checked before they are published together; any violation raises
    :class:`LoadRejected` with their counts and the folder that lists each, and no target changes. Returns
    ``(table_name, rows_written)`` per target. Run again with the same inputs and date after a stop, it takes
    over the loads that were written; run again after it finished, it changes nothing. Targets changed since, say by
    a merge, get their refreshed rows back, unless their last change has one of ``later_keys``.
    """
    day = resolve_run_date(run_date)
    raw = read_exports(spark, root)
    key, store = content_key(raw, day), TableStore(spark, location)
    refreshed = {}
    for table, states in store.history().items():
        own = [state for state in states if state.content_key == key]
        if table in TARGET_ORDER and own and states[-1].content_key in (key, *later_keys):
            refreshed[table] = own[-1]
    if len(refreshed) < len(TARGET_ORDER):
        staged = stage_loads(store, raw, key, day)
        found = report_violations(staged_violations(store, staged, raw))
        _log_stages(store, staged, raw)
        if found:
            raise LoadRejected(f"refresh rejected, nothing written: {found}")
        store.commit(*[staged[table] for table in TARGET_ORDER if table not in refreshed])
        refreshed = staged | refreshed
    return spark.createDataFrame([(t, refreshed[t].rows) for t in TARGET_ORDER], "table_name string, rows_written bigint")


def _log_stages(store: TableStore, staged: dict[str, Commit], raw: dict[str, DataFrame]) -> None:
    """Log rows read, with a user, and written per target.

    Rows read come from the footers of the exports' files. Impressions carry how many rows with a user
    they stand for; the other exports with users keep every such row.
    """
    for table, written in staged.items():
        with_user = written.rows if "with_user" in STAGES[table] else None
        if table == "fct_banners":
            with_user = store.read(written, hidden=True).agg(F.sum(ROWS)).first()[0]
        log.info("%s: read %s, with user %s, written %s", table, raw[LOAD_SOURCES[table]].count(), with_user, written.rows)
