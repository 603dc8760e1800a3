"""Named jobs. Each takes ``(spark, root)``, where ``root`` is the folder holding the raw exports as
Parquet tables (``<root>/banner_shows.parquet`` and so on), and returns a DataFrame.

Jobs that load a target table check its contract first, write it to a fresh folder under the shared
``spark.checkpoint.dir`` and return the rows read back; a rejected load returns no rows and writes
nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.headers import canonical_name, clean_names
from adlake.functions.parse import parse_click_flag, parse_dotted_date, parse_timestamp
from adlake.operators.clean import require_keys
from adlake.operators.contract import (
    COUNTED_IMPRESSIONS,
    TARGETS,
    LoadRejected,
    Target,
    align_plan,
    key_violations as key_check,
    length_violations as length_check,
    resolve_run_date,
)
from adlake.operators.metrics import campaign_counts as campaign_counts_of
from adlake.operators.metrics import cost_ratios as cost_ratios_of
from adlake.operators.metrics import left_join_zero_fill as zero_fill
from adlake.operators import asof as T
from adlake.operators import ordered as O
from adlake.operators import sketches as K
from adlake.plans import attribution as A
from adlake.plans import incremental as I
from adlake.plans import quality as Q
from adlake.plans import loads as L
from adlake.plans import planning as N
from adlake.plans import reports as P
from adlake.plans import refresh as R
from adlake.plans import subscribers as U
from adlake.session import fresh_location, written_once
from adlake.sources.raw import EXPORTS, LOAD_SOURCES, read_export, read_exports, read_table, table_path
from adlake.streaming import impressions as S
from adlake.sources.tables import DATE, Commit, TableStore, lookup

log = logging.getLogger(__name__)

HEADER_EXPORTS = ["banner_shows", "app_installs", "user_actions", "banner_catalog", "ad_campaigns", "app_users"]


def _empty(spark: SparkSession, target: str) -> DataFrame:
    return spark.createDataFrame([], TARGETS[target].schema())


def checked_write(
    store: TableStore, table: str, rows: DataFrame, key: str = "load", strict: bool = False, before: Commit | None = None, dealt: bool = False
) -> DataFrame:
    """Write a load, check it where it is, and make it the rows of its table; returns the table.

    A rejected load leaves the table as it was and returns no rows, or raises :class:`LoadRejected` if
    ``strict``. With ``before``, the commit keeps how many keys were inserted and updated since then.
    """
    written = store.write(table, rows, key, dealt=dealt)
    found = R.report_violations(L.load_violations(store.read(written, hidden=True), table))
    if found and strict:
        raise LoadRejected(f"{table} rejected, nothing written: {found}")
    if found:
        log.error("%s rejected: %s", table, found)
        return _empty(store.spark, table)
    if before is not None:
        written = replace(written, changes=_changes(store.read(before), store.read(written), TARGETS[table].key))
    store.commit(written)
    return store.read(written).select(*TARGETS[table].column_names)


def _changes(old: DataFrame, new: DataFrame, key: str) -> dict[str, int]:
    """How many keys ``new`` adds to ``old``, and how many it changes in any column but the load date."""
    values = F.struct(*[c for c in new.columns if c not in (key, "processing_date")])
    both = new.select(key, values.alias("new")).join(old.select(key, values.alias("old")), key, "left")
    counts = both.agg(F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if(F.col("old") != F.col("new")).alias("updated"))
    return counts.first().asDict()


def _store(spark: SparkSession, location: str | None, name: str) -> TableStore:
    return TableStore(spark, location or fresh_location(spark, name))


def _fact(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return L.impressions_fact(read_export(spark, root, "banner_shows"), run_date)


def _dated_fact(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return L.impressions_load(read_export(spark, root, "banner_shows"), run_date)


def _facts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The fact columns a report needs, with the export read only as far as they require."""
    return L.impressions_columns(read_export(spark, root, "banner_shows"), list(columns))


_REACH = ("campaign_id", "user_id", "is_clicked")
#: First and last day of the exports, the default period of reports on one.
PERIOD = (dt.date(2024, 3, 1), dt.date(2024, 5, 31))


# --- headers ------------------------------------------------------------------------------------


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned column name of every raw header of the six exports."""
    rows = []
    for table in HEADER_EXPORTS:
        raw = read_table(spark, root, table).columns
        for pos, (r, c) in enumerate(zip(raw, clean_names(raw)), start=1):
            rows.append((table, pos, r, c))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, clean_name string")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Canonical target column name of every cleaned header of the six exports."""
    rows = []
    for table in HEADER_EXPORTS:
        cleaned = clean_names(read_table(spark, root, table).columns)
        for pos, c in enumerate(cleaned, start=1):
            rows.append((table, pos, c, canonical_name(table, c)))
    return spark.createDataFrame(rows, "table_name string, position int, clean_name string, canonical_name string")


# --- parsers as reports ------------------------------------------------------------------------------


def _distinct_values(spark: SparkSession, root: str, sources: list[tuple[str, str]]) -> DataFrame:
    parts = [read_export(spark, root, t).select(F.col(c).alias("raw")) for t, c in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def parse_timestamp_report(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw timestamp of the exports with its UTC reading."""
    sources = [("banner_shows", "event_timestamp"), ("app_installs", "install_timestamp"), ("user_actions", "session_start"), ("app_users", "date_create"), ("app_users", "date_end")]
    return _distinct_values(spark, root, sources).select("raw", parse_timestamp("raw").alias("value"))


def parse_click_flag_report(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw click flag, its integer reading and how many rows carry it."""
    raw = read_export(spark, root, "banner_shows")
    return raw.groupBy(F.col("is_clicked").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select("raw", parse_click_flag("raw").alias("value"), "rows")


def parse_budget_report(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw budget with its amount, stored cents and whether it can be stored."""
    values = _distinct_values(spark, root, [("ad_campaigns", "daily_budget"), ("campaign_changes", "daily_budget")])
    return L.budget_flags(values.withColumnRenamed("raw", "daily_budget"))


def parse_dotted_date_report(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw campaign date with its day-first reading."""
    sources = [(t, c) for t in ("ad_campaigns", "campaign_changes") for c in ("start_date", "end_date")]
    return _distinct_values(spark, root, sources).select("raw", parse_dotted_date("raw").alias("value"))


# --- cleaning steps ------------------------------------------------------------------------------------


def require_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, kept and dropped by the user-id filter of the four user-keyed exports."""
    parts = []
    for t in ["banner_shows", "app_installs", "user_actions", "app_users"]:
        df = read_export(spark, root, t)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_in"), F.count("user_id").alias("rows_kept")).select(
                F.lit(t).alias("table_name"), "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_impressions(spark: SparkSession, root: str) -> DataFrame:
    return L.typed_impressions(read_export(spark, root, "banner_shows"))


def first_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    rows = L.first_row_per_key(L.typed_impressions(read_export(spark, root, "banner_shows")), count_as="rows_in_key")
    return rows.select("banner_id", "user_id", "event_timestamp", "campaign_id", "placement", "device_type", "os", "geo", "is_clicked", "rows_in_key")


def distinct_on_key(spark: SparkSession, root: str) -> DataFrame:
    return L.distinct_campaigns(read_export(spark, root, "ad_campaigns"), count_as="rows_in_key")


def campaign_counts(spark: SparkSession, root: str) -> DataFrame:
    return campaign_counts_of(_facts(spark, root, "campaign_id", "is_clicked"))


def left_join_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    campaigns = L.distinct_campaigns(read_export(spark, root, "ad_campaigns"))
    return zero_fill(campaigns.select("campaign_id"), campaign_counts_of(_facts(spark, root, "campaign_id", "is_clicked")))


def cost_ratios(spark: SparkSession, root: str) -> DataFrame:
    campaigns = L.distinct_campaigns(read_export(spark, root, "ad_campaigns")).select("campaign_id", "daily_budget")
    return cost_ratios_of(zero_fill(campaigns, campaign_counts_of(_facts(spark, root, "campaign_id", "is_clicked"))))


# --- the six loads -------------------------------------------------------------------------------------


def impressions_fact(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    return checked_write(_store(spark, location, "fct_banners"), "fct_banners", _dated_fact(spark, root, run_date), dealt=True)


def installs_fact(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    return checked_write(_store(spark, location, "installs"), "installs", L.installs_fact(read_export(spark, root, "app_installs"), run_date))


def actions_fact(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    return checked_write(_store(spark, location, "fct_actions"), "fct_actions", L.actions_fact(read_export(spark, root, "user_actions"), run_date))


def banner_dimension(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    return checked_write(_store(spark, location, "cd_banner"), "cd_banner", L.banner_dimension(read_export(spark, root, "banner_catalog"), run_date))


def campaign_performance(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    """Flagship: per campaign, budget and dates with all-time impressions, clicks, CPM and CPC."""
    campaigns = L.distinct_campaigns(read_export(spark, root, "ad_campaigns"))
    metrics = L.campaign_metrics(campaigns, _facts(spark, root, "campaign_id", "is_clicked"))
    return checked_write(_store(spark, location, "cd_campaign"), "cd_campaign", L.campaign_load(metrics, run_date))


def user_dimension(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    return checked_write(_store(spark, location, "cd_user"), "cd_user", L.user_dimension(read_export(spark, root, "app_users"), run_date))


# --- contracts -------------------------------------------------------------------------------------------


def _staged_loads(spark: SparkSession, root: str, run_date=None) -> tuple[TableStore, dict[str, Commit]]:
    """All six loads, each written once where no table uses it."""
    store = TableStore(spark, fresh_location(spark, "loads"))
    return store, R.stage_loads(store, read_exports(spark, root), "loads", resolve_run_date(run_date))


def load_date_stamp(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Rows and the single load date of each load that passes its contract."""
    store, staged = _staged_loads(spark, root, run_date)
    found = spark.createDataFrame([], "table_name string, rows bigint, processing_date date")
    for table, written in staged.items():
        if L.load_violations(store.read(written, hidden=True), table).isEmpty():
            stamp = store.read(written).agg(F.count("*").alias("rows"), F.max("processing_date").alias("processing_date"))
            found = found.unionByName(stamp.withColumn("table_name", F.lit(table)))
    return found


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their target column allows, with their counts."""
    store, staged = _staged_loads(spark, root)
    parts = [length_check(store.read(written), TARGETS[t]) for t, written in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys of the three dimension loads."""
    campaigns = L.distinct_campaigns(read_export(spark, root, "ad_campaigns"))
    keys = key_check(L.banner_rows(read_export(spark, root, "banner_catalog")), TARGETS["cd_banner"])
    keys = keys.unionByName(key_check(campaigns, TARGETS["cd_campaign"]))
    return keys.unionByName(key_check(L.user_rows(read_export(spark, root, "app_users")), TARGETS["cd_user"]))


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """Where each target column of each load comes from: input, default or missing; an unknown column raises."""
    rows = []
    for table, export in LOAD_SOURCES.items():
        produced = list(read_export(spark, root, export).columns)
        if table == "cd_campaign":
            produced += ["impressions", "clicks", "calculated_cpm", "calculated_cpc"]
        plan = align_plan(TARGETS[table], produced)
        rows += [(table, pos, name, source) for pos, name, source in plan]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, source string")


def refresh_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the six loads' contracts; empty means the refresh may write."""
    return R.check_all(read_exports(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.stage_counts(read_exports(spark, root))


def full_refresh(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    """Run all six loads into a target location; ``(table_name, rows_written)`` per target."""
    return R.full_refresh(spark, root, location or fresh_location(spark, "refresh"), run_date)


# --- reports -------------------------------------------------------------------------------------------



def _installs(spark: SparkSession, root: str) -> DataFrame:
    return L.installs_rows(read_export(spark, root, "app_installs"))


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return L.actions_rows(read_export(spark, root, "user_actions"))


def _performance(spark: SparkSession, root: str) -> DataFrame:
    campaigns = L.distinct_campaigns(read_export(spark, root, "ad_campaigns"))
    return L.campaign_rows(L.campaign_metrics(campaigns, _facts(spark, root, "campaign_id", "is_clicked")))


def campaign_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_daily_counts(_facts(spark, root, "campaign_id", "user_id", "event_timestamp", "is_clicked"))


def campaign_ctr(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_ctr(_performance(spark, root))


def placement_device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return P.placement_device_breakdown(_facts(spark, root, "campaign_id", "placement", "device_type", "is_clicked"))


def geo_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.geo_daily_counts(_fact(spark, root))


def banner_performance(spark: SparkSession, root: str) -> DataFrame:
    return P.banner_performance(_facts(spark, root, "banner_id", "campaign_id", "is_clicked"), L.banner_rows(read_export(spark, root, "banner_catalog")))


def creative_type_performance(spark: SparkSession, root: str) -> DataFrame:
    return P.creative_type_performance(banner_performance(spark, root))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    return P.segment_performance(_facts(spark, root, "user_id", "is_clicked"), read_export(spark, root, "app_users"))


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    return P.campaign_reach(_facts(spark, root, *_REACH))


def frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.frequency_distribution(_facts(spark, root, "campaign_id", "user_id"))


def frequency_capped_reach(spark: SparkSession, root: str) -> DataFrame:
    """Users and impressions each campaign keeps if users are shown at most one to ten impressions in all."""
    return N.frequency_capped_reach(written_once(_facts(spark, root, "campaign_id", "user_id", "event_timestamp", "banner_id", "is_clicked"), "capped-reach"))


def budget_pacing(spark: SparkSession, root: str, first: dt.date = PERIOD[0], last: dt.date = PERIOD[1]) -> DataFrame:
    """Each campaign's impressions per day against its even share, to flag under- and over-delivery."""
    return N.budget_pacing(L.distinct_campaigns(read_export(spark, root, "ad_campaigns")), _facts(spark, root, "campaign_id", "event_timestamp"), first, last)


def invalid_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, traffic of users who click far more often than chance allows."""
    return N.invalid_traffic(written_once(N.user_clicks(_facts(spark, root, *_REACH)), "user-clicks"))


def acquisition_cost(spark: SparkSession, root: str, first: dt.date = PERIOD[0], last: dt.date = PERIOD[1]) -> DataFrame:
    """Per campaign, what its budget paid for each first order that its impressions led to."""
    campaigns = L.distinct_campaigns(read_export(spark, root, "ad_campaigns"))
    return N.acquisition_cost(campaigns, _facts(spark, root, "campaign_id", "user_id", "event_timestamp"), _actions(spark, root), first, last)


def install_retention(spark: SparkSession, root: str, last: dt.date = PERIOD[1]) -> DataFrame:
    """Per install day, the share of new users who come back on each of the next thirty days."""
    return N.install_retention(_installs(spark, root), _actions(spark, root), last)


def banner_click_test(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, which banners are clicked more or less than its other banners beyond chance."""
    return N.banner_click_test(N.banner_users(_facts(spark, root, "campaign_id", "banner_id", "user_id", "is_clicked")))


def reach_plan(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """The campaigns that together reach the most users, each chosen for the users it adds."""
    return N.reach_plan(written_once(N.campaigns_of_users(_facts(spark, root, "campaign_id", "user_id")), "reached-users"), size)


def campaign_user_overlap_sketch(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """The campaign pairs that share the most users, estimated from one small summary per campaign."""
    summaries = written_once(K.user_summaries(_facts(spark, root, "campaign_id", "user_id"), "campaign_id"), "user-summaries")
    found = K.top_overlaps(summaries, "campaign_id", size)
    return found.withColumnsRenamed({"campaign_id_a": "campaign_a", "campaign_id_b": "campaign_b"})


def top_banners_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    return P.top_banners_per_campaign(_facts(spark, root, "campaign_id", "banner_id", "is_clicked"), 3)


def active_subscribers_by_tariff(spark: SparkSession, root: str, as_of: str = "2024-05-31") -> DataFrame:
    return P.active_subscribers_by_tariff(L.user_rows(read_export(spark, root, "app_users")), as_of)


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats in each of the eight raw exports."""
    parts = [P.repeated_rows(read_table(spark, root, t), t) for t in EXPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.hourly_profile(_facts(spark, root, "event_timestamp", "device_type", "is_clicked"))


def unknown_campaign_impressions(spark: SparkSession, root: str) -> DataFrame:
    return P.unknown_campaign_impressions(_facts(spark, root, "campaign_id", "is_clicked"), read_export(spark, root, "ad_campaigns"))


def orphan_banners(spark: SparkSession, root: str) -> DataFrame:
    return P.orphan_banners(_facts(spark, root, "banner_id", "event_timestamp", "is_clicked"), read_export(spark, root, "banner_catalog"))


def out_of_flight_impressions(spark: SparkSession, root: str) -> DataFrame:
    return P.out_of_flight_impressions(_facts(spark, root, "campaign_id", "event_timestamp"), L.distinct_campaigns(read_export(spark, root, "ad_campaigns")))


def install_sources_daily(spark: SparkSession, root: str) -> DataFrame:
    return P.install_sources_daily(_installs(spark, root))


def install_last_touch(spark: SparkSession, root: str) -> DataFrame:
    installs = _installs(spark, root)
    # A user's impressions are cleaned apart from those of others, so users without an install are left out before that.
    shown = read_export(spark, root, "banner_shows").join(installs.where("install_timestamp IS NOT NULL").select("user_id").distinct(), "user_id", "left_semi")
    return A.install_last_touch(installs, L.impressions_columns(shown, ["banner_id", "campaign_id", "user_id", "event_timestamp", "is_clicked"]))


def campaign_installs_attributed(spark: SparkSession, root: str) -> DataFrame:
    return A.campaign_installs_attributed(install_last_touch(spark, root))


def user_funnel(spark: SparkSession, root: str) -> DataFrame:
    return A.user_funnel(_facts(spark, root, "user_id", "event_timestamp", "is_clicked"), _installs(spark, root), _actions(spark, root))


def action_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.action_item_counts(_actions(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_active_users(_actions(spark, root))


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    return A.campaign_funnel(_facts(spark, root, "campaign_id", "user_id", "event_timestamp", "is_clicked"), _installs(spark, root), _actions(spark, root))


def top_users_by_impressions(spark: SparkSession, root: str) -> DataFrame:
    return P.top_users_by_impressions(_facts(spark, root, *_REACH), 20)


# --- streams -------------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_location(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def _impressions_stream(spark: SparkSession, root: str, name: str, run_date=None, target: Target = TARGETS["fct_banners"]):
    sink_path, checkpoint = _stream_dirs(spark, name)
    raw = S.raw_parquet_stream(spark, table_path(root, "banner_shows"), S.RAW_IMPRESSION_SCHEMA)
    query, sink = S.run_impressions_stream(spark, raw, sink_path, checkpoint, run_date, target=target)
    query.awaitTermination()
    return sink


def impressions_stream_dedup(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The impressions fact kept current by a de-duplicating stream over the impressions export."""
    return _impressions_stream(spark, root, "impressions-stream", run_date).fact(spark)


def campaign_counters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running impressions and clicks per campaign, updated after every micro-batch."""
    return _impressions_stream(spark, root, "counters-stream", target=COUNTED_IMPRESSIONS).campaign_counters(spark)


def hourly_clicks_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time windows of impressions and clicks per campaign, revised by late rows."""
    return _impressions_stream(spark, root, "hourly-stream", target=COUNTED_IMPRESSIONS).hourly_windows(spark)


def installs_stream(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Cleaned installs appended to the installs fact as they arrive."""
    sink_path, checkpoint = _stream_dirs(spark, "installs-stream")
    raw = S.raw_parquet_stream(spark, table_path(root, "app_installs"), read_table(spark, root, "app_installs").schema.simpleString()[7:-1].replace(":", " "))
    S.append_stream(raw, "app_installs", L.installs_rows, "installs", resolve_run_date(run_date), sink_path, checkpoint).awaitTermination()
    return spark.read.parquet(sink_path)


def actions_stream(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Cleaned sessions appended to the actions fact as they arrive."""
    sink_path, checkpoint = _stream_dirs(spark, "actions-stream")
    raw = S.raw_parquet_stream(spark, table_path(root, "user_actions"), read_table(spark, root, "user_actions").schema.simpleString()[7:-1].replace(":", " "))
    S.append_stream(raw, "user_actions", L.actions_rows, "fct_actions", resolve_run_date(run_date), sink_path, checkpoint).awaitTermination()
    return spark.read.parquet(sink_path)


# --- data quality ----------------------------------------------------------------------------------------


def _cleaned_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Exports with cleaned (not renamed) headers, for reports that name raw columns."""
    from adlake.operators.clean import normalize_headers as clean

    return {t: clean(read_table(spark, root, t)) for t in Q.TYPED_COLUMNS}


def quarantine_bad_values(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Present but unreadable raw values, counted per table, column and value.

    The quarantined values themselves, with their reason, are written to a side table so the loads
    can go on without them.
    """
    rows = Q.quarantined_rows(_cleaned_exports(spark, root))
    side = f"{location or fresh_location(spark, 'quarantine')}/quarantined_values"
    rows.write.mode("errorifexists").parquet(side)
    return Q.quarantine_counts(spark.read.parquet(side))


def parse_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.parse_failure_summary(_cleaned_exports(spark, root))


# --- approximate reach and frequency ---------------------------------------------------------------------


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per campaign from mergeable sketches."""
    return K.reach_estimate(K.reach_sketches(_facts(spark, root, "campaign_id", "user_id"), ["campaign_id"]), ["campaign_id"])


def daily_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users shown any banner per UTC day."""
    # User and time are both part of an impression's key, so repeated rows change no day's set of users.
    shown = require_keys(L.typed_impressions(read_export(spark, root, "banner_shows")), "user_id")
    sketches = K.reach_sketches(shown, [F.to_date("event_timestamp").alias("event_date")])
    return K.reach_estimate(sketches, ["event_date"])


def impressions_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of impressions per user for each campaign."""
    fact = _facts(spark, root, "campaign_id", "user_id").where(F.col("campaign_id").isNotNull())
    per_user = fact.groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("shows"))
    return K.shows_quantiles(per_user, "campaign_id")


# --- arrival order ------------------------------------------------------------------------------------------


def late_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions that arrived more than a day behind the newest event time seen before them."""
    raw = O.with_positions(spark, table_path(root, "banner_shows"))
    timed = raw.select("position", "banner_id", "user_id", parse_timestamp("timestamp").alias("event_timestamp"))
    seen = O.running_max_before(timed.where(F.col("event_timestamp").isNotNull()), "position", "event_timestamp", "seen")
    lag_hours = (T.micros("seen") - T.micros("event_timestamp")) / 3.6e9
    return seen.where(F.col("event_timestamp") < F.col("seen") - F.expr("INTERVAL 24 HOURS")).select(
        "position", "banner_id", "user_id", "event_timestamp", "seen", lag_hours.alias("lateness_hours")
    )


# --- storage -------------------------------------------------------------------------------------------------


def layout_lookup(
    spark: SparkSession,
    root: str,
    start: str = "2024-04-01",
    end: str = "2024-04-07",
    user_id: str | None = None,
    campaign_id: str | None = "C000000001",
    location: str | None = None,
) -> DataFrame:
    """Store the impressions fact as every load does, and answer one lookup from it."""
    store = _store(spark, location, "layout")
    written, _ = store.replace("fct_banners", _dated_fact(spark, root), "layout", resume=False, dealt=True)
    return lookup(store.read(written), start, end, user_id=user_id, campaign_id=campaign_id)


def refresh_restart(spark: SparkSession, root: str, run_date=None, location: str | None = None) -> DataFrame:
    """Run the full refresh again into the same location with the same inputs and date; targets
    already written by an earlier (possibly stopped) run are recognised and not written twice."""
    location = location or fresh_location(spark, "refresh")
    day = resolve_run_date(run_date)
    R.full_refresh(spark, root, location, day)
    return R.full_refresh(spark, root, location, day)


# --- incremental deliveries -----------------------------------------------------------------------------------


FIRST_LOAD = dt.date(2024, 6, 1)
NEXT_LOAD = dt.date(2024, 6, 8)


def _merged_fact(store: TableStore, root: str, first_load: dt.date, run_date: dt.date) -> tuple[DataFrame, str]:
    """The stored impressions after the next delivery, and the key under which it was merged.

    What an earlier run at this location finished is not done again.
    """
    first = R.content_key(read_exports(store.spark, root, ["banner_shows"]), first_load)
    merged = f"{first}+{R.content_key(read_exports(store.spark, root, ['banner_shows_next']), run_date)}"
    current = store.current_commit("fct_banners")
    if current is None or current.content_key not in (first, merged):
        checked_write(store, "fct_banners", _dated_fact(store.spark, root, first_load), first, strict=True, dealt=True)
    changes = I.merge_into_fact(store, read_export(store.spark, root, "banner_shows_next"), merged, run_date)
    log.info("merge: %s", changes)
    return store.read("fct_banners").select(*I.FACT_COLUMNS), merged


def impressions_incremental_merge(spark: SparkSession, root: str, first_load=FIRST_LOAD, run_date=NEXT_LOAD, location: str | None = None) -> DataFrame:
    """Load the impressions fact, then merge the next delivery into it by key, rewriting only the
    event dates the delivery touches. Returns the merged fact. Run again at one ``location``, it changes nothing."""
    return _merged_fact(_store(spark, location, "merge"), root, first_load, run_date)[0]


def _upserted_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return I.upsert_campaigns(*[L.distinct_campaigns(read_export(spark, root, t)) for t in ("ad_campaigns", "campaign_changes")])


def campaign_upsert(spark: SparkSession, root: str, run_date=NEXT_LOAD, location: str | None = None) -> DataFrame:
    """Upsert the later campaign export into the campaigns and recompute their metrics."""
    metrics = L.campaign_metrics(_upserted_campaigns(spark, root), _facts(spark, root, "campaign_id", "is_clicked"))
    return checked_write(_store(spark, location, "cd_campaign"), "cd_campaign", L.campaign_load(metrics, run_date))


def incremental_refresh(spark: SparkSession, root: str, run_date=NEXT_LOAD, location: str | None = None) -> DataFrame:
    """Apply both later deliveries: merge the impressions, upsert the campaigns and recompute every
    campaign's metrics from the merged fact. Run again at one ``location`` after a stop, it goes on from there."""
    store = _store(spark, location, "incremental")
    fact, merged = _merged_fact(store, root, FIRST_LOAD, run_date)
    return checked_write(store, "cd_campaign", L.campaign_load(L.campaign_metrics(_upserted_campaigns(spark, root), fact), run_date), merged)


def withdraw_delivery(spark: SparkSession, root: str, run_date=NEXT_LOAD, location: str | None = None) -> DataFrame:
    """Take the next impressions delivery, merged by :func:`incremental_refresh`, back out of the stored tables.

    The impressions are again those of the first load, and the campaigns' metrics are recomputed from them.
    Returns for each table the rows before, removed, restored to other values, unchanged and after. Run
    again after a stop, it goes on from there; run again after it finished, it changes nothing.
    """
    store = _store(spark, location, "withdrawal")
    states = store.history()
    if "fct_banners" not in states or "cd_campaign" not in states:
        incremental_refresh(spark, root, run_date, store.location)
        states = store.history()
    key = states["fct_banners"][-1].content_key.removeprefix("without ")
    fact = I.withdraw_from_fact(store, key)
    before, rows = states["cd_campaign"][-1], [("fct_banners", fact.rows + fact.changes["removed"], fact.changes["removed"], fact.changes["restored"], fact.rows)]
    if before.content_key != fact.content_key:
        metrics = L.campaign_metrics(_upserted_campaigns(spark, root), store.read(fact))
        checked_write(store, "cd_campaign", L.campaign_load(metrics, run_date), fact.content_key, strict=True, before=before)
    after = store.current_commit("cd_campaign")
    rows.append(("cd_campaign", after.rows, 0, after.changes["updated"], after.rows))
    found = spark.createDataFrame(rows, "table_name string, before bigint, removed bigint, restored bigint, after bigint")
    return found.select("table_name", "before", "removed", "restored", (F.col("after") - F.col("restored")).alias("unchanged"), "after")


def refresh_and_merge(spark: SparkSession, root: str, first_load: dt.date = FIRST_LOAD, run_date: dt.date = NEXT_LOAD, location: str | None = None) -> DataFrame:
    """Fill the six targets, then merge the next impressions and campaigns into the stored tables.

    Returns, per target, the rows refreshed and those inserted, updated and left unchanged by the merge. A run
    that was stopped is completed by the next one, which repeats no finished step, and a finished run changes nothing
    more. A rejected delivery raises :class:`LoadRejected` and leaves its target as it was.
    """
    store = _store(spark, location, "targets")
    first = R.content_key(read_exports(spark, root), first_load)
    merged = f"{first}+{R.content_key(read_exports(spark, root, ['banner_shows_next', 'campaign_changes']), run_date)}"
    refreshed = {r.table_name: r.rows_written for r in R.full_refresh(spark, root, store.location, first_load, [merged]).collect()}
    I.merge_into_fact(store, read_export(spark, root, "banner_shows_next"), merged, run_date)
    states = store.history()
    if states["cd_campaign"][-1].content_key != merged:
        before = next(state for state in reversed(states["cd_campaign"]) if state.content_key == first)
        metrics = L.campaign_metrics(_upserted_campaigns(spark, root), store.read("fct_banners"))
        checked_write(store, "cd_campaign", L.campaign_load(metrics, run_date), merged, strict=True, before=before)
        states = store.history()
    rows = []
    for table, n in refreshed.items():
        changes = states[table][-1].changes
        inserted, updated = changes.get("inserted", 0), changes.get("updated", 0)
        rows.append((table, n, inserted, updated, n - updated, n + inserted))
    return spark.createDataFrame(rows, "table_name string, refreshed bigint, inserted bigint, updated bigint, unchanged bigint, total bigint")


def rolling_reach(
    spark: SparkSession, root: str, first: dt.date = PERIOD[0], last: dt.date = dt.date(2024, 6, 7), location: str | None = None
) -> DataFrame:
    """Approximate users that each campaign reached in the last 7 and 28 days, for every day.

    One sketch per campaign and day is stored beside the impressions, of which only what is counted is kept. Each delivery
    updates the sketches of the days that it touches, and the answer is read from them alone.
    """
    store = _store(spark, location, "reach")
    summaries = {"campaign_reach": lambda rows: K.reach_sketches(rows, ["campaign_id", DATE])}
    for export, day in (("banner_shows", FIRST_LOAD), ("banner_shows_next", NEXT_LOAD)):
        raw = read_exports(spark, root, [export])
        I.merge_into_fact(store, raw[export], R.content_key(raw, day), day, summaries, target=COUNTED_IMPRESSIONS)
    return K.rolling_reach(store.read("campaign_reach"), "campaign_id", DATE, {"reach_7": 7, "reach_28": 28}, first, last)


# --- subscribers --------------------------------------------------------------------------------------------


def _subscriber_tables(spark: SparkSession, root: str, location: str | None) -> TableStore:
    """The stored tables that name subscribers; those that are missing are loaded, users with repeated ids as well."""
    store = _store(spark, location, "subscribers")
    raw, stored = read_exports(spark, root), store.history()
    missing = [table for table in U.SUBSCRIBER_TABLES if table not in stored]
    if missing:
        store.commit(*[store.write(table, R.build_load(table, raw, resolve_run_date(None)), "load", dealt=table == "fct_banners") for table in missing])
    return store


def subscriber_erasure(spark: SparkSession, root: str, ended_before: dt.date = PERIOD[0], location: str | None = None) -> DataFrame:
    """Erase subscribers whose contract ended before a date from every stored table that names them."""
    return U.erase_subscribers(_subscriber_tables(spark, root, location), ended_before)


def subscriber_data_report(
    spark: SparkSession,
    root: str,
    user_ids: Sequence[str] = ("U00000000007", "U00000000021", "U00000000022"),
    location: str | None = None,
) -> DataFrame:
    """Everything the stored tables hold about the given subscribers."""
    return U.subscriber_data(_subscriber_tables(spark, root, location), user_ids)


# --- models ---------------------------------------------------------------------------------------------------


def ctr_model(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Click probability of each impression of the last two weeks, from a model trained on the
    earlier days; the fitted model is saved and its held-out area under the ROC curve logged."""
    from adlake.plans.models import ctr_model as fit_and_score

    model_path = f"{location or fresh_location(spark, 'ctr-model')}/model"
    scored, auc = fit_and_score(_fact(spark, root), L.banner_rows(read_export(spark, root, "banner_catalog")), read_export(spark, root, "app_users"), model_path)
    log.info("ctr model saved to %s, held-out AUC %s", model_path, auc)
    return scored


def user_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped into behaviour segments by k-means over their activity."""
    from adlake.plans.models import behaviour_clusters, user_behaviour

    # Scaling, every step of the clustering and the assignment read these rows, so they are computed once.
    # A checkpoint also keeps how they are dealt to tasks, on which the first centres depend.
    return behaviour_clusters(user_behaviour(_fact(spark, root), _installs(spark, root), _actions(spark, root)).checkpoint())
