"""The six table loads: raw export in, rows of the target table out.

Each load is a pure ``DataFrame -> DataFrame`` function over a raw export whose headers are already
canonical (see :func:`adlake.operators.clean.canonical_columns`). Loads only build plans; checking
and writing happen in :mod:`adlake.plans.refresh`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.parse import (
    budget_violation,
    money_cents,
    parse_budget,
    parse_click_flag,
    parse_dotted_date,
    parse_timestamp,
)
from adlake.operators.clean import Order, asc, best_row_per_key, desc, require_keys
from adlake.operators.contract import TARGETS, Target, amount_violations, stored_text, to_target, violations
from adlake.operators.metrics import campaign_counts, cost_ratios, left_join_zero_fill
from adlake.sources.tables import DATE, SHARE, dated, dealt_by_date

IMPRESSION_KEY = ("banner_id", "user_id", "event_timestamp")
# Survivor among re-sent impressions: a click wins, then the smallest context values.
IMPRESSION_ORDER = (
    desc("is_clicked"),
    asc("campaign_id"),
    asc("placement"),
    asc("device_type"),
    asc("os"),
    asc("geo"),
)
BANNER_ORDER = (asc("creative_type"), asc("message"), asc("size"), asc("target_audience_segment"))
CAMPAIGN_ORDER = (asc("daily_budget"), asc("start_date"), asc("end_date"))


# --- impressions -------------------------------------------------------------------------------


def typed_impressions(raw: DataFrame) -> DataFrame:
    """Every raw impression with its time and click flag typed; nothing filtered."""
    return raw.select(
        "banner_id",
        "campaign_id",
        "user_id",
        parse_timestamp("event_timestamp").alias("event_timestamp"),
        "placement",
        "device_type",
        "os",
        "geo",
        parse_click_flag("is_clicked").alias("is_clicked"),
    )


def best_impressions(rows: DataFrame, order: Sequence[Order] = IMPRESSION_ORDER, count_as: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """One impression per (banner, user, instant), the first by ``order``, with its date; dealt out and sorted as the fact is stored.

    Few impressions repeat, so sorting them before they are dealt out would hardly make them fewer. The date follows from
    the instant; grouped by it first and then by user, they are moved and sorted once and can be stored where they are.
    Rows may lack the last columns of ``order``, which change nothing in those before them.
    """
    order = [o for o in order if o.column in rows.columns]
    keys = [DATE, "user_id", *[c for c in IMPRESSION_KEY if c != "user_id"], SHARE]
    return best_row_per_key(dealt_by_date(rows), keys, order, count_as, extra).drop(SHARE).sortWithinPartitions(DATE, "user_id")


def first_row_per_key(typed: DataFrame, count_as: str | None = None) -> DataFrame:
    """One impression per (banner, user, instant) among rows with a user, preferring a click."""
    return best_impressions(require_keys(typed, "user_id"), count_as=count_as).drop(DATE)


def _with_user(raw: DataFrame, target: Target) -> DataFrame:
    """The typed impressions with a user, with the columns that ``target`` has."""
    return require_keys(typed_impressions(raw), "user_id").select(*[c for c in target.column_names if c != "processing_date"])


def impressions_rows(raw: DataFrame, run_date: dt.date | str | None = None, target: Target = TARGETS["fct_banners"]) -> DataFrame:
    """The typed impressions with a user as ``target`` stores them, re-sent ones included, with their date."""
    return dated(to_target(_with_user(raw, target), target, run_date))


def impressions_fact(raw: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """The typed impressions with a user, one for each key."""
    return impressions_load(raw, run_date).drop(DATE)


def impressions_load(
    raw: DataFrame, run_date: dt.date | str | None = None, count_as: str | None = None, target: Target = TARGETS["fct_banners"]
) -> DataFrame:
    """The impressions fact, or the columns of it that ``target`` has, with the date by which it is stored, dealt out and sorted for that.

    ``count_as`` adds how many rows of the export each impression stands for.
    """
    rows = best_impressions(_with_user(raw, target), count_as=count_as)
    return to_target(rows, target, run_date, [*([count_as] if count_as else []), DATE])



def impressions_columns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Only ``columns`` of the impressions fact rows, reading as little of the export as possible.

    The survivor's value in an order column depends only on the order terms before it (a click
    first, then campaign, placement, device, OS, region). So the key columns and the order terms up
    to the last one ``columns`` needs are enough to pick the same survivors; the remaining context
    columns are never read. Stored text is cut to its column limit as the fact table stores it.
    """
    order_cols = [o.column for o in IMPRESSION_ORDER]
    depth = max([order_cols.index(c) + 1 for c in columns if c in order_cols], default=0)
    order = IMPRESSION_ORDER[:depth]
    typed = typed_impressions(raw).select(*IMPRESSION_KEY, *order_cols[:depth])
    # Few impressions repeat, so they are dealt out by key before they are grouped, not grouped twice.
    typed = require_keys(typed, "user_id").repartition(*IMPRESSION_KEY)
    rows = best_row_per_key(typed, IMPRESSION_KEY, order)
    limits = {c.name: c.length for c in TARGETS["fct_banners"].columns if c.length}
    return rows.select(*[stored_text(c, limits[c]).alias(c) if c in limits else F.col(c) for c in columns])


# --- installs and actions ------------------------------------------------------------------------


def installs_rows(raw: DataFrame) -> DataFrame:
    typed = raw.select("user_id", parse_timestamp("install_timestamp").alias("install_timestamp"), "source")
    return require_keys(typed, "user_id")


def installs_fact(raw: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Typed installs with a user; repeated rows are kept."""
    return to_target(installs_rows(raw), TARGETS["installs"], run_date)


def actions_rows(raw: DataFrame) -> DataFrame:
    typed = raw.select("user_id", parse_timestamp("session_start").alias("session_start"), "actions")
    return require_keys(typed, "user_id")


def actions_fact(raw: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Typed sessions with a user; repeated rows are kept and the action list stays one string."""
    return to_target(actions_rows(raw), TARGETS["fct_actions"], run_date)


# --- banners ---------------------------------------------------------------------------------------


def banner_rows(raw: DataFrame) -> DataFrame:
    """One row per banner id (NULL id included), the smallest by its descriptive columns."""
    cols = ["banner_id", "creative_type", "message", "size", "target_audience_segment"]
    return best_row_per_key(raw.select(*cols), ["banner_id"], BANNER_ORDER).select(*cols)


def banner_dimension(raw: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    return to_target(banner_rows(raw), TARGETS["cd_banner"], run_date)


# --- campaigns -------------------------------------------------------------------------------------


def typed_campaigns(raw: DataFrame) -> DataFrame:
    return raw.select(
        "campaign_id",
        parse_budget("daily_budget").alias("daily_budget"),
        parse_dotted_date("start_date").alias("start_date"),
        parse_dotted_date("end_date").alias("end_date"),
    )


def distinct_campaigns(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """One typed row per campaign id: smallest budget, then start, then end date, NULLs last."""
    out = best_row_per_key(typed_campaigns(raw), ["campaign_id"], CAMPAIGN_ORDER, count_as)
    extra = [count_as] if count_as else []
    return out.select("campaign_id", "daily_budget", "start_date", "end_date", *extra)


def campaign_metrics(campaigns: DataFrame, fact: DataFrame) -> DataFrame:
    """Unrounded metrics: one day's budget against all-time impressions and clicks of the fact."""
    return cost_ratios(left_join_zero_fill(campaigns, campaign_counts(fact)))


def campaign_rows(metrics: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Round budget, CPM and CPC to cents as the table stores them (ratios use the unrounded budget)."""
    return metrics.select(
        "campaign_id",
        money_cents("daily_budget").alias("daily_budget"),
        "start_date",
        "end_date",
        "impressions",
        "clicks",
        money_cents("cpm").alias("calculated_cpm"),
        money_cents("cpc").alias("calculated_cpc"),
        *keep,
    )


#: Columns that are stored beside the campaigns' own, with the amounts before they were rounded.
EXACT_AMOUNTS = {"daily_budget": "_daily_budget", "calculated_cpm": "_calculated_cpm", "calculated_cpc": "_calculated_cpc"}


def campaign_load(metrics: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Rows of the campaign table, with the unrounded amounts that its check needs."""
    exact = dict(zip(EXACT_AMOUNTS.values(), map(F.col, ("daily_budget", "cpm", "cpc"))))
    return to_target(campaign_rows(metrics.withColumns(exact), exact), TARGETS["cd_campaign"], run_date, list(exact))


# --- users -----------------------------------------------------------------------------------------


def user_rows(raw: DataFrame) -> DataFrame:
    """Users with an id, creation and end narrowed to their UTC calendar day. No de-duplication."""
    typed = raw.select(
        "user_id",
        "segment",
        "tariff",
        F.to_date(parse_timestamp("date_create")).alias("date_create"),
        F.to_date(parse_timestamp("date_end")).alias("date_end"),
    )
    return require_keys(typed, "user_id")


def user_dimension(raw: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    return to_target(user_rows(raw), TARGETS["cd_user"], run_date)


# --- checks ------------------------------------------------------------------------------------------


def load_violations(rows: DataFrame, table: str) -> DataFrame:
    """Everything that keeps a load's rows out of its table. Campaigns come with their unrounded amounts."""
    found = violations(rows, TARGETS[table])
    return found.unionByName(amount_violations(rows, table, "campaign_id", EXACT_AMOUNTS)) if table == "cd_campaign" else found


def budget_flags(raw_campaigns: DataFrame) -> DataFrame:
    """Each raw budget with its amount, stored cents and violation flag."""
    amount = parse_budget("daily_budget")
    return raw_campaigns.select(
        F.col("daily_budget").alias("raw"),
        amount.alias("amount"),
        money_cents(amount).alias("cents"),
        budget_violation(amount).alias("violation"),
    )
