"""Install attribution and user funnels across impressions, installs and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.items import FIRST_ORDER, REGISTRATION, action_items
from adlake.operators.asof import asof_match
from adlake.operators.clean import asc, desc

TOUCH_TIES = (asc("banner_id"), asc("campaign_id"), desc("is_clicked"))


def install_last_touch(installs: DataFrame, fact: DataFrame) -> DataFrame:
    """For each install with a time, the user's last impression at or before it (any distance back).

    Installs repeat as they do in the installs fact; ties between impressions at the same instant go
    to the smallest banner id, then campaign id.
    """
    dated = installs.where(F.col("install_timestamp").isNotNull())
    touch = asof_match(
        dated, fact, "user_id", "install_timestamp", "event_timestamp",
        ["banner_id", "campaign_id", "is_clicked"], TOUCH_TIES, "backward",
    )
    return dated.join(touch, ["user_id", "install_timestamp"], "left").select(
        "user_id",
        "install_timestamp",
        "source",
        "banner_id",
        "campaign_id",
        F.col("match_time").alias("shown_at"),
        F.col("is_clicked").alias("clicked"),
    )


def campaign_installs_attributed(touches: DataFrame) -> DataFrame:
    """Installs credited to each campaign by last touch; NULL collects installs without one."""
    return touches.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("installs"),
        F.count_if(F.coalesce(F.col("clicked") > 0, F.lit(False))).alias("after_click"),
        F.count_distinct("user_id").alias("users"),
    )


def _first_when(cond, time: str):
    return F.min(F.when(cond, F.col(time)))


def user_funnel(fact: DataFrame, installs: DataFrame, actions: DataFrame) -> DataFrame:
    """Per user, the first time of each step: shown, clicked, installed, registered, first order.

    Each source is aggregated per user on its own (with map-side combining) and the three partial
    results are merged by one more grouping, so no join multiplies rows.
    """
    null_ts = F.lit(None).cast("timestamp_ntz")
    shown = fact.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_shown"),
        _first_when(F.col("is_clicked") > 0, "event_timestamp").alias("first_click"),
    ).select("user_id", "first_shown", "first_click", null_ts.alias("first_install"), null_ts.alias("first_registration"), null_ts.alias("first_order"))
    installed = installs.groupBy("user_id").agg(F.min("install_timestamp").alias("first_install")).select(
        "user_id", null_ts.alias("first_shown"), null_ts.alias("first_click"), "first_install", null_ts.alias("first_registration"), null_ts.alias("first_order")
    )
    items = actions.select("user_id", "session_start", action_items("actions").alias("items"))
    acted = items.groupBy("user_id").agg(
        _first_when(F.array_contains("items", REGISTRATION), "session_start").alias("first_registration"),
        _first_when(F.array_contains("items", FIRST_ORDER), "session_start").alias("first_order"),
    ).select("user_id", null_ts.alias("first_shown"), null_ts.alias("first_click"), null_ts.alias("first_install"), "first_registration", "first_order")
    steps = ["first_shown", "first_click", "first_install", "first_registration", "first_order"]
    return shown.unionByName(installed).unionByName(acted).groupBy("user_id").agg(*[F.min(s).alias(s) for s in steps])


def action_item_counts(actions: DataFrame) -> DataFrame:
    """How often each action item occurs: sessions holding it, all occurrences and distinct users.

    Items of a session are sorted, so a session's first occurrence of an item is found by comparing
    with its neighbour, which keeps long action logs linear after the sort.
    """
    items = actions.select("user_id", F.array_sort(action_items("actions")).alias("items"))
    exploded = items.select("user_id", "items", F.posexplode("items").alias("pos", "item"))
    first = (F.col("pos") == 0) | (F.get("items", F.col("pos") - 1) != F.col("item"))
    return exploded.groupBy("item").agg(
        F.count_if(first).alias("sessions"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("user_id").alias("users"),
    )


def campaign_funnel(fact: DataFrame, installs: DataFrame, actions: DataFrame) -> DataFrame:
    """Per campaign: users shown, users who clicked, those who installed at or after their first
    click, and of those the ones who registered at or after that install.

    First clicks per (campaign, user) come from one aggregate; the first install after each click is
    a forward as-of match against the installs, and registration only needs each user's latest
    registration time, so no step forms pairs of rows.
    """
    per_user = (
        fact.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "user_id")
        .agg(
            F.max(F.coalesce(F.col("is_clicked") > 0, F.lit(False)).cast("int")).alias("clicked"),
            _first_when(F.col("is_clicked") > 0, "event_timestamp").alias("c"),
        )
    )
    clicks = per_user.where(F.col("c").isNotNull()).select("user_id", "c")
    first_install = asof_match(clicks, installs, "user_id", "c", "install_timestamp", [], (), "forward").select(
        "user_id", "c", F.col("match_time").alias("i")
    )
    last_registration = (
        actions.where(F.array_contains(action_items("actions"), REGISTRATION))
        .groupBy("user_id")
        .agg(F.max("session_start").alias("r"))
    )
    steps = (
        per_user.join(first_install, ["user_id", "c"], "left")
        .join(last_registration, "user_id", "left")
        .withColumn("installed", F.col("i").isNotNull())
        .withColumn("registered", F.col("installed") & F.coalesce(F.col("r") >= F.col("i"), F.lit(False)))
    )
    return steps.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("shown_users"),
        F.sum("clicked").cast("bigint").alias("clicked_users"),
        F.count_if("installed").alias("installed_users"),
        F.count_if("registered").alias("registered_users"),
    )
