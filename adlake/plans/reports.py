"""Delivery reports over the loaded facts and dimensions.

Every report is a grouped aggregate that Spark runs with partial (map-side) aggregation, so a hot
campaign, banner or user contributes one partial row per task before the shuffle. Distinct counts
are planned by Spark as a two-level aggregation over (group, user), which spreads a hot group's users
across many tasks. Text values are grouped exactly as stored: no trimming or case folding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators.clean import asc, best_row_per_key
from adlake.operators.metrics import clicks_sum, impressions_count


def _clicked() -> F.Column:
    return F.col("is_clicked") > 0


def campaign_daily_counts(fact: DataFrame) -> DataFrame:
    """Impressions, clicks and clicking users per campaign and UTC event day."""
    return fact.groupBy("campaign_id", F.to_date("event_timestamp").alias("event_date")).agg(
        impressions_count().alias("impressions"),
        clicks_sum().alias("clicks"),
        F.count_distinct(F.when(_clicked(), F.col("user_id"))).alias("clicking_users"),
    )


def campaign_ctr(performance: DataFrame) -> DataFrame:
    """Click-through rate of every campaign with impressions."""
    return performance.where(F.col("impressions") > 0).select(
        "campaign_id", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr")
    )


def placement_device_breakdown(fact: DataFrame) -> DataFrame:
    return fact.groupBy("campaign_id", "placement", "device_type").agg(
        impressions_count().alias("impressions"), clicks_sum().alias("clicks")
    )


def geo_daily_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("geo", F.to_date("event_timestamp").alias("event_date")).agg(
        impressions_count().alias("impressions"),
        clicks_sum().alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )


def banner_performance(fact: DataFrame, banners: DataFrame) -> DataFrame:
    """Per banner shown: impressions, clicks, campaigns it ran under, and its catalog creative type.

    The banner dimension has one row per id, so the join cannot multiply rows; adaptive execution
    broadcasts it only when its measured size is small.
    """
    stats = fact.groupBy("banner_id").agg(
        impressions_count().alias("impressions"),
        clicks_sum().alias("clicks"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    catalog = banners.select("banner_id", "creative_type").where(F.col("banner_id").isNotNull())
    return stats.join(catalog, "banner_id", "left").select("banner_id", "creative_type", "impressions", "clicks", "campaigns")


def creative_type_performance(banner_stats: DataFrame) -> DataFrame:
    return banner_stats.groupBy("creative_type").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.count(F.lit(1)).alias("banners"),
    )


def segment_performance(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Impressions, clicks and users by the subscriber's segment and tariff.

    Users are reduced to one row per id first (smallest segment, then tariff), so the join keeps
    the impression count exact even when an id repeats in the subscriber export.
    """
    profile = best_row_per_key(
        users.where(F.col("user_id").isNotNull()).select("user_id", "segment", "tariff"),
        ["user_id"],
        [asc("segment"), asc("tariff")],
    )
    per_user = fact.groupBy("user_id").agg(impressions_count().alias("impressions"), clicks_sum().alias("clicks"))
    return per_user.join(profile, "user_id", "left").groupBy("segment", "tariff").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.count("user_id").alias("users"),
    )


def campaign_reach(fact: DataFrame) -> DataFrame:
    """Exact distinct users reached and distinct users who clicked, per campaign."""
    return fact.groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(_clicked(), F.col("user_id"))).alias("clicking_users"),
    )


def frequency_distribution(fact: DataFrame) -> DataFrame:
    """How many users saw each campaign exactly n times."""
    per_user = fact.groupBy("campaign_id", "user_id").agg(impressions_count().alias("shows"))
    return per_user.groupBy("campaign_id", "shows").agg(F.count(F.lit(1)).alias("users"))


def top_banners_per_campaign(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-clicked banners of each campaign (then most shown, then smallest id).

    A top-k over a window: Spark pushes a per-task ``WindowGroupLimit`` below the shuffle, so each
    task sends at most ``k`` banners per campaign.
    """
    stats = (
        fact.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "banner_id")
        .agg(impressions_count().alias("impressions"), clicks_sum().alias("clicks"))
    )
    w = Window.partitionBy("campaign_id").orderBy(
        F.col("clicks").desc(), F.col("impressions").desc(), F.col("banner_id").asc_nulls_last()
    )
    return (
        stats.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("campaign_id", F.col("rank").cast("int"), "banner_id", "impressions", "clicks")
    )


def active_subscribers_by_tariff(users: DataFrame, as_of: dt.date | str = dt.date(2024, 5, 31)) -> DataFrame:
    """Active, ended and unknown-start subscribers on ``as_of`` by segment and tariff."""
    day = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    active = (F.col("date_create") <= day) & (F.col("date_end").isNull() | (F.col("date_end") >= day))
    return users.groupBy("segment", "tariff").agg(
        F.count_if(F.coalesce(active, F.lit(False))).alias("active"),
        F.count_if(F.coalesce(F.col("date_end") < day, F.lit(False))).alias("ended"),
        F.count_if(F.col("date_create").isNull()).alias("unknown_start"),
    )


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct whole rows, repeats and the most copies of one row in a raw export.

    Few rows repeat, so they are dealt out before they are grouped. A task then holds the distinct rows of its part
    alone, not those of a whole input split.
    """
    copies = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_copies"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        "max_copies",
    )


def hourly_profile(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.hour("event_timestamp").alias("hour"), "device_type").agg(
        impressions_count().alias("impressions"), clicks_sum().alias("clicks")
    )


def unknown_campaign_impressions(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impressions whose campaign is NULL or absent from the campaign export.

    Aggregating first leaves one row per campaign id, and the anti-join runs against the distinct
    campaign ids, so neither side carries impressions through the join.
    """
    counts = fact.groupBy("campaign_id").agg(impressions_count().alias("impressions"), clicks_sum().alias("clicks"))
    known = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    return counts.join(known, "campaign_id", "left_anti")


def orphan_banners(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Banners shown but missing from the banner catalog, with their first and last showing."""
    stats = (
        fact.where(F.col("banner_id").isNotNull())
        .groupBy("banner_id")
        .agg(
            impressions_count().alias("impressions"),
            clicks_sum().alias("clicks"),
            F.min("event_timestamp").alias("first_shown"),
            F.max("event_timestamp").alias("last_shown"),
        )
    )
    known = catalog.select("banner_id").where(F.col("banner_id").isNotNull()).distinct()
    return stats.join(known, "banner_id", "left_anti")


def out_of_flight_impressions(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign, impressions dated before its start, after its end, or in flight.

    Impressions are first counted per (campaign, day), a table bounded by campaigns times days, and
    only that is joined to the campaign dates.
    """
    daily = (
        fact.where(F.col("event_timestamp").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", F.to_date("event_timestamp").alias("d"))
        .agg(impressions_count().alias("n"))
    )
    flights = campaigns.where(F.col("campaign_id").isNotNull()).select("campaign_id", "start_date", "end_date")
    joined = flights.join(daily, "campaign_id", "left")
    before = F.col("d") < F.col("start_date")
    after = F.col("d") > F.col("end_date")
    return joined.groupBy("campaign_id").agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("bigint").alias("before_start"),
        F.coalesce(F.sum(F.when(after, F.col("n"))), F.lit(0)).cast("bigint").alias("after_end"),
        F.coalesce(
            F.sum(F.when(F.col("d").isNotNull() & ~F.coalesce(before, F.lit(False)) & ~F.coalesce(after, F.lit(False)), F.col("n"))),
            F.lit(0),
        ).cast("bigint").alias("in_flight"),
    )


def install_sources_daily(installs: DataFrame) -> DataFrame:
    return installs.groupBy(F.to_date("install_timestamp").alias("install_date"), "source").agg(
        F.count(F.lit(1)).alias("installs"), F.count_distinct("user_id").alias("users")
    )


def daily_active_users(actions: DataFrame) -> DataFrame:
    return actions.groupBy(F.to_date("session_start").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")
    )


def top_users_by_impressions(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users shown the most impressions, with their clicks and campaigns, to spot bots.

    The global top-k is a ``orderBy().limit()`` that Spark runs as a per-task top-k followed by a
    final merge of at most ``k`` rows per task, so no task sees all users.
    """
    per_user = fact.groupBy("user_id").agg(
        impressions_count().alias("impressions"),
        clicks_sum().alias("clicks"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    top = per_user.orderBy(F.col("impressions").desc(), F.col("user_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("impressions").desc(), F.col("user_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "impressions", "clicks", "campaigns")
