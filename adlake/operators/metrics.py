"""Campaign delivery metrics: counts over impressions, zero-filled join to campaigns, cost ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clicks_sum(flag: str = "is_clicked") -> Column:
    """Sum of click flags with NULL adding 0; a flag of 2 adds two, a negative flag subtracts."""
    return F.coalesce(F.sum(F.col(flag).cast("long")), F.lit(0)).cast("bigint")


def impressions_count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def campaign_counts(fact: DataFrame) -> DataFrame:
    """Impressions and clicks per campaign id (NULL is its own group; unknown ids included).

    A hash aggregate with partial aggregation: every task emits at most one row per campaign before
    the shuffle, so a campaign holding a large share of the impressions does not skew it.
    """
    return fact.groupBy("campaign_id").agg(impressions_count().alias("impressions"), clicks_sum().alias("clicks"))


def left_join_zero_fill(campaigns: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach counts to every campaign row; a campaign without impressions, or with a NULL id, gets 0.

    The counts side has one row per distinct campaign id, so adaptive execution broadcasts it when its
    measured size is small and falls back to a sort-merge join when it is not.
    """
    joined = campaigns.join(counts, on="campaign_id", how="left")
    return joined.withColumns(
        {
            "impressions": F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint"),
            "clicks": F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint"),
        }
    )


def cpm(budget: Column | str, impressions: Column | str) -> Column:
    """Cost per thousand impressions from one day's budget; 0.0 without impressions."""
    budget = F.col(budget) if isinstance(budget, str) else budget
    impressions = F.col(impressions) if isinstance(impressions, str) else impressions
    return F.when(impressions > 0, budget * 1000.0 / impressions.cast("double")).otherwise(F.lit(0.0))


def cpc(budget: Column | str, clicks: Column | str) -> Column:
    """Cost per click from one day's budget; 0.0 without positive clicks."""
    budget = F.col(budget) if isinstance(budget, str) else budget
    clicks = F.col(clicks) if isinstance(clicks, str) else clicks
    return F.when(clicks > 0, budget / clicks.cast("double")).otherwise(F.lit(0.0))


def cost_ratios(campaigns_with_counts: DataFrame, budget: str = "daily_budget") -> DataFrame:
    """Add unrounded ``cpm`` and ``cpc``. A NULL budget gives NULL when the denominator is positive."""
    return campaigns_with_counts.withColumns(
        {"cpm": cpm(budget, "impressions"), "cpc": cpc(budget, "clicks")}
    )
