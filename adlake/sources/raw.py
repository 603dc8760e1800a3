"""The raw exports of the advertising platform, stored as one Parquet table each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.operators.clean import canonical_columns

# The raw exports and what each holds.
EXPORTS = {
    "banner_shows": "impressions: one row per banner shown to a user",
    "banner_shows_next": "the next impressions delivery",
    "app_installs": "app installs",
    "user_actions": "user sessions and their action lists",
    "banner_catalog": "banner descriptions",
    "ad_campaigns": "campaigns with their daily budget",
    "campaign_changes": "a later export of campaigns",
    "app_users": "subscribers",
}

# The export each of the six loads reads.
LOAD_SOURCES = {
    "fct_banners": "banner_shows",
    "installs": "app_installs",
    "fct_actions": "user_actions",
    "cd_banner": "banner_catalog",
    "cd_campaign": "ad_campaigns",
    "cd_user": "app_users",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under ``root`` exactly as stored."""
    return spark.read.parquet(table_path(root, name))


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw export with cleaned, canonical column names; values untouched (all strings)."""
    return canonical_columns(read_table(spark, root, name), name)


def read_exports(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    names = names or list(LOAD_SOURCES.values())
    return {n: read_export(spark, root, n) for n in names}
