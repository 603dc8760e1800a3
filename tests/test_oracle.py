"""Every job that SQL can state is compared with its DuckDB statement, on clean and odd tables."""

import pytest

from adlake import jobs
from adlake.plans import duckdb_sql as Q
from oracle import compare

CASES = {
    "typed_impressions": (jobs.typed_impressions, Q.TYPED_IMPRESSIONS),
    "first_row_per_key": (jobs.first_row_per_key, Q.FIRST_ROW_PER_KEY),
    "impressions_fact": (jobs.impressions_fact, Q.IMPRESSIONS_FACT),
    "distinct_on_key": (jobs.distinct_on_key, Q.DISTINCT_ON_KEY),
    "campaign_counts": (jobs.campaign_counts, Q.CAMPAIGN_COUNTS),
    "left_join_zero_fill": (jobs.left_join_zero_fill, Q.LEFT_JOIN_ZERO_FILL),
    "cost_ratios": (jobs.cost_ratios, Q.COST_RATIOS),
    "campaign_performance": (jobs.campaign_performance, Q.CAMPAIGN_PERFORMANCE),
    "parse_click_flag": (jobs.parse_click_flag_report, Q.PARSE_CLICK_FLAG),
    "parse_timestamp": (jobs.parse_timestamp_report, Q.PARSE_TIMESTAMP),
    "parse_budget": (jobs.parse_budget_report, Q.PARSE_BUDGET),
    "parse_dotted_date": (jobs.parse_dotted_date_report, Q.PARSE_DOTTED_DATE),
    "require_keys": (jobs.require_keys_report, Q.REQUIRE_KEYS),
    "campaign_daily_counts": (jobs.campaign_daily_counts, Q.CAMPAIGN_DAILY_COUNTS),
    "placement_device_breakdown": (jobs.placement_device_breakdown, Q.PLACEMENT_DEVICE_BREAKDOWN),
    "geo_daily_counts": (jobs.geo_daily_counts, Q.GEO_DAILY_COUNTS),
    "banner_performance": (jobs.banner_performance, Q.BANNER_PERFORMANCE),
    "creative_type_performance": (jobs.creative_type_performance, Q.CREATIVE_TYPE_PERFORMANCE),
    "segment_performance": (jobs.segment_performance, Q.SEGMENT_PERFORMANCE),
    "campaign_reach": (jobs.campaign_reach, Q.CAMPAIGN_REACH),
    "frequency_distribution": (jobs.frequency_distribution, Q.FREQUENCY_DISTRIBUTION),
    "top_banners_per_campaign": (jobs.top_banners_per_campaign, Q.TOP_BANNERS_PER_CAMPAIGN),
    "active_subscribers_by_tariff": (jobs.active_subscribers_by_tariff, Q.ACTIVE_SUBSCRIBERS_BY_TARIFF),
    "repeated_rows_report": (jobs.repeated_rows_report, Q.REPEATED_ROWS_REPORT),
    "hourly_profile": (jobs.hourly_profile, Q.HOURLY_PROFILE),
    "unknown_campaign_impressions": (jobs.unknown_campaign_impressions, Q.UNKNOWN_CAMPAIGN_IMPRESSIONS),
    "orphan_banners": (jobs.orphan_banners, Q.ORPHAN_BANNERS),
    "out_of_flight_impressions": (jobs.out_of_flight_impressions, Q.OUT_OF_FLIGHT_IMPRESSIONS),
    "install_sources_daily": (jobs.install_sources_daily, Q.INSTALL_SOURCES_DAILY),
    "daily_active_users": (jobs.daily_active_users, Q.DAILY_ACTIVE_USERS),
    "install_last_touch": (jobs.install_last_touch, Q.INSTALL_LAST_TOUCH),
    "campaign_installs_attributed": (jobs.campaign_installs_attributed, Q.CAMPAIGN_INSTALLS_ATTRIBUTED),
    "action_item_counts": (jobs.action_item_counts, Q.ACTION_ITEM_COUNTS),
    "user_funnel": (jobs.user_funnel, Q.USER_FUNNEL),
    "campaign_funnel": (jobs.campaign_funnel, Q.CAMPAIGN_FUNNEL),
    "top_users_by_impressions": (jobs.top_users_by_impressions, Q.TOP_USERS_BY_IMPRESSIONS),
    "campaign_ctr": (jobs.campaign_ctr, Q.CAMPAIGN_CTR),
    "installs_fact": (jobs.installs_fact, Q.INSTALLS_FACT),
    "actions_fact": (jobs.actions_fact, Q.ACTIONS_FACT),
    "frequency_capped_reach": (jobs.frequency_capped_reach, Q.FREQUENCY_CAPPED_REACH),
    "budget_pacing": (jobs.budget_pacing, Q.BUDGET_PACING),
    "invalid_traffic": (jobs.invalid_traffic, Q.INVALID_TRAFFIC),
    "acquisition_cost": (jobs.acquisition_cost, Q.ACQUISITION_COST),
    "install_retention": (jobs.install_retention, Q.INSTALL_RETENTION),
    "banner_click_test": (jobs.banner_click_test, Q.BANNER_CLICK_TEST),
    "user_dimension": (jobs.user_dimension, Q.USER_DIMENSION),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = str(data_dir / scale)
    ok, message = compare(job(spark, root), root, sql)
    assert ok, message
