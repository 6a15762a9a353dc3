"""Compare each job that has an exact result with its reference SQL on sample, edge-case and empty tables."""

import pytest

from ratemart.analytics import queries as analytics
from ratemart.analytics import sql as analytics_sql
from ratemart.models import queries as models
from ratemart.models import sql as models_sql
from ratemart.operators import queries as operators
from ratemart.operators import sql as operators_sql
from ratemart.plans import queries as plans
from ratemart.plans import sql as plans_sql
from ratemart.quality import queries as quality
from ratemart.quality import sql as quality_sql
from ratemart.sources import queries as sources
from ratemart.sources import sql as sources_sql
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_PLAN = {
    plans.clean_damage: plans_sql.DAMAGE_DETAIL_SQL,
    plans.clean_volume: plans_sql.VOLUME_DETAIL_SQL,
    plans.append_volume_strict: plans_sql.APPENDED_VOLUME_SQL,
    plans.route_daily: plans_sql.ROUTE_DAILY_SQL,
    plans.center_daily: plans_sql.CENTER_DAILY_SQL,
    plans.route_rate: plans_sql.ROUTE_RATE_SQL,
    plans.center_rate: plans_sql.CENTER_RATE_SQL,
    plans.route_report: plans_sql.ROUTE_REPORT_SQL,
    plans.center_report: plans_sql.CENTER_REPORT_SQL,
    plans.replay_refresh_requests: plans_sql.REPLAYED_REQUESTS_SQL,
    operators.sort_by_damage: operators_sql.SUMMARY_BY_DAMAGE_SQL,
    operators.sort_by_rate: operators_sql.MART_BY_RATE_SQL,
    operators.top_routes_daily: operators_sql.TOP_ROUTES_DAILY_SQL,
    operators.monthly_route_report: operators_sql.MONTHLY_ROUTE_REPORT_SQL,
    sources.flatten_nested_columns: sources_sql.FLAT_COMPLAINTS_SQL,
    sources.export_damage_csv: sources_sql.EXPORTED_DAMAGE_SQL,
    sources.export_summary_xlsx: sources_sql.EXPORTED_SUMMARY_SQL,
    quality.parse_biz_dates: quality_sql.DATE_FORMAT_PROFILE_SQL,
    quality.validate_feeds: quality_sql.VALIDATION_COUNTS_SQL,
    quality.profile_feeds: quality_sql.FEED_PROFILE_SQL,
    quality.reconcile_feeds: quality_sql.FEED_RECONCILIATION_SQL,
    quality.volume_gaps: quality_sql.VOLUME_GAPS_SQL,
    quality.late_rows_audit: quality_sql.LATE_ROWS_SQL,
    quality.restated_center_rates: quality_sql.RESTATED_CENTER_RATES_SQL,
    quality.dedupe_damage: quality_sql.DISTINCT_REPORTS_SQL,
    quality.reloaded_center_days: quality_sql.RELOADED_CENTER_DAYS_SQL,
    quality.volume_outliers: quality_sql.VOLUME_OUTLIERS_SQL,
    quality.corrected_center_rates: quality_sql.CORRECTED_CENTER_RATES_SQL,
    quality.center_history: quality_sql.CENTER_HISTORY_SQL,
    quality.route_key_collisions: quality_sql.ROUTE_KEY_COLLISIONS_SQL,
    quality.unify_center_names: quality_sql.STANDARD_CENTER_NAMES_SQL,
    analytics.center_rate_trends: analytics_sql.CENTER_RATE_TRENDS_SQL,
    analytics.route_calendar_change: analytics_sql.ROUTE_CALENDAR_CHANGE_SQL,
    analytics.worsening_streaks: analytics_sql.WORSENING_STREAKS_SQL,
    analytics.rate_spikes: analytics_sql.RATE_SPIKES_SQL,
    analytics.rate_change_attribution: analytics_sql.RATE_CHANGE_ATTRIBUTION_SQL,
    analytics.network_rate_rollup: analytics_sql.NETWORK_RATE_ROLLUP_SQL,
    analytics.damage_mix_cube: analytics_sql.DAMAGE_MIX_CUBE_SQL,
    analytics.damage_pareto: analytics_sql.DAMAGE_PARETO_SQL,
    analytics.repeat_damage_trails: analytics_sql.REPEAT_DAMAGE_TRAILS_SQL,
    analytics.complaints_by_route: analytics_sql.COMPLAINTS_BY_ROUTE_SQL,
    analytics.route_direction_gap: analytics_sql.ROUTE_DIRECTION_GAP_SQL,
    analytics.damage_hotspot_groups: analytics_sql.DAMAGE_HOTSPOT_GROUPS_SQL,
    models.smoothed_route_rates: models_sql.SMOOTHED_ROUTE_RATES_SQL,
    models.sender_receiver_effects: models_sql.SENDER_RECEIVER_EFFECTS_SQL,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_PLAN, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), REFERENCE_SQL_BY_PLAN[job], folder)
