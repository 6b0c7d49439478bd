"""Verify that every query expressible in plain SQL matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillroll.queries import (
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    marts,
    marts_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

REFERENCE_SQL = {
    quality.typed_lines: quality_sql.TYPED_LINES,
    quality.clean_transactions: quality_sql.CLEAN_TRANSACTIONS,
    quality.cleaning_report: quality_sql.CLEANING_REPORT,
    quality.revenue_bridge: quality_sql.REVENUE_BRIDGE,
    quality.rejected_lines: quality_sql.REJECTED_LINES,
    quality.raw_column_profile: quality_sql.RAW_COLUMN_PROFILE,
    quality.export_file_audit: quality_sql.EXPORT_FILE_AUDIT,
    marts.monthly_revenue_mart: marts_sql.MONTHLY_REVENUE_MART,
    marts.country_revenue_mart: marts_sql.COUNTRY_REVENUE_MART,
    marts.segment_summary_mart: marts_sql.SEGMENT_SUMMARY_MART,
    marts.top_products_mart: marts_sql.TOP_PRODUCTS_MART,
    marts.mart_rebuild_with_restart: marts_sql.MART_TOTALS,
    marts.mart_reconciliation: marts_sql.MART_RECONCILIATION,
    customers.rfm_table: customers_sql.RFM_TABLE,
    customers.rfm_statistics: customers_sql.RFM_STATISTICS,
    customers.rfm_quintile_scores: customers_sql.RFM_QUINTILE_SCORES,
    customers.customer_features: customers_sql.CUSTOMER_FEATURES,
    customers.top_customers: customers_sql.TOP_CUSTOMERS,
    customers.revenue_concentration: customers_sql.REVENUE_CONCENTRATION,
    customers.multi_country_customers: customers_sql.MULTI_COUNTRY_CUSTOMERS,
    customers.invoice_baskets: customers_sql.INVOICE_BASKETS,
    customers.at_risk_customers: customers_sql.AT_RISK_CUSTOMERS,
    customers.winback_list: customers_sql.WINBACK_LIST,
    customers.purchase_rhythm: customers_sql.PURCHASE_RHYTHM,
    customers.repeat_conversion: customers_sql.REPEAT_CONVERSION,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.repeat_purchase_curve: customers_sql.REPEAT_PURCHASE_CURVE,
    customers.return_after_silence: customers_sql.RETURN_AFTER_SILENCE,
    customers.monthly_customer_flow: customers_sql.MONTHLY_CUSTOMER_FLOW,
    segments.segment_labels: segments_sql.SEGMENT_LABELS,
    segments.segment_revenue_share: segments_sql.SEGMENT_REVENUE_SHARE,
    segments.segment_box_stats: segments_sql.SEGMENT_BOX_STATS,
    segments.segment_rule_scenarios: segments_sql.SEGMENT_RULE_SCENARIOS,
    segments.segment_migration: segments_sql.SEGMENT_MIGRATION,
    segments.segment_history: segments_sql.SEGMENT_HISTORY,
    segments.segment_monthly_revenue: segments_sql.SEGMENT_MONTHLY_REVENUE,
    segments.segment_country_mix: segments_sql.SEGMENT_COUNTRY_MIX,
    segments.top_products_per_segment: segments_sql.TOP_PRODUCTS_PER_SEGMENT,
    segments.cancellation_impact: segments_sql.CANCELLATION_IMPACT,
    segments.customer_id_variants: segments_sql.CUSTOMER_ID_VARIANTS,
    sales.monthly_trend_and_peak: sales_sql.MONTHLY_TREND_AND_PEAK,
    sales.country_revenue_share: sales_sql.COUNTRY_REVENUE_SHARE,
    sales.product_revenue_ranking: sales_sql.PRODUCT_REVENUE_RANKING,
    sales.description_conflicts: sales_sql.DESCRIPTION_CONFLICTS,
    sales.product_cancellations: sales_sql.PRODUCT_CANCELLATIONS,
    sales.mispriced_lines: sales_sql.MISPRICED_LINES,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_HEADLINE,
    dashboard.chart_series: dashboard_sql.CHART_SERIES,
    dashboard.segment_filter_choices: dashboard_sql.SEGMENT_FILTER_CHOICES,
    models.scaled_features: models_sql.SCALED_FEATURES,
    models.nearest_centre: models_sql.NEAREST_CENTRE,
    models.feature_drift: models_sql.FEATURE_DRIFT,
    updates.merge_feed_into_transactions: updates_sql.MERGED_TRANSACTIONS,
    updates.upsert_customer_segments: updates_sql.UPDATED_CUSTOMER_SEGMENTS,
    updates.refresh_touched_months: updates_sql.REFRESHED_MONTHS,
    streams.stream_clean_lines: streams_sql.CLEAN_FEED_LINES,
    streams.stream_daily_revenue: streams_sql.DAILY_REVENUE,
    streams.corrected_daily_revenue: streams_sql.CORRECTED_DAILY_REVENUE,
    streams.stream_monthly_revenue: streams_sql.MONTHLY_FEED_REVENUE,
    streams.stream_top_products: streams_sql.WEEKLY_TOP_PRODUCTS,
    streams.stream_feed_quality: streams_sql.HOURLY_FEED_QUALITY,
    streams.stream_customer_segments: streams_sql.CURRENT_CUSTOMER_SEGMENTS,
    streams.stream_winback_alerts: streams_sql.RETURNED_CUSTOMERS,
    streams.stream_centre_scoring: streams_sql.FEED_CUSTOMER_CENTRES,
}
REFERENCE_SQL_WITHOUT_CLUSTER = {
    marts.customer_segments_mart: marts_sql.CUSTOMER_SEGMENTS_WITHOUT_CLUSTER,
    dashboard.customer_table: dashboard_sql.CUSTOMER_TABLE_WITHOUT_CLUSTER,
}


@pytest.fixture(scope="module")
def started(request, spark, shop):
    """Yield a future for each selected query. Queries run concurrently because a single one leaves most cores idle."""
    module_tests = [item for item in request.session.items if item.path == request.path]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, shop) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(started, shop, query):
    assert_matches_sql(started[query].result(), shop, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", REFERENCE_SQL_WITHOUT_CLUSTER)
def test_query_matches_reference_sql_excluding_cluster_column(started, shop, query):
    result_df = started[query].result()
    assert_matches_sql(
        result_df.drop("cluster"), shop, REFERENCE_SQL_WITHOUT_CLUSTER[query]
    )
    assert {row.cluster for row in result_df.collect()} == {0, 1, 2, 3}
