"""Every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from tests.support import assert_tables_equal, run_sql
from voltlake.history import queries as history
from voltlake.history import sql as history_sql
from voltlake.models import queries as models
from voltlake.models import sql as models_sql
from voltlake.plans import queries as plans
from voltlake.plans import sql as plans_sql
from voltlake.quality import queries as quality
from voltlake.quality import sql as quality_sql
from voltlake.reporting import queries as reporting
from voltlake.reporting import sql as reporting_sql
from voltlake.reviews import queries as reviews
from voltlake.reviews import sql as reviews_sql
from voltlake.segmentation import queries as segmentation
from voltlake.segmentation import sql as segmentation_sql
from voltlake.sync import queries as sync
from voltlake.sync import sql as sync_sql

EXPECTED = {
    sync.sync_append_sales: sync_sql.SALE_DELIVERIES,
    sync.sync_incremental_customers: sync_sql.CHANGES_PAST_CURSOR,
    sync.upsert_customers: sync_sql.UPSERTED_CUSTOMERS,
    sync.sql_over_synced_tables: sync_sql.SALES_BY_TIER_BEFORE_AFTER_SYNCS,
    sync.backfill_new_column: sync_sql.BACKFILLED_CUSTOMERS,
    models.silver_sales: models_sql.SILVER_SALES,
    models.silver_product_reviews: models_sql.SILVER_PRODUCT_REVIEWS,
    models.silver_customers: models_sql.SILVER_CUSTOMERS,
    models.silver_vehicles: models_sql.SILVER_VEHICLES,
    models.silver_stations: models_sql.SILVER_STATIONS,
    models.silver_charging_sessions: models_sql.SILVER_CHARGING_SESSIONS,
    models.silver_vehicle_health_logs: models_sql.SILVER_VEHICLE_HEALTH_LOGS,
    models.customers_gold: models_sql.CUSTOMERS_GOLD,
    models.customer_lifetime_value: models_sql.CUSTOMER_LIFETIME_VALUE,
    models.customer_segmentation: models_sql.CUSTOMER_SEGMENTATION,
    models.enriched_sales: models_sql.ENRICHED_SALES,
    models.vehicle_usage: models_sql.VEHICLE_USAGE,
    models.charging_station_utilization: models_sql.CHARGING_STATION_UTILIZATION,
    models.vehicle_health_analysis: models_sql.VEHICLE_HEALTH_ANALYSIS,
    models.vehicle_units_sold: models_sql.VEHICLE_UNITS_SOLD,
    models.customer_vehicle_insights: models_sql.CUSTOMER_VEHICLE_INSIGHTS,
    models.station_performance: models_sql.STATION_PERFORMANCE,
    models.sales_with_ratings: models_sql.SALES_WITH_RATINGS,
    models.sales_with_model_ratings: models_sql.SALES_WITH_MODEL_RATINGS,
    plans.silver_refresh: plans_sql.SILVER_COLUMN_COMPLETENESS,
    plans.gold_refresh: plans_sql.GOLD_CONTROL_TOTALS,
    plans.full_refresh: plans_sql.LAYER_ROW_COUNTS,
    plans.refresh_from_branch: plans_sql.VERSION_COLUMN_TOTALS,
    plans.silver_refresh_checked: quality_sql.SILVER_CHECK_RESULTS,
    plans.gold_refresh_checked: quality_sql.GOLD_CHECK_RESULTS,
    plans.full_refresh_gated: plans_sql.GATED_REFRESH_STAGES,
    plans.quality_scan_only: plans_sql.CHECK_OUTCOME_COUNTS,
    plans.quarantine_then_refresh: plans_sql.QUARANTINED_REFRESH_TABLES,
    plans.review_analysis_report: reviews_sql.SENTIMENT_BREAKDOWNS,
    quality.silver_key_tests: quality_sql.SILVER_KEY_TESTS,
    quality.gold_key_tests: quality_sql.GOLD_KEY_TESTS,
    quality.advanced_quality_checks: quality_sql.ADVANCED_CHECK_RESULTS,
    quality.failing_checks_drill: quality_sql.DRILL_RESULTS,
    quality.sales_volume_anomaly: quality_sql.SALES_VOLUME_ANOMALY,
    quality.feed_freshness: quality_sql.FEED_FRESHNESS,
    quality.short_five_star_reviews: quality_sql.SHORT_FIVE_STAR_REVIEWS,
    quality.orphan_sales: quality_sql.ORPHAN_SALES,
    quality.sql_failed_rows_checks: quality_sql.CROSS_TABLE_CHECK_RESULTS,
    quality.quarantine_reasons: quality_sql.QUARANTINE_REASONS,
    reporting.dashboard_charts: reporting_sql.DASHBOARD_CHARTS,
    reporting.dashboard_filtered: reporting_sql.DASHBOARD_FILTERED,
    reporting.dashboard_time_charts: reporting_sql.DASHBOARD_TIME_CHARTS,
    reporting.adhoc_sql_preview: reporting_sql.BUSIEST_CITIES_PREVIEW,
    reporting.top_customers: reporting_sql.TOP_CUSTOMERS,
    reporting.top_vehicles: reporting_sql.TOP_VEHICLES,
    reporting.top_stations: reporting_sql.TOP_STATIONS,
    reporting.sales_by_payment_method: reporting_sql.SALES_BY_PAYMENT_METHOD,
    reporting.sales_by_vehicle_model: reporting_sql.SALES_BY_VEHICLE_MODEL,
    reporting.price_vs_rating: reporting_sql.PRICE_VS_RATING,
    reporting.customers_by_country: reporting_sql.CUSTOMERS_BY_COUNTRY,
    reporting.vehicles_by_year: reporting_sql.VEHICLES_BY_YEAR,
    reporting.vehicles_needing_attention: reporting_sql.VEHICLES_NEEDING_ATTENTION,
    reporting.common_health_issues: reporting_sql.COMMON_HEALTH_ISSUES,
    reporting.sessions_by_time_grain: reporting_sql.SESSIONS_BY_TIME_GRAIN,
    reporting.sales_profile: reporting_sql.SALES_PROFILE,
    segmentation.rfm_features: segmentation_sql.RFM_FEATURES,
    segmentation.rfm_features_by_id: segmentation_sql.RFM_FEATURES_BY_ID,
    segmentation.rfm_standardized: segmentation_sql.RFM_STANDARDIZED,
    segmentation.rfm_scaling_report: segmentation_sql.RFM_SCALING_REPORT,
    segmentation.rfm_describe: segmentation_sql.RFM_DESCRIBE,
    segmentation.rfm_histograms: segmentation_sql.RFM_HISTOGRAMS,
    segmentation.rfm_correlations: segmentation_sql.RFM_CORRELATIONS,
    segmentation.assign_clusters: segmentation_sql.CLUSTER_ASSIGNMENTS,
    segmentation.cluster_profile: segmentation_sql.CLUSTER_PROFILE,
    segmentation.segment_summary: segmentation_sql.SEGMENT_SUMMARY,
    segmentation.segment_comparison: segmentation_sql.SEGMENT_COMPARISON,
    segmentation.segment_pareto: segmentation_sql.SEGMENT_PARETO,
    segmentation.segment_box_stats: segmentation_sql.SEGMENT_BOX_STATS,
    reviews.review_rating_statistics: reviews_sql.REVIEW_RATING_STATISTICS,
    reviews.reviews_by_model: reviews_sql.REVIEWS_BY_MODEL,
    reviews.review_clean_text: reviews_sql.CLEAN_REVIEW_TEXT,
    reviews.review_corpus_by_model: reviews_sql.CORPUS_SIZES,
    reviews.review_term_frequencies: reviews_sql.TERM_FREQUENCIES,
    reviews.review_sentiment: reviews_sql.REVIEW_SENTIMENT,
    reviews.reviews_with_customers: reviews_sql.REVIEWS_WITH_CUSTOMERS,
    history.sales_as_of: history_sql.SALES_AS_OF,
    history.lifetime_value_on_branch: history_sql.LIFETIME_VALUE_ON_BRANCH,
    history.load_audit: history_sql.LOAD_AUDIT,
    history.branch_heads: history_sql.BRANCH_HEADS,
    history.compare_sales_loads: history_sql.SALES_LOAD_DIFFERENCES,
    history.restore_sales_load: history_sql.RESTORED_SALES,
    history.promote_sales_branch: history_sql.BRANCH_PROMOTIONS,
}


@pytest.mark.parametrize("folder", ["awkward", "empty"])
@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql(query, folder, folders, result):
    assert_tables_equal(result, run_sql(folders[folder], EXPECTED[query]))
