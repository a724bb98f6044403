"""Every job with a reference SQL statement returns the same rows as DuckDB, on the full and the odd tables."""

from __future__ import annotations

import pytest

from cardscope.plans import churn, jobs, portfolio, processing, reports
from cardscope.plans import reference_sql as sql
from cardscope.sources import table_store
from tests.helpers import assert_same_rows, duck

CASES = {
    "churn_tier_moves": (portfolio.churn_tier_moves, sql.CHURN_TIER_MOVES),
    "cohort_retention": (portfolio.cohort_retention, sql.COHORT_RETENTION),
    "extract_transactions": (processing.extract_transactions, sql.EXTRACTED_TRANSACTIONS),
    "extract_customers": (processing.extract_customers, sql.EXTRACTED_CUSTOMERS),
    "extract_campaigns": (processing.extract_campaigns, sql.EXTRACTED_CAMPAIGNS),
    "calendar_features": (processing.calendar_features, sql.CALENDAR_FEATURES),
    "amount_bucket": (processing.amount_bucket, sql.AMOUNT_BUCKETS),
    "transactions_processed": (processing.transactions_processed, sql.TRANSACTIONS_PROCESSED),
    "customer_spend_metrics": (processing.customer_spend_metrics, sql.CUSTOMER_SPEND_METRICS),
    "customer_activity_rates": (processing.customer_activity_rates, sql.CUSTOMER_ACTIVITY_RATES),
    "customers_enhanced": (processing.customers_enhanced, sql.CUSTOMERS_ENHANCED),
    "campaign_rollup": (processing.campaign_rollup, sql.CAMPAIGN_ROLLUP),
    "campaign_metrics": (processing.campaign_metrics, sql.CAMPAIGN_METRICS),
    "campaigns_summary": (processing.campaigns_summary, sql.CAMPAIGNS_SUMMARY),
    "monthly_spend_growth": (reports.monthly_spend_growth, sql.MONTHLY_SPEND_GROWTH),
    "segment_performance": (reports.segment_performance, sql.SEGMENT_PERFORMANCE),
    "geographic_performance": (reports.geographic_performance, sql.GEOGRAPHIC_PERFORMANCE),
    "merchant_category_share": (reports.merchant_category_share, sql.MERCHANT_CATEGORY_SHARE),
    "clv_tiers": (reports.clv_tiers, sql.CLV_TIERS),
    "churn_risk_tiers": (reports.churn_risk_tiers, sql.CHURN_RISK_TIERS),
    "churn_risk_customers": (reports.churn_risk_customers, sql.CHURN_RISK_CUSTOMERS),
    "monthly_category_spend": (reports.monthly_category_spend, sql.MONTHLY_CATEGORY_SPEND),
    "campaign_customer_lift": (reports.campaign_customer_lift, sql.CAMPAIGN_CUSTOMER_LIFT),
    "table_counts": (portfolio.table_counts, sql.TABLE_COUNTS),
    "monthly_performance": (portfolio.monthly_performance, sql.MONTHLY_PERFORMANCE),
    "segment_profile": (portfolio.segment_profile, sql.SEGMENT_PROFILE),
    "category_profile": (portfolio.category_profile, sql.CATEGORY_PROFILE),
    "geo_profile": (portfolio.geo_profile, sql.GEO_PROFILE),
    "clv_quartiles": (portfolio.clv_quartiles, sql.CLV_QUARTILES),
    "key_insights": (portfolio.key_insights, sql.KEY_INSIGHTS),
    "portfolio_kpis": (portfolio.portfolio_kpis, sql.PORTFOLIO_KPIS),
    "segment_counts": (portfolio.segment_counts, sql.SEGMENT_COUNTS),
    "segment_spend": (portfolio.segment_spend, sql.SEGMENT_SPEND),
    "geo_overview": (portfolio.geo_overview, sql.GEO_OVERVIEW),
    "spend_histogram": (portfolio.spend_histogram, sql.SPEND_HISTOGRAM),
    "utilization_box_stats": (portfolio.utilization_box_stats, sql.UTILIZATION_BOX_STATS),
    "rfm_scores": (portfolio.rfm_scores, sql.RFM_SCORES),
    "rfm_category": (portfolio.rfm_category, sql.RFM_CATEGORY),
    "rfm_summary": (portfolio.rfm_summary, sql.RFM_SUMMARY),
    "customer_360": (portfolio.customer_360, sql.CUSTOMER_360),
    "rfm_churn_crosstab": (portfolio.rfm_churn_crosstab, sql.RFM_CHURN_CROSSTAB),
    "campaign_kpis": (portfolio.campaign_kpis, sql.CAMPAIGN_KPIS),
    "campaign_type_performance": (portfolio.campaign_type_performance, sql.CAMPAIGN_TYPE_PERFORMANCE),
    "channel_effectiveness": (portfolio.channel_effectiveness, sql.CHANNEL_EFFECTIVENESS),
    "top_campaigns": (portfolio.top_campaigns, sql.TOP_CAMPAIGNS),
    "duplicate_transaction_report": (portfolio.duplicate_transaction_report, sql.DUPLICATE_TRANSACTIONS),
    "churn_label": (churn.churn_label, sql.CHURN_LABEL),
    "utilization_category": (churn.utilization_category, sql.UTILIZATION_CATEGORY),
    "clv_quintiles": (churn.clv_quintiles, sql.CLV_QUINTILES),
    "label_encode": (churn.label_encode, sql.LABEL_ENCODE),
    "spend_trend": (churn.spend_trend, sql.SPEND_TREND),
    "churn_feature_matrix": (churn.churn_feature_matrix, sql.CHURN_FEATURE_MATRIX),
    "standard_scale": (churn.standard_scale, sql.STANDARD_SCALE),
    "roc_auc": (churn.roc_auc, sql.ENGAGEMENT_SCORE_AUC),
    "classification_report": (churn.classification_report, sql.RECENCY_RULE_REPORT),
}


@pytest.fixture(scope="module")
def con_full(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con_full, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, sf001), con_full, statement, rel=1e-7 if name == "standard_scale" else 1e-9)


ODD_CASES = ["transactions_processed", "customers_enhanced", "campaigns_summary", "campaign_metrics",
             "monthly_spend_growth", "segment_performance", "geographic_performance", "merchant_category_share",
             "clv_tiers", "churn_risk_tiers", "segment_profile", "key_insights", "utilization_box_stats",
             "rfm_scores", "customer_360", "label_encode", "spend_trend", "duplicate_transaction_report",
             "spend_histogram", "clv_quartiles", "churn_risk_customers", "monthly_category_spend",
             "campaign_customer_lift", "churn_tier_moves", "cohort_retention"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, con_odd, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, odd_dir), con_odd, statement)


BATCH_STATEMENTS = {
    "monthly_spend_growth": sql.MONTHLY_SPEND_GROWTH,
    "segment_performance": sql.SEGMENT_PERFORMANCE,
    "geographic_performance": sql.GEOGRAPHIC_PERFORMANCE,
    "merchant_category_share": sql.MERCHANT_CATEGORY_SHARE,
    "clv_tiers": sql.CLV_TIERS,
    "churn_risk_tiers": sql.CHURN_RISK_TIERS,
}


@pytest.mark.parametrize("which", ["full", "odd"])
def test_report_batch_stores_the_reference_results(spark, sf001, odd_dir, con_full, con_odd, out_dir, which):
    source, con = (sf001, con_full) if which == "full" else (odd_dir, con_odd)
    jobs.portfolio_report_batch(spark, source, output_dir=out_dir).collect()
    for name, statement in BATCH_STATEMENTS.items():
        assert_same_rows(table_store.read_table(spark, out_dir, f"report_{name}_20250630"), con, statement)
