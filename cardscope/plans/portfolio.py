"""Profiles, dashboard views, RFM and campaign views, computed from a source folder.

Each job derives the processed tables it needs from the source tables for
``as_of``, exactly as the processing job stores them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope import config
from cardscope.operators import campaigns as camp
from cardscope.operators import movement
from cardscope.operators import customer360 as c360
from cardscope.operators import dashboard as dash
from cardscope.operators import profiles as prof
from cardscope.operators import quality
from cardscope.operators import rfm
from cardscope.plans.processing import (
    campaigns_summary, customers_enhanced, customers_enhanced_checkpointed, transactions_processed,
)
from cardscope.sources.tables import read_source


def table_counts(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Row counts of the three processed tables."""
    return prof.table_counts(
        transactions_processed(spark, source_dir, as_of),
        customers_enhanced(spark, source_dir, as_of),
        campaigns_summary(spark, source_dir, as_of),
    )


def monthly_performance(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly spend profile of the processed window."""
    return prof.monthly_performance(transactions_processed(spark, source_dir, as_of))


def segment_profile(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Segment profile of the enhanced customers."""
    return prof.segment_profile(customers_enhanced(spark, source_dir, as_of))


def category_profile(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Top ten merchant categories of the processed window."""
    return prof.category_profile(transactions_processed(spark, source_dir, as_of))


def geo_profile(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Region profile of the enhanced customers."""
    return prof.geo_profile(customers_enhanced(spark, source_dir, as_of))


def clv_quartiles(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Spend quartile profile of the enhanced customers."""
    return prof.clv_quartiles(customers_enhanced_checkpointed(spark, source_dir, as_of))


def key_insights(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """One-row portfolio summary."""
    return prof.key_insights(customers_enhanced_checkpointed(spark, source_dir, as_of), transactions_processed(spark, source_dir, as_of))


def portfolio_kpis(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Dashboard headline figures."""
    return dash.portfolio_kpis(customers_enhanced(spark, source_dir, as_of))


def segment_counts(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Customers per segment."""
    return dash.segment_counts(customers_enhanced(spark, source_dir, as_of))


def segment_spend(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Total spend per segment."""
    return dash.segment_spend(customers_enhanced(spark, source_dir, as_of))


def geo_overview(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Region table of the dashboard."""
    return dash.geo_overview(customers_enhanced(spark, source_dir, as_of))


def spend_histogram(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Distribution of customer spend in 50 equal-width bins."""
    return dash.spend_histogram(customers_enhanced(spark, source_dir, as_of))


def utilization_box_stats(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Exact box-plot statistics of utilisation per segment."""
    return dash.utilization_box_stats(customers_enhanced_checkpointed(spark, source_dir, as_of))


def approx_utilization_box_stats(spark: SparkSession, source_dir: str,
                                 as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Box-plot statistics of utilisation per segment from approximate quartiles."""
    return dash.approx_utilization_box_stats(customers_enhanced_checkpointed(spark, source_dir, as_of))


def rfm_scores(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """RFM quintile scores of each customer."""
    return rfm.rfm_scores(customers_enhanced_checkpointed(spark, source_dir, as_of))


def approx_rfm_scores(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """RFM scores from approximate quintile edges."""
    return rfm.approx_rfm_scores(customers_enhanced_checkpointed(spark, source_dir, as_of))


def rfm_category(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """RFM category of each customer."""
    return rfm.rfm_category(rfm.rfm_scores(customers_enhanced_checkpointed(spark, source_dir, as_of)))


def rfm_summary(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Customers, spend and monthly spend per RFM category."""
    customers = customers_enhanced_checkpointed(spark, source_dir, as_of)
    return rfm.rfm_summary(rfm.rfm_category(rfm.rfm_scores(customers)), customers)


def customer_360(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """One wide segmentation row per active customer."""
    return c360.customer_360(customers_enhanced_checkpointed(spark, source_dir, as_of))


def rfm_churn_crosstab(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Customers, spend and recency per RFM category and churn label."""
    return c360.rfm_churn_crosstab(c360.customer_360(customers_enhanced_checkpointed(spark, source_dir, as_of)))


def campaign_kpis(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Mean campaign rates and ROI over the last 12 months."""
    return camp.campaign_kpis(campaigns_summary(spark, source_dir, as_of))


def campaign_type_performance(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Mean campaign rates and ROI per type."""
    return camp.campaign_type_performance(campaigns_summary(spark, source_dir, as_of))


def channel_effectiveness(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Mean campaign rates and ROI per channel."""
    return camp.channel_effectiveness(campaigns_summary(spark, source_dir, as_of))


def top_campaigns(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """The ten campaigns with the highest ROI."""
    return camp.top_campaigns(campaigns_summary(spark, source_dir, as_of))


def duplicate_transaction_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids stored on more than one row."""
    return quality.duplicate_transaction_report(read_source(spark, source_dir, "card_transactions"))


def churn_tier_moves(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Customers per pair of churn-risk tiers at neighbouring month ends of the last year."""
    return movement.churn_tier_moves(
        read_source(spark, source_dir, "customer_master"), read_source(spark, source_dir, "card_transactions"), as_of
    )


def cohort_retention(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Retention and spend of customers by the month of their first purchase."""
    return movement.cohort_retention(read_source(spark, source_dir, "card_transactions"), as_of)
