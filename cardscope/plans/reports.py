"""The six portfolio reports and their approximate variants, read from a source folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope import config
from cardscope.operators import campaigns as camp
from cardscope.operators import reports as rep
from cardscope.sources.tables import read_source


def _tx(spark, source_dir):
    return read_source(spark, source_dir, "card_transactions")


def _cust(spark, source_dir):
    return read_source(spark, source_dir, "customer_master")


def monthly_spend_growth(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly approved volume and spend growth over the last 24 months."""
    return rep.monthly_spend_growth(_tx(spark, source_dir), as_of)


def segment_performance(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per-segment performance of customers active in the last 12 months."""
    return rep.segment_performance(_cust(spark, source_dir), _tx(spark, source_dir), as_of)


def geographic_performance(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per-region spend of active customers over the last 12 months."""
    return rep.geographic_performance(_cust(spark, source_dir), _tx(spark, source_dir), as_of)


def merchant_category_share(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per-category volume and spend share over the last 12 months."""
    return rep.merchant_category_share(_tx(spark, source_dir), as_of)


def clv_tiers(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Lifetime-value tiers of active customers over all history."""
    return rep.clv_tiers(_cust(spark, source_dir), _tx(spark, source_dir), as_of)


def churn_risk_tiers(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Recency tiers of active customers who transacted in the last 12 months."""
    return rep.churn_risk_tiers(_tx(spark, source_dir), _cust(spark, source_dir), as_of)


def approx_merchant_category_share(spark: SparkSession, source_dir: str,
                                   as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Category share report with approximate distinct counts."""
    return rep.approx_merchant_category_share(_tx(spark, source_dir), as_of)


def approx_monthly_spend_growth(spark: SparkSession, source_dir: str,
                                as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly growth report with an approximate active-customer count."""
    return rep.approx_monthly_spend_growth(_tx(spark, source_dir), as_of)


def churn_risk_customers(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per active customer who transacted in the last 12 months: latest date, days since and risk tier."""
    return rep.churn_risk_customers(_cust(spark, source_dir), _tx(spark, source_dir), as_of).select(
        "customer_id", "last_transaction_date", "days_since", "churn_risk_category"
    )


def monthly_category_spend(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly spend, volume and customers per merchant category over the last 12 months."""
    return rep.monthly_category_spend(_tx(spark, source_dir), as_of)


def campaign_customer_lift(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Spend of contacted versus other active customers in the 90 days after each campaign start."""
    return camp.campaign_customer_lift(
        read_source(spark, source_dir, "marketing_campaigns"), _cust(spark, source_dir), _tx(spark, source_dir), as_of
    )
