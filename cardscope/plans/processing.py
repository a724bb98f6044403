"""Processed tables and their building blocks, read from a source folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope import config
from cardscope.operators import campaigns as camp_ops
from cardscope.operators import customers as cust_ops
from cardscope.operators import transactions as tx_ops
from cardscope.sources import extract as ex
from cardscope.session import checkpoint_dir
from cardscope.sources.tables import read_source


def _tx(spark, source_dir):
    return read_source(spark, source_dir, "card_transactions")


def _cust(spark, source_dir):
    return read_source(spark, source_dir, "customer_master")


def _camp(spark, source_dir):
    return read_source(spark, source_dir, "marketing_campaigns")


def extract_transactions(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                         start_date: date | None = None, end_date: date | None = None) -> DataFrame:
    """Approved transactions between two dates (default: the 365 days up to ``as_of``)."""
    default_start, default_end = ex.extraction_window(as_of)
    return ex.extract_transactions(_tx(spark, source_dir), start_date or default_start, end_date or default_end)


def extract_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers with the ten descriptive columns."""
    return ex.extract_customers(_cust(spark, source_dir))


def extract_campaigns(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Contacts of campaigns started in the 12 calendar months up to ``as_of``."""
    return ex.extract_campaigns(_camp(spark, source_dir), as_of)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar fields of every transaction."""
    return tx_ops.calendar_features(_tx(spark, source_dir))


def amount_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size band of every transaction amount."""
    return tx_ops.amount_bucket(_tx(spark, source_dir))


def transactions_processed(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Approved transactions of the 365-day window with calendar fields and amount band."""
    return tx_ops.transactions_processed(_tx(spark, source_dir), as_of)


def customer_spend_metrics(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per-customer spend measures over the 365-day window."""
    return cust_ops.customer_spend_metrics(transactions_processed(spark, source_dir, as_of))


def customer_activity_rates(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per-customer activity rates over the 365-day window."""
    return cust_ops.customer_activity_rates(customer_spend_metrics(spark, source_dir, as_of), as_of)


def customers_enhanced(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Active customers with their window measures, utilisation and tenure."""
    return cust_ops.customers_enhanced(
        _cust(spark, source_dir), transactions_processed(spark, source_dir, as_of), as_of
    )


def customers_enhanced_checkpointed(spark: SparkSession, source_dir: str,
                                    as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """customers_enhanced computed once and checkpointed to the shared checkpoint folder.

    For jobs that run several Spark jobs over the customer table (global
    ranks, percentile edges, fitted encoders): each would otherwise
    aggregate the whole transaction table again. The checkpoint holds one
    row per customer and cuts the lineage, so a lost executor recomputes
    from it rather than from the transactions.
    """
    checkpoint_dir(spark)
    return customers_enhanced(spark, source_dir, as_of).checkpoint(eager=True)


def campaign_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-campaign rollup over all contacts."""
    return camp_ops.campaign_rollup(_camp(spark, source_dir))


def campaign_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-campaign rollup over all contacts with rates, ROI and cost per acquisition."""
    return camp_ops.campaign_metrics(_camp(spark, source_dir))


def campaigns_summary(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Campaign metrics over campaigns of the last 12 months."""
    return camp_ops.campaigns_summary(_camp(spark, source_dir), as_of)
