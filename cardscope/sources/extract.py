"""Extracts of the three source tables, as the processing job receives them.

Filters are column expressions with typed date literals, so they reach the
Parquet scan (or the database, for a JDBC source) as pushed predicates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope import config, schemas
from cardscope.functions.calendar import months_back
from cardscope.functions.numeric import nan_to_null


def extract_transactions(transactions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Approved transactions dated ``start_date`` to ``end_date``, both inclusive.

    Only the exact status text ``APPROVED`` counts; NULL dates drop out and
    repeated rows stay repeated. Returns the twelve processing columns.
    """
    return transactions.where(
        (F.col("transaction_status") == F.lit(config.APPROVED))
        & F.col("transaction_date").between(F.lit(start_date), F.lit(end_date))
    ).select(*schemas.EXTRACT_TRANSACTION_COLUMNS)


def extraction_window(as_of: date, days: int = config.EXTRACT_WINDOW_DAYS) -> tuple[date, date]:
    """``(as_of - days, as_of)``, the processing window."""
    return as_of - timedelta(days=days), as_of


def extract_customers(customers: DataFrame) -> DataFrame:
    """Customers whose status is exactly ``ACTIVE``, with the ten descriptive columns.

    A NaN engagement score becomes NULL.
    """
    return (
        customers.where(F.col("status") == F.lit(config.ACTIVE))
        .select(*schemas.EXTRACT_CUSTOMER_COLUMNS)
        .withColumn("digital_engagement_score", nan_to_null("digital_engagement_score"))
    )


def extract_campaigns(campaigns: DataFrame, as_of: date, months: int = config.REPORT_WINDOW_MONTHS) -> DataFrame:
    """Contacts of campaigns that started on or after ``as_of`` minus ``months`` calendar months."""
    return campaigns.where(F.col("start_date") >= months_back(as_of, months))
