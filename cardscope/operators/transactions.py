"""Transaction-level derivations: calendar fields, amount bands, the processed table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope import schemas
from cardscope.functions.bands import amount_bucket as amount_bucket_expr
from cardscope.functions.calendar import calendar_columns
from cardscope.sources.extract import extract_transactions, extraction_window


def with_calendar_features(transactions: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add transaction_month, transaction_year, transaction_quarter, day_of_week, is_weekend."""
    return transactions.withColumns(calendar_columns(date_col))


def calendar_features(transactions: DataFrame) -> DataFrame:
    """Every transaction with its date and the five calendar fields (NULL date gives NULLs)."""
    cols = ["transaction_id", "transaction_date", "transaction_month", "transaction_year",
            "transaction_quarter", "day_of_week", "is_weekend"]
    return with_calendar_features(transactions.select("transaction_id", "transaction_date")).select(*cols)


def with_amount_bucket(transactions: DataFrame, amount_col: str = "transaction_amount") -> DataFrame:
    """Add amount_bucket: Small, Medium, Large, Very Large, Premium, or NULL."""
    return transactions.withColumn("amount_bucket", amount_bucket_expr(amount_col))


def amount_bucket(transactions: DataFrame) -> DataFrame:
    """Every transaction's id, amount and size band."""
    return with_amount_bucket(transactions.select("transaction_id", "transaction_amount")).select(
        "transaction_id", "transaction_amount", "amount_bucket"
    )


def transactions_processed(transactions: DataFrame, as_of: date) -> DataFrame:
    """Approved transactions of the 365-day window with calendar fields and amount band."""
    start, end = extraction_window(as_of)
    extracted = extract_transactions(transactions, start, end)
    out = with_amount_bucket(with_calendar_features(extracted))
    return out.select(*[f.name for f in schemas.TRANSACTIONS_PROCESSED.fields])
