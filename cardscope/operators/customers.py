"""Per-customer spend and activity measures and the enhanced customer table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscope import config, schemas
from cardscope.functions.numeric import nan_to_null, round_half_even, safe_divide
from cardscope.sources.extract import extract_customers


def customer_spend_metrics(processed: DataFrame) -> DataFrame:
    """Spend totals per non-null customer_id over already filtered transactions.

    ``processed`` holds the rows to measure (the processed window). Money is
    summed as decimals, so totals do not depend on partitioning; the mean is
    the decimal sum divided by the count. Aggregation is partial before the
    shuffle, so one very large account costs one row per map task.
    """
    amount = F.col("transaction_amount")
    agg = (
        processed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(amount).alias("_sum"),
            F.count(amount).alias("transaction_count"),
            F.stddev_samp(amount.cast("double")).alias("_std"),
            F.min("transaction_date").alias("first_transaction"),
            F.max("transaction_date").alias("last_transaction"),
            F.count_distinct("merchant_category").alias("unique_categories"),
        )
    )
    return agg.select(
        "customer_id",
        round_half_even(F.coalesce(F.col("_sum"), F.lit(0)).cast("double")).alias("total_spend"),
        round_half_even(safe_divide(F.col("_sum"), F.col("transaction_count"))).alias("avg_transaction_amount"),
        "transaction_count",
        round_half_even(F.col("_std")).alias("spend_volatility"),
        "first_transaction",
        "last_transaction",
        "unique_categories",
    )


def dated_measures(as_of: date | Column) -> dict[str, Column]:
    """The measures that change with the report date even for a customer without new transactions."""
    return {
        "recency_days": F.datediff(F.lit(as_of), F.col("last_transaction")),
        "customer_tenure_months": F.datediff(F.lit(as_of), F.col("customer_since_date")) / F.lit(config.DAYS_PER_MONTH),
    }


def with_activity_rates(metrics: DataFrame, as_of: date) -> DataFrame:
    """Add days_active, avg_monthly_spend, transaction_frequency and recency_days (unrounded)."""
    days_active = F.datediff("last_transaction", "first_transaction") + 1
    return metrics.withColumn("days_active", days_active).withColumns(
        {
            "avg_monthly_spend": safe_divide(
                F.col("total_spend"), F.col("days_active") / F.lit(config.DAYS_PER_MONTH)
            ),
            "transaction_frequency": safe_divide(F.col("transaction_count"), F.col("days_active"))
            * F.lit(config.DAYS_PER_MONTH),
            "recency_days": dated_measures(as_of)["recency_days"],
        }
    )


def customer_activity_rates(metrics: DataFrame, as_of: date) -> DataFrame:
    """Per customer activity rates from ``customer_spend_metrics`` rows."""
    return with_activity_rates(metrics, as_of).select(
        "customer_id", "total_spend", "transaction_count", "first_transaction", "last_transaction",
        "days_active", "avg_monthly_spend", "transaction_frequency", "recency_days",
    )


def customers_enhanced(customers: DataFrame, processed: DataFrame, as_of: date) -> DataFrame:
    """Active customers left-joined to their window measures, plus utilisation and tenure.

    ``customers`` is the raw customer table and ``processed`` the processed
    transactions. Measures are aggregated to one row per customer before the
    join, so the join is one-to-one on customer_id.
    """
    active = extract_customers(customers)
    rates = with_activity_rates(customer_spend_metrics(processed), as_of)
    joined = active.join(rates, "customer_id", "left")
    out = joined.withColumns(
        {
            "credit_utilization": safe_divide(F.col("avg_monthly_spend"), F.col("credit_limit")) * F.lit(100.0),
            "customer_tenure_months": dated_measures(as_of)["customer_tenure_months"],
            "digital_engagement_score": nan_to_null("digital_engagement_score"),
        }
    )
    return schemas.conform(out, schemas.CUSTOMERS_ENHANCED)
