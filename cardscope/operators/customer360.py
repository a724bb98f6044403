"""One wide row per customer joining the segmentation outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscope.churn.features import clv_label, churn_label_column
from cardscope.functions.bands import utilization_category
from cardscope.operators.rfm import rfm_category, rfm_scores


def customer_360(customers_enhanced: DataFrame) -> DataFrame:
    """Spend measures, churn label, utilisation band, spend quintile, RFM scores and category.

    Every rank and quintile is global over the customer table. The parts are
    keyed by customer_id, one row each, so the joins are one-to-one.
    """
    base = customers_enhanced.select(
        "customer_id", "customer_segment", "geographic_region", "total_spend", "avg_monthly_spend",
        "recency_days", "credit_utilization", "transaction_frequency",
    )
    with_bands = base.withColumns(
        {
            "is_churned": churn_label_column(),
            "utilization_category": utilization_category("credit_utilization"),
        }
    )
    scores = rfm_category_scores(customers_enhanced)
    # The spend quintile is the monetary score: the same global bins of total_spend.
    scores = scores.withColumn("clv_segment", clv_label(F.col("monetary_score")))
    return with_bands.join(scores, "customer_id", "left").select(
        "customer_id", "customer_segment", "geographic_region", "total_spend", "avg_monthly_spend",
        "recency_days", "credit_utilization", "is_churned", "utilization_category", "clv_segment",
        "recency_score", "frequency_score", "monetary_score", "rfm_score", "customer_category",
    )


def rfm_category_scores(customers_enhanced: DataFrame) -> DataFrame:
    """RFM scores with the category of each code."""
    scores = rfm_scores(customers_enhanced)
    return scores.join(rfm_category(scores).select("customer_id", "customer_category"), "customer_id")


def rfm_churn_crosstab(c360: DataFrame) -> DataFrame:
    """Per (RFM category, churn label): customers, spend, mean recency and share of the category.

    The share uses a window per category over the aggregated pairs (at most
    two rows per category).
    """
    pairs = c360.groupBy("customer_category", "is_churned").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum(F.col("total_spend").cast("decimal(38,2)")), F.lit(0)).cast("double").alias("total_spend"),
        F.avg("recency_days").alias("avg_recency_days"),
    )
    per_category = F.sum("customer_count").over(Window.partitionBy("customer_category"))
    return pairs.withColumn("share_of_category", F.col("customer_count") * F.lit(100.0) / per_category)
