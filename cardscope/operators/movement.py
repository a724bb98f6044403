"""How customers move over time: churn-risk tiers from month to month, and retention by first-purchase month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardscope import config
from cardscope.functions.bands import recency_risk_tier
from cardscope.functions.calendar import month_start, months_back
from cardscope.operators.reports import active_customers, approved

NO_ACTIVITY = "No Activity"


def month_ends(as_of: date, count: int) -> list[date]:
    """The latest ``count`` calendar month ends on or before ``as_of``, oldest first."""
    found = [(as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)]
    while len(found) < count:
        found.append(found[-1].replace(day=1) - timedelta(days=1))
    return found[::-1]


def churn_tier_moves(customers: DataFrame, transactions: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Active customers per pair of tiers at neighbouring month ends, over the last ``months`` moves.

    One aggregate gives each customer's latest approved date up to every month
    end, so the transactions are read and shuffled once, as one row per customer.
    Customers without an approved row in the 12 months before a month end have
    no activity then.
    """
    ends = month_ends(as_of, months + 1)
    day = F.col("transaction_date")
    rows = approved(transactions).where(day.between(months_back(ends[0], config.REPORT_WINDOW_MONTHS), F.lit(ends[-1])))
    latest = rows.groupBy("customer_id").agg(*[F.max(F.when(day <= F.lit(end), day)).alias(f"latest_{end}") for end in ends])
    tiers = [
        F.when(F.col(f"latest_{end}") >= months_back(end, config.REPORT_WINDOW_MONTHS),
               recency_risk_tier(F.datediff(F.lit(end), F.col(f"latest_{end}")))).otherwise(NO_ACTIVITY)
        for end in ends
    ]
    moves = F.array(*[
        F.struct(F.lit(end).alias("month_end"), before.alias("from_tier"), after.alias("to_tier"))
        for end, before, after in zip(ends[1:], tiers, tiers[1:])
    ])
    counted = (
        active_customers(customers).select("customer_id").join(latest, "customer_id", "left")
        .select(F.inline(moves)).groupBy("month_end", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customer_count"))
    )
    before = F.sum("customer_count").over(Window.partitionBy("month_end", "from_tier"))
    return counted.withColumn("share_of_from_tier", F.col("customer_count") * F.lit(100.0) / before)


def cohort_retention(transactions: DataFrame, as_of: date) -> DataFrame:
    """Activity and spend of each first-purchase month's customers in every month up to ``as_of``.

    Rows are summed per customer and month first, so a customer with very many
    rows weighs no more than one with few; months without activity are filled in
    from each cohort's own small map of months.
    """
    spend = F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("decimal(38,2)").alias("spend")
    rows = approved(transactions).where(F.col("customer_id").isNotNull() & (F.col("transaction_date") <= F.lit(as_of)))
    monthly = rows.groupBy("customer_id", month_start("transaction_date").alias("month")).agg(spend)
    customers = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "spend")).alias("months"))
    active = customers.select("cohort_month", F.inline("months")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spend").cast("decimal(38,2)").alias("spend")
    )
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active_customers", "spend")))).alias("found")
    )
    every_month = F.sequence("cohort_month", F.lit(as_of.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    filled = cohorts.select("cohort_month", "found", F.posexplode(every_month).alias("months_since", "month")).select(
        "cohort_month", "months_since",
        F.col("found")[F.col("cohort_month")]["active_customers"].alias("cohort_size"),
        F.coalesce(F.col("found")[F.col("month")]["active_customers"], F.lit(0)).alias("active_customers"),
        F.coalesce(F.col("found")[F.col("month")]["spend"], F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )
    so_far = F.sum("spend").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return filled.select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") * F.lit(100.0) / F.col("cohort_size")).alias("retention_pct"),
        F.col("spend").cast("double").alias("total_spend"),
        (so_far.cast("double") / F.col("cohort_size")).alias("cumulative_spend_per_customer"),
    )
