"""Portfolio reports over the raw source tables.

All reports use only rows whose status is exactly ``APPROVED``, look back a
number of calendar months from ``as_of`` with no upper bound, and are not
rounded. Per-customer measures are aggregated before any join with the
customer table: the join is then one-to-one, and an account holding a large
share of all rows costs a single row after the map-side partial aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope import config
from cardscope.functions.bands import clv_value_tier, recency_risk_tier
from cardscope.functions.calendar import month_start, months_back
from cardscope.functions.numeric import safe_divide
from cardscope.session import checkpoint_dir


def approved(transactions: DataFrame) -> DataFrame:
    """Rows whose status is exactly APPROVED (case and spaces count)."""
    return transactions.where(F.col("transaction_status") == F.lit(config.APPROVED))


def approved_since(transactions: DataFrame, as_of: date, months: int) -> DataFrame:
    """Approved rows dated on or after ``as_of`` minus ``months`` calendar months."""
    return approved(transactions).where(F.col("transaction_date") >= months_back(as_of, months))


def active_customers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("status") == F.lit(config.ACTIVE))


def _money_sum(col: str = "transaction_amount") -> Column:
    return F.sum(col)


def _exact_mean(sum_col: Column, count_col: Column) -> Column:
    return safe_divide(sum_col, count_col)


def _growth(total: Column, previous: Column) -> Column:
    return safe_divide(total - previous, previous) * F.lit(100.0)


def monthly_totals(rows: DataFrame, distinct_customers: Column | None = None) -> DataFrame:
    """Per calendar month: rows, decimal spend sum, non-null amounts and distinct customers."""
    distinct_customers = distinct_customers if distinct_customers is not None else F.count_distinct("customer_id")
    return rows.groupBy(month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum().alias("_sum"),
        F.count("transaction_amount").alias("_n"),
        distinct_customers.alias("active_customers"),
    )


def with_spend_growth(monthly: DataFrame) -> DataFrame:
    """Monthly report columns with growth against the nearest earlier month present.

    The window has no partition key, but it runs over the aggregated months
    (a few dozen rows), never over transactions.
    """
    prev = F.lag("total_spend").over(Window.orderBy("month"))
    return (
        monthly.select(
            "month",
            "transaction_count",
            F.col("_sum").cast("double").alias("total_spend"),
            _exact_mean(F.col("_sum"), F.col("_n")).alias("avg_transaction_amount"),
            F.col("active_customers").cast("long").alias("active_customers"),
        )
        .withColumn("spend_growth_pct", _growth(F.col("total_spend"), prev))
        .orderBy(F.col("month").desc())
    )


def monthly_spend_growth(transactions: DataFrame, as_of: date) -> DataFrame:
    """Approved volume, spend, mean ticket and active customers per month of the last 24 months."""
    rows = approved_since(transactions, as_of, config.GROWTH_WINDOW_MONTHS)
    return with_spend_growth(monthly_totals(rows))


def _per_customer_window(transactions: DataFrame, as_of: date, months: int) -> DataFrame:
    """Per customer over the look-back: decimal spend, non-null amounts, rows and latest date."""
    return (
        approved_since(transactions, as_of, months)
        .groupBy("customer_id")
        .agg(
            _money_sum().alias("cust_sum"),
            F.count("transaction_amount").alias("cust_n"),
            F.count(F.lit(1)).alias("cust_rows"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def customer_spend_base(transactions: DataFrame, as_of: date) -> DataFrame:
    """Per customer over all approved rows: all-history spend and the 12-month window measures.

    One conditional aggregate gives what four reports need: ``all_sum`` for
    the lifetime-value tiers, and ``cust_sum``, ``cust_n``, ``cust_rows``
    and ``last_date`` over the last 12 months for the segment, region and
    risk reports. A report batch computes it once (one row per customer)
    instead of scanning the transactions once per report.
    """
    in_window = F.col("transaction_date") >= months_back(as_of, config.REPORT_WINDOW_MONTHS)
    amount = F.col("transaction_amount")
    return approved(transactions).groupBy("customer_id").agg(
        _money_sum().alias("all_sum"),
        F.sum(F.when(in_window, amount)).alias("cust_sum"),
        F.count(F.when(in_window, amount)).alias("cust_n"),
        F.count_if(in_window).alias("cust_rows"),
        F.max(F.when(in_window, F.col("transaction_date"))).alias("last_date"),
    )


def window_measures(base: DataFrame) -> DataFrame:
    """The 12-month measures of customers with approved rows in the window, from customer_spend_base."""
    return base.where(F.col("cust_rows") > 0).select("customer_id", "cust_sum", "cust_n", "cust_rows", "last_date")


def segment_performance(customers: DataFrame, transactions: DataFrame, as_of: date,
                        per_customer: DataFrame | None = None) -> DataFrame:
    """Per segment, active customers who transacted in the last 12 months.

    ``per_customer`` (from ``window_measures``) replaces the scan of
    ``transactions`` when given.
    """
    if per_customer is None:
        per_customer = _per_customer_window(transactions, as_of, config.REPORT_WINDOW_MONTHS)
    joined = active_customers(customers).select("customer_id", "customer_segment").join(
        per_customer, "customer_id", "inner"
    )
    recency = F.datediff(F.lit(as_of), F.col("last_date"))
    joined = joined.withColumn("recency_days", recency)
    return (
        joined.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            _exact_mean(F.sum("cust_sum"), F.count("cust_sum")).alias("avg_customer_spend"),
            F.sum("cust_sum").cast("double").alias("segment_total_spend"),
            _exact_mean(F.sum("cust_rows"), F.count("cust_rows")).alias("avg_transactions_per_customer"),
            _exact_mean(F.sum("recency_days"), F.count("recency_days")).alias("avg_recency_days"),
            (F.count_if(F.col("recency_days") <= 30) * F.lit(100.0) / F.count(F.lit(1))).alias("active_rate_30d"),
        )
        .orderBy(F.col("segment_total_spend").desc_nulls_last(), F.col("customer_segment").asc_nulls_last())
    )


def geographic_performance(customers: DataFrame, transactions: DataFrame, as_of: date,
                           per_customer: DataFrame | None = None) -> DataFrame:
    """Per region, active customers' approved spend over the last 12 months.

    ``per_customer`` (from ``window_measures``) replaces the scan of
    ``transactions`` when given.
    """
    if per_customer is None:
        per_customer = _per_customer_window(transactions, as_of, config.REPORT_WINDOW_MONTHS)
    joined = active_customers(customers).select("customer_id", "geographic_region").join(
        per_customer, "customer_id", "inner"
    )
    total = F.sum("cust_sum")
    return (
        joined.groupBy("geographic_region")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            total.cast("double").alias("total_spend"),
            _exact_mean(total, F.sum("cust_n")).alias("avg_transaction_amount"),
            F.sum("cust_rows").alias("total_transactions"),
            safe_divide(total, F.count(F.lit(1))).alias("spend_per_customer"),
        )
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("geographic_region").asc_nulls_last())
    )


def _category_share(grouped: DataFrame) -> DataFrame:
    """Add spend_percentage over the (small) aggregated category rows and sort."""
    grand = F.sum("_sum").over(Window.partitionBy())
    return (
        grouped.select(
            "merchant_category",
            "transaction_count",
            F.col("_sum").cast("double").alias("total_spend"),
            _exact_mean(F.col("_sum"), F.col("_n")).alias("avg_transaction_amount"),
            F.col("unique_customers").cast("long").alias("unique_customers"),
            F.col("unique_merchants").cast("long").alias("unique_merchants"),
            safe_divide(F.col("_sum") * F.lit(100), grand).alias("spend_percentage"),
        )
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("merchant_category").asc_nulls_last())
    )


def category_aggregates(rows: DataFrame, customers_col: Column, merchants_col: Column) -> DataFrame:
    return rows.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum().alias("_sum"),
        F.count("transaction_amount").alias("_n"),
        customers_col.alias("unique_customers"),
        merchants_col.alias("unique_merchants"),
    )


def merchant_category_share(transactions: DataFrame, as_of: date) -> DataFrame:
    """Per merchant category over the last 12 months, with its share of all spend."""
    rows = approved_since(transactions, as_of, config.REPORT_WINDOW_MONTHS)
    grouped = category_aggregates(rows, F.count_distinct("customer_id"), F.count_distinct("merchant_name"))
    return _category_share(grouped)


def clv_tiers(customers: DataFrame, transactions: DataFrame, as_of: date,
              base: DataFrame | None = None) -> DataFrame:
    """Lifetime-value tiers of active customers by annual spend rate over all history.

    ``base`` (from ``customer_spend_base``) replaces the scan of
    ``transactions`` when given.
    """
    if base is None:
        per_customer = approved(transactions).groupBy("customer_id").agg(_money_sum().alias("cust_sum"))
    else:
        per_customer = base.select("customer_id", F.col("all_sum").alias("cust_sum"))
    tenure_years = F.datediff(F.lit(as_of), F.col("customer_since_date")) / F.lit(config.DAYS_PER_YEAR)
    joined = (
        active_customers(customers)
        .select("customer_id", "customer_since_date")
        .join(per_customer, "customer_id", "inner")
        .withColumn("tenure_years", tenure_years)
        .where(F.col("tenure_years") > 0)
        .withColumn("annual_spend_rate", safe_divide(F.col("cust_sum"), F.col("tenure_years")))
        .withColumn("clv_segment", clv_value_tier("annual_spend_rate"))
    )
    return (
        joined.groupBy("clv_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            _exact_mean(F.sum("cust_sum"), F.count("cust_sum")).alias("avg_total_spend"),
            F.avg("annual_spend_rate").alias("avg_annual_spend"),
            F.avg("tenure_years").alias("avg_tenure_years"),
        )
        .orderBy(F.col("avg_annual_spend").desc_nulls_last(), F.col("clv_segment"))
    )


RISK_ORDER = ["High Risk", "Medium Risk", "Low Risk", "Active"]


def churn_risk_customers(customers: DataFrame, transactions: DataFrame, as_of: date,
                         per_customer: DataFrame | None = None) -> DataFrame:
    """Active customers with approved rows in the last 12 months, with days since the latest.

    ``per_customer`` (from ``window_measures``) replaces the scan of
    ``transactions`` when given.
    """
    if per_customer is None:
        per_customer = (
            approved_since(transactions, as_of, config.REPORT_WINDOW_MONTHS)
            .groupBy("customer_id")
            .agg(F.max("transaction_date").alias("last_transaction_date"), _money_sum().alias("cust_sum"))
        )
    else:
        per_customer = per_customer.select(
            "customer_id", F.col("last_date").alias("last_transaction_date"), "cust_sum"
        )
    kept = per_customer.join(active_customers(customers).select("customer_id"), "customer_id", "left_semi")
    return kept.withColumn("days_since", F.datediff(F.lit(as_of), F.col("last_transaction_date"))).withColumn(
        "churn_risk_category", recency_risk_tier("days_since")
    )


def churn_risk_tiers(transactions: DataFrame, customers: DataFrame, as_of: date,
                     per_customer: DataFrame | None = None) -> DataFrame:
    """Recency tiers of active customers who transacted in the last 12 months."""
    kept = churn_risk_customers(customers, transactions, as_of, per_customer)
    tiers = kept.groupBy("churn_risk_category").agg(
        F.count(F.lit(1)).alias("customer_count"),
        _exact_mean(F.sum("cust_sum"), F.count("cust_sum")).alias("avg_spend_12m"),
    )
    portfolio = F.sum("customer_count").over(Window.partitionBy())
    order = F.array_position(F.array(*[F.lit(r) for r in RISK_ORDER]), F.col("churn_risk_category"))
    return (
        tiers.withColumn("percentage_of_portfolio", F.col("customer_count") * F.lit(100.0) / portfolio)
        .orderBy(order)
        .select("churn_risk_category", "customer_count", "avg_spend_12m", "percentage_of_portfolio")
    )


# Distinct counts below this estimate are recounted exactly in the approximate reports.
EXACT_BELOW = 200
APPROX_RSD = 0.01
BROADCAST_GROUPS = 100_000


def _exact_small_groups(rows: DataFrame, approx: DataFrame, key: str, targets: list[str]) -> DataFrame:
    """Exact distinct counts where an estimate is small, keyed by ``_key``; NULL for a column whose estimate is not.

    Each column is decided by its own estimate, and values of the others are
    not counted again. The list has one row per group and is broadcast up to
    ``BROADCAST_GROUPS``, so no raw row is shuffled on the group.
    """
    flags = {t: F.col(f"_approx_{t}") < F.lit(EXACT_BELOW) for t in targets}
    small = approx.select(F.col(key).alias("_key"), *[flag.alias(f"_small_{t}") for t, flag in flags.items()])
    small = small.where(" OR ".join(f"_small_{t}" for t in targets))
    if small.count() <= BROADCAST_GROUPS:
        small = F.broadcast(small)
    picked = rows.join(small, rows[key].eqNullSafe(small["_key"]))
    return picked.groupBy("_key").agg(
        *[F.when(F.bool_or(f"_small_{t}"), F.count_distinct(F.when(F.col(f"_small_{t}"), F.col(t)))).alias(f"_exact_{t}")
          for t in targets]
    )


def _with_exact_small(rows: DataFrame, approx: DataFrame, key: str, targets: list[str]) -> DataFrame:
    """Replace small estimates by exact counts.

    The aggregated estimates (one row per group) are checkpointed once, so
    the filter that picks small groups and the final join read the same
    result instead of aggregating the rows twice.
    """
    checkpoint_dir(approx.sparkSession)
    approx = approx.checkpoint(eager=True)
    exact = _exact_small_groups(rows, approx, key, targets)
    joined = approx.join(exact, approx[key].eqNullSafe(exact["_key"]), "left")
    return joined.withColumns(
        {f"_approx_{t}": F.coalesce(F.col(f"_exact_{t}"), F.col(f"_approx_{t}")) for t in targets}
    ).drop("_key", *[f"_exact_{t}" for t in targets])


def approx_merchant_category_share(transactions: DataFrame, as_of: date) -> DataFrame:
    """merchant_category_share with HyperLogLog distinct counts (exact when small)."""
    rows = approved_since(transactions, as_of, config.REPORT_WINDOW_MONTHS)
    approx = category_aggregates(
        rows,
        F.approx_count_distinct("customer_id", APPROX_RSD),
        F.approx_count_distinct("merchant_name", APPROX_RSD),
    ).withColumnsRenamed({"unique_customers": "_approx_customer_id", "unique_merchants": "_approx_merchant_name"})
    fixed = _with_exact_small(rows, approx, "merchant_category", ["customer_id", "merchant_name"])
    grouped = fixed.withColumnsRenamed(
        {"_approx_customer_id": "unique_customers", "_approx_merchant_name": "unique_merchants"}
    )
    return _category_share(grouped)


def approx_monthly_spend_growth(transactions: DataFrame, as_of: date) -> DataFrame:
    """monthly_spend_growth with a HyperLogLog count of active customers (exact when small)."""
    rows = approved_since(transactions, as_of, config.GROWTH_WINDOW_MONTHS).withColumn(
        "month", month_start("transaction_date")
    )
    approx = monthly_totals(rows, F.approx_count_distinct("customer_id", APPROX_RSD)).withColumnRenamed(
        "active_customers", "_approx_customer_id"
    )
    fixed = _with_exact_small(rows, approx, "month", ["customer_id"])
    return with_spend_growth(fixed.withColumnRenamed("_approx_customer_id", "active_customers"))


def monthly_category_spend(transactions: DataFrame, as_of: date) -> DataFrame:
    """Per calendar month and merchant category of the last 12 months: volume, spend and customers.

    Each row also carries the category's share of that month's spend. The
    share window partitions the aggregated (month, category) rows by month,
    so it never sees individual transactions.
    """
    rows = approved_since(transactions, as_of, config.REPORT_WINDOW_MONTHS)
    grouped = rows.groupBy(month_start("transaction_date").alias("month"), "merchant_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum().alias("_sum"),
        F.count("transaction_amount").alias("_n"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    month_total = F.sum("_sum").over(Window.partitionBy("month"))
    return grouped.select(
        "month",
        "merchant_category",
        "transaction_count",
        F.col("_sum").cast("double").alias("total_spend"),
        _exact_mean(F.col("_sum"), F.col("_n")).alias("avg_transaction_amount"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        safe_divide(F.col("_sum") * F.lit(100), month_total).alias("spend_share_pct"),
    ).orderBy(F.col("month").desc(), F.col("total_spend").desc_nulls_last(), F.col("merchant_category").asc_nulls_last())
