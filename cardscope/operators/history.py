"""Customer measures as of many past dates, from one pass over the transactions.

The windows of neighbouring dates overlap almost entirely. Their first and last
days cut the calendar into periods, and every window is a run of whole periods.
Amounts are summed once per customer and period, and those few sums, not the
transactions, go into each window that holds the period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope import schemas
from cardscope.functions.numeric import safe_divide
from cardscope.operators.customers import dated_measures, with_activity_rates
from cardscope.sources.extract import extract_customers, extract_transactions, extraction_window

MEASURES = [f.name for f in schemas.CUSTOMERS_ENHANCED.fields if f.name not in schemas.EXTRACT_CUSTOMER_COLUMNS]


@dataclass(frozen=True)
class Window:
    """Days from ``start`` to ``end``, both included, that belong to ``snapshot_date``."""

    snapshot_date: date
    start: date
    end: date


def month_ends(until: date, count: int) -> list[date]:
    """The latest ``count`` month ends on or before ``until``, latest first."""
    found, first = [], (until + timedelta(days=1)).replace(day=1)
    while len(found) < count:
        found.append(first - timedelta(days=1))
        first = found[-1].replace(day=1)
    return found


def approved_by_period(transactions: DataFrame, windows: list[Window]) -> tuple[DataFrame, DataFrame]:
    """Approved transactions that lie in some window with their ``period``, and the periods of each ``snapshot_date``.

    Both are joined to tables of the calendar, which have a row per day or per
    period and window, whatever the number of transactions.
    """
    spark = transactions.sparkSession
    cuts = sorted({x.start for x in windows} | {x.end + timedelta(days=1) for x in windows})
    periods = [(number, low, high - timedelta(days=1)) for number, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    days = spark.createDataFrame(periods, "period int, low date, high date").select("period", F.explode(F.sequence("low", "high")).alias("transaction_date"))
    inside = [(x.snapshot_date, number) for x in windows for number, low, high in periods if x.start <= low and high <= x.end]
    approved = extract_transactions(transactions, cuts[0], cuts[-1] - timedelta(days=1)).where(F.col("customer_id").isNotNull())
    return approved.join(F.broadcast(days), "transaction_date"), F.broadcast(spark.createDataFrame(inside, "snapshot_date date, period int"))


def customer_feature_history(customers: DataFrame, transactions: DataFrame, dates: list[date]) -> DataFrame:
    """The measures of ``customers_enhanced`` for every active customer as of each date, not rounded.

    Attributes of customers are the present ones at every date. Squares are summed
    as decimals, so the volatility does not lose digits when sums are combined.
    """
    approved, periods = approved_by_period(transactions, [Window(x, *extraction_window(x)) for x in dates])
    amount = F.col("transaction_amount")
    sums = approved.groupBy("customer_id", "merchant_category", "period").agg(
        F.sum(amount).alias("sum"), F.sum(amount * amount).alias("squares"), F.count(amount).alias("count"),
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    # From here on, all rows of a customer are in one task: what grows with the number of dates is not shuffled. It is
    # several times the shuffled rows, so they stay in as many partitions as the session has, however small they are.
    sums = sums.repartition(int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer_id")
    by_category = sums.join(periods, "period").groupBy("snapshot_date", "customer_id", "merchant_category").agg(
        F.sum("sum").alias("sum"), F.sum("squares").alias("squares"), F.sum("count").alias("count"), F.min("first").alias("first"), F.max("last").alias("last"))
    measures = by_category.groupBy("snapshot_date", "customer_id").agg(
        F.sum("sum").cast("decimal(32,2)").alias("sum"), F.sum("squares").alias("squares"), F.sum("count").alias("transaction_count"),
        F.min("first").alias("first_transaction"), F.max("last").alias("last_transaction"),
        F.count("merchant_category").alias("unique_categories"))
    n = F.col("transaction_count")
    deviations = n.cast("decimal(20,0)") * F.col("squares") - F.col("sum") * F.col("sum")
    measures = measures.withColumns({
        "total_spend": F.coalesce("sum", F.lit(0)).cast("double"),
        "avg_transaction_amount": safe_divide(F.col("sum"), n),
        "spend_volatility": F.when(n > 1, F.sqrt(deviations.cast("double") / (n.cast("double") * (n - 1)))),
    })
    # recency_days follows each row's own date below.
    rates = with_activity_rates(measures, max(dates)).drop("recency_days", "sum", "squares")
    own = F.struct(*[x for x in rates.columns if x not in ("snapshot_date", "customer_id")])
    by_date = rates.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("snapshot_date", own))).alias("by_date"))
    active = extract_customers(customers)
    dated = F.transform(F.array(*map(F.lit, dates)), lambda x: F.struct(x.alias("snapshot_date"), F.col("by_date")[x].alias("own")))
    rows = active.join(by_date, "customer_id", "left").select(*active.columns, F.inline(dated))
    rows = rows.select(*active.columns, "snapshot_date", "own.*").withColumns(dated_measures(F.col("snapshot_date")))
    utilization = safe_divide(F.col("avg_monthly_spend"), F.col("credit_limit")) * F.lit(100.0)
    types = {f.name: f.dataType for f in schemas.CUSTOMERS_ENHANCED.fields}
    return rows.withColumn("credit_utilization", utilization).select("snapshot_date", "customer_id", *(F.col(x).cast(types[x]).alias(x) for x in MEASURES))


def transacted_within(transactions: DataFrame, dates: list[date], days: int) -> DataFrame:
    """``snapshot_date`` and ``customer_id`` of customers with an approved transaction in the ``days`` days after the date."""
    approved, periods = approved_by_period(transactions, [Window(x, x + timedelta(days=1), x + timedelta(days=days)) for x in dates])
    return approved.select("customer_id", "period").distinct().repartition("customer_id").join(periods, "period").select("snapshot_date", "customer_id").distinct()
