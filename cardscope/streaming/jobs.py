"""The four streaming jobs: monthly spend, customer features, campaign rollup, churn-risk tiers.

Each job turns a micro-batch into partial aggregates and adds them to a stored
table. No state is kept inside the stream, so rows count in full however late
they come, and a stop at any point neither loses nor repeats a batch.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope import config
from cardscope.functions.bands import recency_risk_tier
from cardscope.functions.calendar import month_start, months_back
from cardscope.operators.campaigns import CAMPAIGN_KEYS, campaign_cost, lowest_customer_cost
from cardscope.session import output_root
from cardscope.sources import table_store
from cardscope.sources.tables import read_source
from cardscope.streaming.merge import Merge, add_batch, file_stream, read_merged, run_to_end


def _run(spark: SparkSession, landing_dir: str, source: str, root: str, name: str, max_files_per_trigger: int,
         partials: Merge, merge: Merge) -> None:
    """Add all files that have arrived in ``landing_dir`` to table ``name``; progress is kept per landing folder."""
    tag = hashlib.md5(landing_dir.encode("utf-8")).hexdigest()[:12]
    progress = f"{root}/streams/{name}/{tag}/progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(root, name, progress, batch_id, partials(batch), merge)

    run_to_end(file_stream(spark, landing_dir, source, max_files_per_trigger), progress, handle)


def _published(table: DataFrame, root: str, name: str) -> DataFrame:
    """Store the merged result as a table of its own, which any reader can open, and return it as stored."""
    table_store.write_table(table, root, name)
    return table_store.read_table(table.sparkSession, root, name)


def _money(col: str) -> F.Column:
    return F.sum(col).cast("decimal(38,2)")


# --- monthly approved spend ------------------------------------------------------------

MONTHLY = "stream_monthly_spend"
MONTH_CUSTOMERS = "stream_month_customers"


def _monthly_partials(batch: DataFrame) -> DataFrame:
    rows = batch.where(
        (F.col("transaction_status") == F.lit(config.APPROVED)) & F.col("transaction_date").isNotNull()
    )
    return rows.groupBy(month_start("transaction_date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), _money("transaction_amount").alias("spend")
    )


def _monthly_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("month", "customer_id").agg(
        F.sum("transaction_count").alias("transaction_count"), _money("spend").alias("spend")
    )


def streaming_monthly_spend(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int = 1) -> DataFrame:
    """Keep monthly approved spend, row counts and distinct customers current from a transaction stream.

    Counts and spend are kept per month and customer, so distinct customers
    stay exact for any order of arrival; the stored monthly table follows from them.
    """
    root = output_root(spark, output_dir)
    _run(spark, landing_dir, "card_transactions", root, MONTH_CUSTOMERS, max_files_per_trigger, _monthly_partials, _monthly_merge)
    months = read_merged(spark, root, MONTH_CUSTOMERS, _monthly_merge).groupBy("month").agg(
        F.sum("transaction_count").alias("transaction_count"),
        _money("spend").cast("double").alias("total_spend"),
        F.count("customer_id").alias("active_customers"),
    )
    return _published(months, root, MONTHLY)


# --- per-customer running features ---------------------------------------------------------

CUSTOMER_FEATURES = "stream_customer_features"
CUSTOMER_TABLE = "current_customer_features"


def _customer_partials(batch: DataFrame) -> DataFrame:
    rows = batch.where((F.col("transaction_status") == F.lit(config.APPROVED)) & F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        _money("transaction_amount").alias("spend"),
        F.count("transaction_amount").alias("transaction_count"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
        F.collect_set("merchant_category").alias("categories"),
    )


def _customer_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("customer_id").agg(
        _money("spend").alias("spend"),
        F.sum("transaction_count").alias("transaction_count"),
        F.min("first_transaction").alias("first_transaction"),
        F.max("last_transaction").alias("last_transaction"),
        F.array_distinct(F.flatten(F.collect_list("categories"))).alias("categories"),
    )


def streaming_customer_features_upsert(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                                       max_files_per_trigger: int = 1) -> DataFrame:
    """Merge per-customer running spend, counts, dates and category breadth into a customer table.

    A customer's categories are kept as a set of distinct texts (bounded by
    the category list), so the distinct count stays exact across batches.
    """
    root = output_root(spark, output_dir)
    _run(spark, landing_dir, "card_transactions", root, CUSTOMER_FEATURES, max_files_per_trigger, _customer_partials, _customer_merge)
    features = read_merged(spark, root, CUSTOMER_FEATURES, _customer_merge).select(
        "customer_id", F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("total_spend"), "transaction_count",
        "first_transaction", "last_transaction", F.size("categories").cast("long").alias("unique_categories"),
    )
    return _published(features, root, CUSTOMER_TABLE)


# --- campaign rollup ---------------------------------------------------------------------------

CAMPAIGNS = "stream_campaign_rollup"
CAMPAIGN_TABLE = "current_campaign_rollup"


def _campaign_partials(batch: DataFrame) -> DataFrame:
    keyed = batch.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull()
                        & F.col("campaign_type").isNotNull() & F.col("channel").isNotNull())
    return keyed.groupBy(*CAMPAIGN_KEYS).agg(
        F.count("customer_id").alias("total_customers"),
        F.sum("response_flag").cast("long").alias("responses"),
        F.sum("conversion_flag").cast("long").alias("conversions"),
        *[x.alias(name) for name, x in lowest_customer_cost().items()],
        _money("revenue_generated").alias("revenue"),
    )


def _campaign_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*CAMPAIGN_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("total_customers", "responses", "conversions")],
        *[F.min(c).alias(c) for c in ("cost_by_id", "cost_without_id")],
        _money("revenue").alias("revenue"),
    )


def streaming_campaign_rollup(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Keep the per-campaign rollup current as contact rows arrive, in any order.

    The campaign cost is kept with the lowest customer_id seen so far, so the
    arrival order does not matter.
    """
    root = output_root(spark, output_dir)
    _run(spark, landing_dir, "marketing_campaigns", root, CAMPAIGNS, max_files_per_trigger, _campaign_partials, _campaign_merge)
    rollup = read_merged(spark, root, CAMPAIGNS, _campaign_merge).select(
        *CAMPAIGN_KEYS, "total_customers",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("responses", "conversions")],
        campaign_cost().cast("double").alias("campaign_cost"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    return _published(rollup, root, CAMPAIGN_TABLE)


# --- churn-risk tiers --------------------------------------------------------------------------

CHURN_RISK = "stream_churn_risk"
CHURN_RISK_TABLE = "current_churn_risk"


def _risk_partials(batch: DataFrame) -> DataFrame:
    rows = batch.where(
        (F.col("transaction_status") == F.lit(config.APPROVED)) & F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull()
    )
    return rows.groupBy("customer_id").agg(F.max("transaction_date").alias("last_transaction_date"))


def _risk_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("customer_id").agg(F.max("last_transaction_date").alias("last_transaction_date"))


def streaming_churn_risk_tiers(spark: SparkSession, source_dir: str, landing_dir: str,
                               as_of: date = config.DEFAULT_AS_OF, output_dir: str | None = None,
                               max_files_per_trigger: int = 1) -> DataFrame:
    """Keep each active customer's latest approved date, days since it and risk tier current.

    Dates are stored for all customers and without a window; the present customer
    table and the window of ``as_of`` are applied when the tiers are stored. A late row can
    only move a customer's latest date forward.
    """
    root = output_root(spark, output_dir)
    _run(spark, landing_dir, "card_transactions", root, CHURN_RISK, max_files_per_trigger, _risk_partials, _risk_merge)
    active = read_source(spark, source_dir, "customer_master").where(F.col("status") == F.lit(config.ACTIVE))
    latest = read_merged(spark, root, CHURN_RISK, _risk_merge).where(
        F.col("last_transaction_date") >= months_back(as_of, config.REPORT_WINDOW_MONTHS)
    ).join(active.select("customer_id"), "customer_id", "left_semi")
    days = F.datediff(F.lit(as_of), F.col("last_transaction_date"))
    tiers = latest.select("customer_id", "last_transaction_date", days.alias("days_since")).withColumn(
        "churn_risk_category", recency_risk_tier("days_since")
    )
    return _published(tiers, root, CHURN_RISK_TABLE)
