"""Month-end history of the customer measures, and an early warning for churn learned from it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope import config
from cardscope.operators.history import customer_feature_history as history
from cardscope.operators.history import month_ends, transacted_within
from cardscope.session import checkpoint_dir, output_root
from cardscope.sources import table_store
from cardscope.sources.tables import read_source

HISTORY, MODEL, WARNINGS = "customer_feature_history", "churn_warning_model", "churn_warning_list"
SNAPSHOTS = 24


def customer_feature_history(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                             output_dir: str | None = None) -> DataFrame:
    """Store the customer measures as of the 24 latest month ends up to ``as_of``, and return them."""
    root = output_root(spark, output_dir)
    rows = history(read_source(spark, source_dir, "customer_master"), read_source(spark, source_dir, "card_transactions"), month_ends(as_of, SNAPSHOTS))
    table_store.write_table(rows, root, HISTORY, partition_by=["snapshot_date"], as_of=as_of)
    return table_store.read_table(spark, root, HISTORY, as_of).select(*rows.columns)


def warning_features() -> dict[str, Column]:
    """What the warning is learned from: recent silence against a customer's usual rhythm, activity and spend; NULL counts as 0."""
    rhythm = F.coalesce("transaction_frequency", F.lit(0.0)) / F.lit(config.DAYS_PER_MONTH)
    found = {
        "silence": F.log1p("recency_days"),
        "missed": F.log1p(F.col("recency_days") * rhythm),  # transactions that the usual rhythm would have had since the last one
        "transactions": F.log1p("transaction_count"),
        "rhythm": F.log1p(rhythm),
        "active_span": F.log1p("days_active"),
        "spend": F.log1p(F.greatest("total_spend", F.lit(0.0))),
        "volatility": F.log1p("spend_volatility"),
        "categories": F.col("unique_categories").cast("double"),
        "tenure": F.log1p(F.greatest("customer_tenure_months", F.lit(0.0))),
    }
    return {name: F.coalesce(value, F.lit(0.0)).alias(name) for name, value in found.items()}


def fit_warning(rows: DataFrame) -> PipelineModel:
    """Logistic regression of ``lapsed`` on the features; it draws no random numbers."""
    names = list(warning_features())
    stages = [VectorAssembler(inputCols=names, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(labelCol="lapsed", regParam=0.001, maxIter=100)]
    return Pipeline(stages=stages).fit(rows)


def churn_early_warning(spark: SparkSession, source_dir: str, as_of: date = config.DEFAULT_AS_OF,
                        output_dir: str | None = None) -> DataFrame:
    """Learn from past month ends who stops spending within 60 days, and test it on the latest month end with a known outcome.

    Customers count at a date when they transacted in the 60 days up to it. The
    training dates are those of the 24 months before the test date whose outcome
    was known by then, so nothing later can change a probability. The model is
    saved, and the probabilities of the customers who count at ``as_of`` are stored
    as the warning list. Returns the tested customers with their outcome.
    """
    root, days = output_root(spark, output_dir), config.CHURN_RECENCY_DAYS
    customers, transactions = read_source(spark, source_dir, "customer_master"), read_source(spark, source_dir, "card_transactions")
    test = month_ends(as_of - timedelta(days=days), 1)[0]
    training = [x for x in month_ends(test, SNAPSHOTS + 1)[1:] if x + timedelta(days=days) <= test]

    dates = sorted({*training, test, as_of})
    counted = history(customers, transactions, dates).where(F.col("recency_days") <= days)
    stayed = transacted_within(transactions, [*training, test], days).withColumn("stayed", F.lit(1))
    rows = counted.select("snapshot_date", "customer_id", *warning_features().values()).join(stayed, ["snapshot_date", "customer_id"], "left")
    checkpoint_dir(spark)
    rows = rows.select("*", (1 - F.coalesce("stayed", F.lit(0))).alias("lapsed")).drop("stayed").checkpoint()

    model = fit_warning(rows.where(F.col("snapshot_date").isin(training)))
    version, path = table_store.new_version_path(root, MODEL)
    model.save(path)
    table_store.publish(spark, root, MODEL, version, path, 1, as_of=as_of)

    scored = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    now = scored.where(F.col("snapshot_date") == F.lit(as_of)).select("snapshot_date", "customer_id", "probability")
    table_store.write_table(now, root, WARNINGS, as_of=as_of)
    return scored.where(F.col("snapshot_date") == F.lit(test)).select("snapshot_date", "customer_id", "lapsed", "probability")
