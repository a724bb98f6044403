"""Data-quality reports over the raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_transaction_report(transactions: DataFrame) -> DataFrame:
    """Transaction ids found on two or more rows, with their copy count and whether all copies are equal.

    The repeated ids are found from the id column alone; only their rows are
    compared, on every column, NULL equal to NULL. A group is identical when it
    holds one distinct row. Distinct rows are counted by a partial aggregate
    first, so an id with many copies never gathers its rows in one place.
    """
    repeated = transactions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = transactions.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
    variants = rows.distinct().groupBy("transaction_id").agg(F.count(F.lit(1)).alias("variants"))
    return repeated.join(variants, "transaction_id").select("transaction_id", "copies", (F.col("variants") == 1).alias("identical"))


def reconcile_transactions(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per transaction date, how the stored rows differ from the expected ones.

    Rows are compared on all columns, NULL equal to NULL, and each repetition
    needs a counterpart of its own. Both sides are counted per distinct row in
    one aggregate, so there is no join.
    """
    sides = expected.withColumn("_expected", F.lit(1)).unionByName(stored.withColumn("_expected", F.lit(0)))
    e, s = F.col("_e"), F.col("_s")
    rows = sides.groupBy(*expected.columns).agg(F.sum("_expected").alias("_e"), F.sum(1 - F.col("_expected")).alias("_s"))

    def spend(count) -> F.Column:
        return F.coalesce(F.sum(F.col("transaction_amount") * count.cast("decimal(18,0)")), F.lit(0)).cast("double")

    return rows.groupBy("transaction_date").agg(
        F.sum(e).alias("expected_rows"),
        F.sum(s).alias("stored_rows"),
        F.sum(F.greatest(e - s, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(s - e, F.lit(0))).alias("extra_rows"),
        spend(e).alias("expected_spend"),
        spend(s).alias("stored_spend"),
    )
