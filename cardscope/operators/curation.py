"""Card transactions cleaned once for all users: one row per id, uniform spellings, unusable rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope import schemas

#: Spellings that may be broadcast; more of them are joined by shuffle.
BROADCAST_SPELLINGS = 100_000


def with_reasons(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per ``transaction_id`` with all ``reasons`` why it cannot be used, an empty list for a usable one."""
    known = customers.select("customer_id", F.lit(True).alias("known"))
    rows = transactions.dropDuplicates(["transaction_id"]).join(known, "customer_id", "left")
    missing = [F.when(F.col(x).isNull(), F.lit(f"{x} is missing")) for x in ("customer_id", "transaction_date", "transaction_amount")]
    unknown = F.when(F.col("customer_id").isNotNull() & F.col("known").isNull(), F.lit("customer_id is unknown"))
    return rows.select(*schemas.CARD_TRANSACTIONS.names, F.array_compact(F.array(*missing, unknown)).alias("reasons"))


def _trimmed(column: str) -> Column:
    return F.nullif(F.trim(column), F.lit(""))


def common_spellings(categories: DataFrame) -> DataFrame:
    """Each ``merchant_category`` that another spelling outnumbers, with that ``common`` one.

    Spellings belong together when they differ only in case; of equally frequent
    ones the first in code-point order counts.
    """
    counts = categories.where(F.col("merchant_category").isNotNull()).groupBy("merchant_category").count()
    same = Window.partitionBy(F.lower("merchant_category")).orderBy(F.desc("count"), "merchant_category")
    return counts.select("merchant_category", F.first("merchant_category").over(same).alias("common")).where("merchant_category != common")


def uniform(transactions: DataFrame) -> DataFrame:
    """Usable transactions with status and country in upper case, and one spelling per merchant category.

    Outer spaces go, and a text left empty becomes NULL. Doing it again changes nothing.
    """
    rows = transactions.withColumns({
        "transaction_status": F.upper(_trimmed("transaction_status")),
        "country_code": F.upper(_trimmed("country_code")),
        "merchant_category": _trimmed("merchant_category"),
    })
    spellings = common_spellings(rows).checkpoint()
    if spellings.limit(BROADCAST_SPELLINGS + 1).count() <= BROADCAST_SPELLINGS:
        spellings = F.broadcast(spellings)
    rows = rows.join(spellings, "merchant_category", "left").withColumn("merchant_category", F.coalesce("common", "merchant_category"))
    return rows.select(*schemas.CARD_TRANSACTIONS.names)
