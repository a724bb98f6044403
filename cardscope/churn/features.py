"""Churn features and label over enhanced customers.

The encoders and spend-quintile edges are fitted once (:class:`FeatureState`)
and saved with the model, so a customer's features never depend on which
other customers are scored with it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope import config
from cardscope.functions.bands import utilization_category as utilization_category_expr
from cardscope.functions.numeric import nan_to_null
from cardscope.operators.joins import BROADCAST_ROWS
from cardscope.operators.ranking import prefix_sum, with_quantile_bins
from cardscope.operators.reports import approved
from cardscope.functions.calendar import month_start

# Spend quintile labels, lowest to highest.
CLV_LABELS = ["Low", "Medium-Low", "Medium", "Medium-High", "High"]

# Categorical columns encoded as codes, in feature order.
CATEGORICAL = [
    "customer_segment",
    "age_group",
    "employment_status",
    "geographic_region",
    "primary_card_type",
    "utilization_category",
    "clv_segment",
]

# Model features, in order.
FEATURES = [
    "customer_tenure_months",
    "total_spend",
    "avg_transaction_amount",
    "transaction_count",
    "spend_volatility",
    "avg_monthly_spend",
    "transaction_frequency",
    "recency_days",
    "credit_utilization",
    "unique_categories",
    "digital_engagement_score",
    "annual_income",
    "customer_segment_encoded",
    "age_group_encoded",
    "employment_status_encoded",
    "geographic_region_encoded",
    "primary_card_type_encoded",
    "utilization_category_encoded",
    "clv_segment_encoded",
    "spend_trend",
]

MISSING_TEXT = "nan"


def churn_label_column() -> Column:
    """1 when recency_days exceeds 60, else 0 (NULL recency gives 0)."""
    return F.when(F.col("recency_days") > F.lit(config.CHURN_RECENCY_DAYS), 1).otherwise(0).cast("int")


def churn_label(customers_enhanced: DataFrame) -> DataFrame:
    """customer_id, recency_days and the churn label."""
    return customers_enhanced.select("customer_id", "recency_days", churn_label_column().alias("is_churned"))


def utilization_category(customers_enhanced: DataFrame) -> DataFrame:
    """customer_id, credit_utilization and its band."""
    return customers_enhanced.select(
        "customer_id", "credit_utilization", utilization_category_expr("credit_utilization").alias("utilization_category")
    )


def clv_label(bin_col: Column) -> Column:
    # element_at on a literal array returns the last element for a NULL index, so NULL is checked first.
    return F.when(bin_col.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in CLV_LABELS]), bin_col))


def with_clv_segment(customers_enhanced: DataFrame) -> DataFrame:
    """Add clv_segment: global spend quintile, ties together; NULL spend gives NULL."""
    binned = with_quantile_bins(customers_enhanced, "total_spend", len(CLV_LABELS), "_clv_bin")
    return binned.withColumn("clv_segment", clv_label(F.col("_clv_bin"))).drop("_clv_bin")


def clv_quintiles(customers_enhanced: DataFrame) -> DataFrame:
    """customer_id, total_spend and its spend quintile label."""
    return with_clv_segment(customers_enhanced.select("customer_id", "total_spend")).select(
        "customer_id", "total_spend", "clv_segment"
    )


def _text_or_nan(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING_TEXT))


@dataclass
class FeatureState:
    """Fitted feature encoders: sorted labels per categorical column and spend-quintile edges.

    ``clv_edges[b]`` is the largest training spend in quintile ``b + 1``, or
    None when that quintile is empty.
    """

    labels: dict[str, list[str]] = field(default_factory=dict)
    clv_edges: list[float | None] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"labels": self.labels, "clv_edges": self.clv_edges})

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        d = json.loads(text)
        return cls(labels=d["labels"], clv_edges=d["clv_edges"])


def with_category_columns(customers_enhanced: DataFrame) -> DataFrame:
    """Add utilization_category and the globally ranked clv_segment."""
    return with_clv_segment(
        customers_enhanced.withColumn("utilization_category", utilization_category_expr("credit_utilization"))
    )


def fit_feature_state(with_categories: DataFrame) -> FeatureState:
    """Fit code labels (distinct texts in code-point order) and quintile edges.

    Both are small: one entry per distinct category text and five edges.
    The distinct texts come from an aggregate, so no customer rows reach the
    driver.
    """
    distinct = with_categories.select(
        *[F.collect_set(_text_or_nan(c)).alias(c) for c in CATEGORICAL]
    ).collect()[0]
    labels = {c: sorted(distinct[c], key=lambda s: s.encode("utf-8")) for c in CATEGORICAL}
    edge_rows = (
        with_categories.where(F.col("clv_segment").isNotNull())
        .groupBy("clv_segment")
        .agg(F.max("total_spend").alias("edge"))
        .collect()
    )
    by_label = {r["clv_segment"]: float(r["edge"]) for r in edge_rows}
    return FeatureState(labels=labels, clv_edges=[by_label.get(lbl) for lbl in CLV_LABELS])


def _code(col: str, labels: Sequence[str]) -> Column:
    """0-based position of the row's text among ``labels``; an unseen text gets len(labels)."""
    arr = F.array(*[F.lit(x) for x in labels])
    pos = F.array_position(arr, _text_or_nan(col))
    return F.when(pos > 0, pos - 1).otherwise(F.lit(len(labels))).cast("int")


def clv_segment_from_edges(state: FeatureState, spend: Column) -> Column:
    """Quintile label from saved edges: the first non-empty quintile whose edge is at least the spend."""
    expr = None
    for label, edge in zip(CLV_LABELS, state.clv_edges):
        if edge is None:
            continue
        cond = spend <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(None).cast("string")
    return F.when(spend.isNotNull(), expr.otherwise(F.lit(CLV_LABELS[-1])))


def encoded_columns(state: FeatureState) -> dict[str, Column]:
    return {f"{c}_encoded": _code(c, state.labels[c]) for c in CATEGORICAL}


def label_codes(with_categories: DataFrame) -> DataFrame:
    """Each distinct text of each categorical column with its code: ``column``, ``text`` and ``code``.

    Codes are 0-based positions in code-point order. They are numbered across
    all tasks, so a column may have any number of distinct texts.
    """
    pairs = [F.struct(F.lit(c).alias("column"), _text_or_nan(c).alias("text")) for c in CATEGORICAL]
    texts = with_categories.select(F.inline(F.array(*pairs))).distinct()
    return prefix_sum(texts, ["text"], out="code", group_by=["column"])


def label_encode(with_categories: DataFrame) -> DataFrame:
    """customer_id and the seven integer codes, each joined from the column's distinct texts."""
    codes = label_codes(with_categories)
    sizes = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
    out = with_categories.select("customer_id", *[_text_or_nan(c).alias(c) for c in CATEGORICAL])
    for c in CATEGORICAL:
        own = codes.where(F.col("column") == c).select(F.col("text").alias(c), F.col("code").cast("int").alias(f"{c}_encoded"))
        out = out.join(F.broadcast(own) if sizes.get(c, 0) <= BROADCAST_ROWS else own, c)
    return out.select("customer_id", *[f"{c}_encoded" for c in CATEGORICAL])


def spend_trend(transactions: DataFrame) -> DataFrame:
    """Per customer and month: monthly approved spend and its fractional change against three rows earlier.

    A NULL month value is first replaced by the latest earlier non-NULL one;
    a missing, NULL or zero base gives 0. The window is partitioned by
    customer over monthly rows, so a large account is one row per month.
    """
    monthly = (
        approved(transactions)
        .where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(F.sum("transaction_amount").cast("double").alias("monthly_spend"))
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    filled = F.last("monthly_spend", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    monthly = monthly.withColumn("_filled", filled)
    base = F.lag("_filled", 3).over(w)
    trend = F.when(base.isNull() | (base == 0) | F.col("_filled").isNull(), F.lit(0.0)).otherwise(
        F.col("_filled") / base - 1
    )
    return monthly.withColumn("spend_trend", trend).select("customer_id", "month", "monthly_spend", "spend_trend")


def feature_matrix(with_categories: DataFrame, state: FeatureState,
                   exclude_features: Sequence[str] = ()) -> DataFrame:
    """customer_id, the features as doubles (NULL and NaN as 0) and is_churned.

    ``with_categories`` carries utilization_category; clv_segment is taken
    from the saved edges. spend_trend is 0: with one row per customer there
    is no row three months earlier.
    """
    df = with_categories.withColumn("clv_segment", clv_segment_from_edges(state, F.col("total_spend")))
    df = df.withColumns(encoded_columns(state)).withColumn("spend_trend", F.lit(0.0))
    kept = [f for f in FEATURES if f not in set(exclude_features)]
    cols = [F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in kept]
    return df.select("customer_id", *cols, churn_label_column().alias("is_churned"))


def churn_feature_matrix(customers_enhanced: DataFrame, exclude_features: Sequence[str] = ()) -> DataFrame:
    """The twenty churn features and the label, encoders fitted on this input."""
    cats = with_category_columns(customers_enhanced)
    state = fit_feature_state(cats)
    return feature_matrix(cats, state, exclude_features)
