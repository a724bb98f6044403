"""Fixed bands: open below, closed above; anything outside is NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def right_closed_bands(col, edges: Sequence[float], labels: Sequence[str], top_label: str | None = None) -> Column:
    """Label ``col`` by bands ``(edges[i], edges[i+1]]``.

    Values at or below ``edges[0]`` give NULL. Values above ``edges[-1]``
    give ``top_label`` when one is given, else NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per band")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if top_label is not None:
        expr = expr.when(c > F.lit(edges[-1]), F.lit(top_label))
    return expr


def amount_bucket(col="transaction_amount") -> Column:
    """Transaction size band: Small to Premium; zero, negative or NULL give NULL."""
    return right_closed_bands(
        col,
        [0, 50, 200, 500, 1000],
        ["Small", "Medium", "Large", "Very Large"],
        top_label="Premium",
    )


def utilization_category(col="credit_utilization") -> Column:
    """Credit utilisation band in percent: Low to Very High, Overlimit above 100."""
    return right_closed_bands(
        col,
        [0, 25, 50, 75, 100],
        ["Low", "Medium", "High", "Very High"],
        top_label="Overlimit",
    )


def churn_risk_band(col="churn_probability") -> Column:
    """Churn probability band: (0, 0.3] Low, (0.3, 0.7] Medium, (0.7, 1] High."""
    return right_closed_bands(col, [0.0, 0.3, 0.7, 1.0], ["Low", "Medium", "High"])


def recency_risk_tier(col="days_since") -> Column:
    """Days since the last transaction: above 90 High Risk, above 60 Medium Risk, above 30 Low Risk, else Active."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c > 90, "High Risk")
        .when(c > 60, "Medium Risk")
        .when(c > 30, "Low Risk")
        .otherwise("Active")
    )


def clv_value_tier(col="annual_spend_rate") -> Column:
    """Annual spend rate: at least 50000 High, 20000 Medium, 5000 Low, else Minimal Value (NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c >= 50000, "High Value")
        .when(c >= 20000, "Medium Value")
        .when(c >= 5000, "Low Value")
        .otherwise("Minimal Value")
    )
