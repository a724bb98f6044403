"""Small distinct counts in the approximate reports are exact, each column by itself."""

from __future__ import annotations
from cardscope.plans import reports


def test_small_counts_are_exact(spark, sf001):
    columns = ["unique_customers", "unique_merchants"]
    exact = {r["merchant_category"]: r for r in reports.merchant_category_share(spark, sf001).collect()}
    found = {r["merchant_category"]: r for r in reports.approx_merchant_category_share(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for category, row in found.items():
        for column in columns:
            near = exact[category][column]
            assert row[column] == near if near < 100 else abs(row[column] - near) <= 0.05 * near
