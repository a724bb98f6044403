"""Month-end history equals the customer table of each date; later rows change no churn warning."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardscope import schemas
from cardscope.operators import history
from cardscope.operators.history import MEASURES, month_ends
from cardscope.plans import early_warning, processing
from cardscope.sources import table_store


def test_month_ends_go_back_from_the_date():
    assert month_ends(date(2024, 3, 31), 3) == [date(2024, 3, 31), date(2024, 2, 29), date(2024, 1, 31)]
    assert month_ends(date(2024, 1, 30), 2) == [date(2023, 12, 31), date(2023, 11, 30)]


def test_history_equals_the_customer_table_of_each_date(spark, odd_dir, out_dir):
    found = early_warning.customer_feature_history(spark, odd_dir, output_dir=out_dir)
    assert found.columns == ["snapshot_date", "customer_id", *MEASURES]
    rows = {(r["snapshot_date"], r["customer_id"]): r for r in found.collect()}
    dates = month_ends(date(2025, 6, 30), 24)
    assert {x for x, _ in rows} == set(dates) and found.count() == len(rows)
    for as_of in (dates[0], dates[7], dates[16], dates[23]):  # one of them in a leap year
        expected = processing.customers_enhanced(spark, odd_dir, as_of).collect()
        assert len(expected) == sum(x == as_of for x, _ in rows)
        for r in expected:
            own = rows[as_of, r["customer_id"]]
            for name in MEASURES:
                a, b = own[name], r[name]
                assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=0.00501)), (as_of, name, a, b)


def test_rows_of_each_date_are_not_shuffled(spark):
    customers, transactions = (spark.createDataFrame([], schemas.SOURCE_SCHEMAS[x]) for x in ("customer_master", "card_transactions"))
    rows = history.customer_feature_history(customers, transactions, month_ends(date(2025, 6, 30), 3))
    lapsed = history.transacted_within(transactions, month_ends(date(2025, 4, 30), 3), 60)
    for found in (rows, lapsed):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(customer_id" in plan and "hashpartitioning(snapshot_date" not in plan


def test_measures_gather_no_sets_of_categories(spark):
    customers, transactions = (spark.createDataFrame([], schemas.SOURCE_SCHEMAS[x]) for x in ("customer_master", "card_transactions"))
    rows = history.customer_feature_history(customers, transactions, month_ends(date(2025, 6, 30), 3))
    assert "collect_set" not in rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def warned(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warned"))
    return early_warning.churn_early_warning(spark, f"{data_root}/sf0.1", output_dir=root).toPandas(), root


def test_warning_tells_who_stops_spending(spark, data_root, warned):
    found, root = warned
    assert set(found["snapshot_date"]) == {date(2025, 4, 30)} and found["probability"].between(0, 1).all() and found["customer_id"].is_unique
    counted = processing.customers_enhanced(spark, f"{data_root}/sf0.1", date(2025, 4, 30)).where("recency_days <= 60")
    tx = spark.read.parquet(f"{data_root}/sf0.1/card_transactions.parquet")
    later = tx.where("transaction_status = 'APPROVED' AND transaction_date BETWEEN '2025-05-01' AND '2025-06-29'").select("customer_id").distinct()
    lapsed = {r[0] for r in counted.join(later, "customer_id", "left_anti").select("customer_id").collect()}
    assert len(found) == counted.count() > 1000 and set(found.loc[found["lapsed"] == 1, "customer_id"]) == lapsed
    ranks = found["probability"].rank()
    ones = found["lapsed"] == 1
    area = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert area >= 0.65, area
    stored = table_store.read_table(spark, root, early_warning.WARNINGS, date(2025, 6, 30))
    assert stored.count() == processing.customers_enhanced(spark, f"{data_root}/sf0.1").where("recency_days <= 60").count()


def test_later_transactions_change_no_probability(spark, data_root, warned, out_dir):
    source = f"{data_root}/sf0.1"
    spark.read.parquet(f"{source}/customer_master.parquet").write.parquet(f"{out_dir}/customer_master.parquet")
    tx = spark.read.parquet(f"{source}/card_transactions.parquet")
    tx.where(F.col("transaction_date") <= "2025-04-30").write.parquet(f"{out_dir}/card_transactions.parquet")
    found = early_warning.churn_early_warning(spark, out_dir, output_dir=out_dir).toPandas().set_index("customer_id")
    before = warned[0].set_index("customer_id")["probability"]
    assert (found["lapsed"] == 1).all() and abs(found["probability"] - before).max() < 1e-6
