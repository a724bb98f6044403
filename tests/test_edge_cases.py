"""Hand-made cases for bands, windows, ties, rounding, division, campaign rules and sort orders."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
import pytest

from cardscope.churn import features as cf
from cardscope.functions.numeric import round_half_even
from cardscope.operators import campaigns as camp
from cardscope.operators import customers as cust
from cardscope.operators import reports as rep
from cardscope.operators import transactions as tx
from cardscope.sources.extract import extract_transactions, extraction_window
from tests.frames import campaigns, customers, money, transactions

AS_OF = date(2025, 6, 30)


def test_amount_bands_are_open_below_closed_above(spark):
    amounts = [-5, 0, 50, 50.01, 200, 500, 1000, 1000.01, None]
    df = transactions(spark, [{"transaction_id": i, "transaction_amount": None if a is None else money(a)}
                              for i, a in enumerate(amounts)])
    got = {r["transaction_id"]: r["amount_bucket"] for r in tx.amount_bucket(df).collect()}
    assert [got[i] for i in range(len(amounts))] == [
        None, None, "Small", "Medium", "Medium", "Large", "Very Large", "Premium", None]


def test_calendar_fields(spark):
    df = transactions(spark, [{"transaction_id": 1, "transaction_date": date(2025, 6, 28)},
                              {"transaction_id": 2, "transaction_date": date(2025, 6, 30)},
                              {"transaction_id": 3}])
    rows = {r["transaction_id"]: r for r in tx.calendar_features(df).collect()}
    assert (rows[1]["transaction_month"], rows[1]["transaction_year"], rows[1]["transaction_quarter"],
            rows[1]["day_of_week"], rows[1]["is_weekend"]) == ("2025-06", 2025, 2, "Saturday", True)
    assert (rows[2]["day_of_week"], rows[2]["is_weekend"]) == ("Monday", False)
    assert rows[3]["transaction_month"] is None and rows[3]["is_weekend"] is None


def test_extract_window_includes_365_days_back_but_not_366(spark):
    df = transactions(spark, [
        {"transaction_id": 1, "transaction_date": AS_OF - timedelta(days=365)},
        {"transaction_id": 2, "transaction_date": AS_OF - timedelta(days=366)},
        {"transaction_id": 3, "transaction_date": AS_OF},
        {"transaction_id": 4, "transaction_date": AS_OF, "transaction_status": "approved"},
        {"transaction_id": 5, "transaction_date": AS_OF, "transaction_status": "APPROVED "},
        {"transaction_id": 6, "transaction_date": AS_OF, "transaction_status": None},
        {"transaction_id": 7, "transaction_date": None},
    ])
    start, end = extraction_window(AS_OF)
    assert sorted(r[0] for r in extract_transactions(df, start, end).select("transaction_id").collect()) == [1, 3]


def test_twelve_months_and_365_days_differ_across_a_leap_day(spark):
    as_of = date(2024, 6, 30)
    df = transactions(spark, [{"transaction_id": 1, "customer_id": 10, "transaction_date": date(2023, 6, 30),
                               "transaction_amount": money(10)}])
    cu = customers(spark, [{"customer_id": 10, "customer_segment": "Corporate"}])
    assert tx.transactions_processed(df, as_of).count() == 0
    assert rep.segment_performance(cu, df, as_of).collect()[0]["customer_count"] == 1


def test_single_transaction_customer_measures(spark):
    df = transactions(spark, [{"transaction_id": 1, "customer_id": 10, "transaction_date": date(2025, 6, 1),
                               "transaction_amount": money(100)}])
    cu = customers(spark, [{"customer_id": 10, "credit_limit": money(1000)}, {"customer_id": 11}])
    rows = {r["customer_id"]: r for r in cust.customers_enhanced(cu, tx.transactions_processed(df, AS_OF), AS_OF).collect()}
    one = rows[10]
    assert one["spend_volatility"] is None and one["days_active"] == 1
    assert one["avg_monthly_spend"] == pytest.approx(3044.0)
    assert one["credit_utilization"] == pytest.approx(304.4)
    assert one["recency_days"] == 29
    none = rows[11]
    assert none["total_spend"] is None and none["transaction_count"] is None and none["recency_days"] is None


def test_recency_tiers_and_churn_label(spark):
    days = [30, 31, 60, 61, 90, 91]
    df = transactions(spark, [{"transaction_id": d, "customer_id": d, "transaction_date": AS_OF - timedelta(days=d),
                               "transaction_amount": money(1)} for d in days])
    cu = customers(spark, [{"customer_id": d} for d in days])
    tiers = {r["customer_id"]: r["churn_risk_category"] for r in rep.churn_risk_customers(cu, df, AS_OF).collect()}
    assert [tiers[d] for d in days] == ["Active", "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk"]
    ce = cust.customers_enhanced(cu, tx.transactions_processed(df, AS_OF), AS_OF)
    labels = {r["customer_id"]: r["is_churned"] for r in cf.churn_label(ce).collect()}
    assert [labels[d] for d in days] == [0, 0, 0, 1, 1, 1]
    order = [r["churn_risk_category"] for r in rep.churn_risk_tiers(df, cu, AS_OF).collect()]
    assert order == ["High Risk", "Medium Risk", "Low Risk", "Active"]


def test_value_tiers_and_customer_joined_on_as_of(spark):
    # 1461 days are exactly four years of 365.25 days, so the annual rate is a quarter of the spend.
    since = AS_OF - timedelta(days=1461)
    rates = {1: "4999.99", 2: "5000", 3: "20000", 4: "50000"}
    rows = [{"transaction_id": k, "customer_id": k, "transaction_date": date(2025, 1, 1),
             "transaction_amount": money(v) * 4} for k, v in rates.items()]
    rows.append({"transaction_id": 9, "customer_id": 9, "transaction_date": date(2025, 1, 1),
                 "transaction_amount": money(10)})
    df = transactions(spark, rows)
    cu = customers(spark, [{"customer_id": k, "customer_since_date": since} for k in rates]
                   + [{"customer_id": 9, "customer_since_date": AS_OF}])
    tiers = {r["clv_segment"]: r["customer_count"] for r in rep.clv_tiers(cu, df, AS_OF).collect()}
    assert tiers == {"Minimal Value": 1, "Low Value": 1, "Medium Value": 1, "High Value": 1}


def test_growth_compares_with_previous_month_present(spark):
    df = transactions(spark, [
        {"transaction_id": 1, "customer_id": 1, "transaction_date": date(2025, 1, 10), "transaction_amount": money(100)},
        {"transaction_id": 2, "customer_id": 1, "transaction_date": date(2025, 3, 10), "transaction_amount": money(150)},
    ])
    rows = rep.monthly_spend_growth(df, AS_OF).collect()
    assert [r["month"] for r in rows] == [date(2025, 3, 1), date(2025, 1, 1)]
    assert rows[0]["spend_growth_pct"] == pytest.approx(50.0) and rows[1]["spend_growth_pct"] is None


def test_campaign_rates_and_division_by_zero(spark):
    rows = [{"campaign_id": 1, "customer_id": i, "response_flag": r, "conversion_flag": c,
             "campaign_cost": money(100), "revenue_generated": money(v)}
            for i, (r, c, v) in enumerate([(1, 1, 250), (1, 0, 0), (0, 0, 0), (0, 0, 0)])]
    rows += [{"campaign_id": 2, "customer_id": 1, "response_flag": 1, "conversion_flag": 0,
              "campaign_cost": money(0), "revenue_generated": money(0)}]
    out = {r["campaign_id"]: r for r in camp.campaign_metrics(campaigns(spark, rows)).collect()}
    one = out[1]
    assert (one["response_rate"], one["conversion_rate"], one["roi"], one["cost_per_acquisition"]) == (50.0, 25.0, 150.0, 100.0)
    assert out[2]["roi"] is None and out[2]["cost_per_acquisition"] is None


def test_campaign_cost_comes_from_lowest_customer_id(spark):
    rows = [
        {"campaign_id": 1, "customer_id": None, "campaign_cost": money(1)},
        {"campaign_id": 1, "customer_id": 7, "campaign_cost": money(125)},
        {"campaign_id": 1, "customer_id": 7, "campaign_cost": money(100)},
        {"campaign_id": 1, "customer_id": 5, "campaign_cost": None},
        {"campaign_id": 1, "customer_id": 9, "campaign_cost": money(50)},
        {"campaign_id": 2, "customer_id": None, "campaign_cost": money(80)},
        {"campaign_id": 3, "customer_id": 3, "campaign_cost": None},
        {"campaign_id": 4, "campaign_name": None, "customer_id": 1, "campaign_cost": money(9)},
    ]
    out = {r["campaign_id"]: r["campaign_cost"] for r in camp.campaign_rollup(campaigns(spark, rows)).collect()}
    assert out == {1: 100.0, 2: 80.0, 3: None}


def test_trailing_space_name_forms_its_own_campaign_row(spark):
    rows = [{"campaign_id": 1, "customer_id": 1, "campaign_name": "Spring"},
            {"campaign_id": 1, "customer_id": 2, "campaign_name": "Spring "}]
    assert camp.campaign_rollup(campaigns(spark, rows)).count() == 2


def test_campaign_cost_holds_for_extreme_ids_and_costs_without_sorting(spark):
    rows = [{"campaign_id": 1, "customer_id": i, "campaign_cost": money(c)}
            for i, c in [(2**63 - 1, 1), (-(2**63), -12.5), (-(2**63), 3), (0, -99)]]
    rows += [{"campaign_id": 2, "customer_id": i, "campaign_cost": c}
             for i, c in [(2**63 - 1, money("-9999999999999999.99")), (5, None), (None, money(-1))]]
    rows += [{"campaign_id": 3, "customer_id": None, "campaign_cost": money(c)} for c in (7, 4)]
    rollup = camp.campaign_rollup(campaigns(spark, rows))
    assert {r["campaign_id"]: r["campaign_cost"] for r in rollup.collect()} == {1: -12.5, 2: -9999999999999999.99, 3: 4.0}
    assert "Sort" not in rollup._jdf.queryExecution().executedPlan().toString()


def test_spend_trend_forward_fills_then_compares_three_rows_back(spark):
    spends = [1, 2, 3, 4, 8]
    rows = [{"transaction_id": i, "customer_id": 1, "transaction_date": date(2025, i + 1, 5),
             "transaction_amount": money(s)} for i, s in enumerate(spends)]
    got = [r["spend_trend"] for r in cf.spend_trend(transactions(spark, rows)).orderBy("month").collect()]
    assert got == pytest.approx([0, 0, 0, 3, 3])
    gap = [{"transaction_id": 1, "customer_id": 1, "transaction_date": date(2025, 1, 5), "transaction_amount": money(2)},
           {"transaction_id": 2, "customer_id": 1, "transaction_date": date(2025, 2, 5), "transaction_amount": None},
           {"transaction_id": 3, "customer_id": 1, "transaction_date": date(2025, 3, 5), "transaction_amount": money(3)},
           {"transaction_id": 4, "customer_id": 1, "transaction_date": date(2025, 4, 5), "transaction_amount": money(4)},
           {"transaction_id": 5, "customer_id": 1, "transaction_date": date(2025, 5, 5), "transaction_amount": money(5)}]
    rows = cf.spend_trend(transactions(spark, gap)).orderBy("month").collect()
    assert rows[1]["monthly_spend"] is None
    # Row 5 compares 5 with the filled value of row 2 (2).
    assert [r["spend_trend"] for r in rows] == pytest.approx([0, 0, 0, 1.0, 1.5])


def test_rounding_is_half_even_after_scaling(spark):
    values = [1.015, 2.675, 0.125, -1.005, 12345.675, 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got[:4] == [1.01, 2.68, 0.12, -1.0]
    assert got == pd.Series(values).round(2).tolist()


def test_top_campaigns_order_and_nulls_last(spark):
    summary = spark.createDataFrame(
        [(i, "C", "T", "E", 1.0, 1.0, r) for i, r in enumerate([None, 5.0, 7.0, 5.0])],
        "campaign_id long, campaign_name string, campaign_type string, channel string, response_rate double, "
        "conversion_rate double, roi double")
    assert [r["campaign_id"] for r in camp.top_campaigns(summary).collect()] == [2, 1, 3, 0]


def test_campaign_lift_windows_duplicates_and_population(spark):
    start = date(2025, 3, 1)
    late = date(2025, 6, 20)
    cmp = campaigns(spark, [
        {"campaign_id": 1, "customer_id": 1, "start_date": start},
        {"campaign_id": 1, "customer_id": 1, "start_date": start},  # contacted twice: counts once
        {"campaign_id": 1, "customer_id": 2, "start_date": start},  # contacted, no spend in the window
        {"campaign_id": 1, "customer_id": 9, "start_date": start},  # inactive: outside both groups
        {"campaign_id": 1, "customer_id": None, "start_date": start},
        {"campaign_id": 2, "customer_id": 3, "start_date": late},  # window cut at the report date
        {"campaign_id": 3, "customer_id": 1, "start_date": date(2025, 7, 1)},  # starts after the report date
    ])
    cust_df = customers(spark, [{"customer_id": i} for i in (1, 2, 3, 4)] + [{"customer_id": 9, "status": "CLOSED"}])
    d89 = start + timedelta(days=89)
    tx_df = transactions(spark, [
        {"transaction_id": 1, "customer_id": 1, "transaction_date": start, "transaction_amount": money(100)},
        {"transaction_id": 2, "customer_id": 1, "transaction_date": d89, "transaction_amount": money(50)},
        {"transaction_id": 3, "customer_id": 1, "transaction_date": d89 + timedelta(days=1), "transaction_amount": money(999)},
        {"transaction_id": 4, "customer_id": 1, "transaction_date": start, "transaction_amount": money(7),
         "transaction_status": "DECLINED"},
        {"transaction_id": 5, "customer_id": 3, "transaction_date": start, "transaction_amount": money(30)},
        {"transaction_id": 6, "customer_id": 3, "transaction_date": AS_OF, "transaction_amount": money(20)},
        {"transaction_id": 7, "customer_id": 4, "transaction_date": start, "transaction_amount": None},
        {"transaction_id": 8, "customer_id": 4, "transaction_date": late, "transaction_amount": money(-10)},
        {"transaction_id": 9, "customer_id": 9, "transaction_date": start, "transaction_amount": money(500)},
        {"transaction_id": 10, "customer_id": None, "transaction_date": start, "transaction_amount": money(40)},
    ])
    rows = {r["campaign_id"]: r for r in camp.campaign_customer_lift(cmp, cust_df, tx_df, AS_OF).collect()}
    assert sorted(rows) == [1, 2]

    one = rows[1]
    assert (one["window_end"], one["contacted_customers"], one["other_customers"]) == (d89, 2, 2)
    assert one["contacted_spend"] == 150.0 and one["contacted_spend_per_customer"] == 75.0
    # only customer 3's 30 on the start day lies in the window; 4's NULL amount adds nothing
    assert one["other_spend"] == 30.0 and one["other_spend_per_customer"] == 15.0
    assert one["spend_lift_pct"] == pytest.approx(400.0)

    two = rows[2]
    assert (two["window_end"], two["contacted_customers"], two["other_customers"]) == (AS_OF, 1, 3)
    assert two["contacted_spend"] == 20.0
    assert two["other_spend"] == pytest.approx(-10.0)
    assert two["spend_lift_pct"] == pytest.approx(20.0 / (-10.0 / 3) * 100 - 100)


def test_monthly_category_spend_shares_sum_to_100_per_month(spark):
    tx_df = transactions(spark, [
        {"transaction_id": 1, "customer_id": 1, "transaction_date": date(2025, 6, 1), "merchant_category": "A",
         "transaction_amount": money(30)},
        {"transaction_id": 2, "customer_id": 1, "transaction_date": date(2025, 6, 2), "merchant_category": "A",
         "transaction_amount": money(10)},
        {"transaction_id": 3, "customer_id": 2, "transaction_date": date(2025, 6, 3), "merchant_category": None,
         "transaction_amount": money(60)},
        {"transaction_id": 4, "customer_id": 2, "transaction_date": date(2025, 5, 31), "merchant_category": "A",
         "transaction_amount": money(5)},
        {"transaction_id": 5, "customer_id": 3, "transaction_date": date(2024, 6, 29), "merchant_category": "A",
         "transaction_amount": money(5)},
    ])
    rows = [r.asDict() for r in rep.monthly_category_spend(tx_df, AS_OF).collect()]
    assert [(r["month"], r["merchant_category"]) for r in rows] == [
        (date(2025, 6, 1), None), (date(2025, 6, 1), "A"), (date(2025, 5, 1), "A")]
    assert [r["spend_share_pct"] for r in rows] == [60.0, 40.0, 100.0]
    assert [r["unique_customers"] for r in rows] == [1, 1, 1]
    assert rows[1]["transaction_count"] == 2 and rows[1]["avg_transaction_amount"] == 20.0
