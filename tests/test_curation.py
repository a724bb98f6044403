"""Cleaned transactions: no id lost, uniform spellings, and nothing left to clean."""

from __future__ import annotations

from datetime import date

from cardscope.operators import curation
from tests.frames import customers, money, transactions


def test_spellings_and_reasons(spark, out_dir):
    good = {"customer_id": 1, "transaction_date": date(2025, 1, 1), "transaction_amount": money(5)}
    spelled = ["Fuel", "FUEL ", " FUEL", "fuel", "Été", "ÉTÉ", "  ", None]
    rows = [{**good, "transaction_id": i, "merchant_category": x, "transaction_status": " approved", "country_code": "us "} for i, x in enumerate(spelled)]
    rows += [rows[1], {"transaction_id": 50}, {**good, "transaction_id": 51, "customer_id": 9, "transaction_amount": None}]
    found = curation.with_reasons(transactions(spark, rows), customers(spark, [{"customer_id": 1, "status": "CLOSED"}]))
    reasons = {r["transaction_id"]: r["reasons"] for r in found.collect()}
    assert reasons[50] == ["customer_id is missing", "transaction_date is missing", "transaction_amount is missing"]
    assert reasons[51] == ["transaction_amount is missing", "customer_id is unknown"] and len(reasons) == 10
    clean = {r["transaction_id"]: r for r in curation.uniform(found.where("size(reasons) = 0")).collect()}
    assert [clean[i]["merchant_category"] for i in range(8)] == ["FUEL"] * 4 + ["ÉTÉ"] * 2 + [None, None]
    assert {(r["transaction_status"], r["country_code"]) for r in clean.values()} == {("APPROVED", "US")}
