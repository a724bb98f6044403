"""Builders of small source tables for hand-made cases; unspecified columns are NULL."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from cardscope import schemas


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        out.append(tuple(r.get(n) for n in names))
    return out


def transactions(spark, rows):
    defaults = {"transaction_status": "APPROVED"}
    return spark.createDataFrame(_rows(schemas.CARD_TRANSACTIONS, [{**defaults, **r} for r in rows]),
                                 schemas.CARD_TRANSACTIONS)


def customers(spark, rows):
    defaults = {"status": "ACTIVE", "customer_since_date": date(2020, 1, 1), "credit_limit": Decimal("1000.00")}
    return spark.createDataFrame(_rows(schemas.CUSTOMER_MASTER, [{**defaults, **r} for r in rows]),
                                 schemas.CUSTOMER_MASTER)


def campaigns(spark, rows):
    defaults = {"campaign_name": "C", "campaign_type": "Cashback", "channel": "Email", "start_date": date(2025, 6, 1)}
    return spark.createDataFrame(_rows(schemas.MARKETING_CAMPAIGNS, [{**defaults, **r} for r in rows]),
                                 schemas.MARKETING_CAMPAIGNS)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def ts(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, 12, 0, 0)
