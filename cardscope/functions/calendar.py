"""Calendar fields and look-back windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col) -> Column:
    """First day of the date's month, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def months_back(as_of: date, months: int) -> Column:
    """``as_of`` minus whole calendar months, the day clipped to the month's end."""
    return F.add_months(F.lit(as_of), -months)


def calendar_columns(col="transaction_date") -> dict[str, Column]:
    """Month text, year, quarter, full day name and weekend flag of a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "transaction_month": F.date_format(c, "yyyy-MM"),
        "transaction_year": F.year(c),
        "transaction_quarter": F.quarter(c),
        "day_of_week": F.date_format(c, "EEEE"),
        # weekday(): Monday = 0 ... Sunday = 6
        "is_weekend": F.weekday(c) >= 5,
    }
