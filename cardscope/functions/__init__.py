"""Column expressions used by the operators; all are Spark built-ins."""

from cardscope.functions.numeric import nan_to_null, round_half_even, safe_divide, to_double
from cardscope.functions.bands import (
    amount_bucket,
    churn_risk_band,
    clv_value_tier,
    recency_risk_tier,
    utilization_category,
)
from cardscope.functions.calendar import (
    calendar_columns,
    months_back,
    month_start,
)

__all__ = [
    "nan_to_null",
    "round_half_even",
    "safe_divide",
    "to_double",
    "amount_bucket",
    "churn_risk_band",
    "clv_value_tier",
    "recency_risk_tier",
    "utilization_category",
    "calendar_columns",
    "months_back",
    "month_start",
]
