"""Default parameters shared by the jobs."""

from datetime import date

# Report date of the programme's current data: activity runs to 2025-06-30.
DEFAULT_AS_OF = date(2025, 6, 30)

# Look-back of the processing extract, in days, both ends included.
EXTRACT_WINDOW_DAYS = 365

# Look-back of the 12-month portfolio reports and campaign extract, in calendar months.
REPORT_WINDOW_MONTHS = 12

# Look-back of the monthly growth report, in calendar months.
GROWTH_WINDOW_MONTHS = 24

# Days in an average month and year, used to turn day counts into months and years.
DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25

# Status values that count; comparison is exact (case and spaces count).
APPROVED = "APPROVED"
ACTIVE = "ACTIVE"

# Recency above this many days labels a customer as churned.
CHURN_RECENCY_DAYS = 60
