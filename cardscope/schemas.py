"""Declared schemas of the source and processed tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CARD_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("card_number_hash", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_amount", MONEY),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("authorization_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("created_timestamp", T.TimestampNTZType()),
        T.StructField("transaction_status", T.StringType()),
    ]
)

CUSTOMER_MASTER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_since_date", T.DateType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("annual_income", MONEY),
        T.StructField("credit_limit", MONEY),
        T.StructField("age_group", T.StringType()),
        T.StructField("employment_status", T.StringType()),
        T.StructField("geographic_region", T.StringType()),
        T.StructField("primary_card_type", T.StringType()),
        T.StructField("digital_engagement_score", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

MARKETING_CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("response_flag", T.IntegerType()),
        T.StructField("conversion_flag", T.IntegerType()),
        T.StructField("campaign_cost", MONEY),
        T.StructField("revenue_generated", MONEY),
    ]
)

SOURCE_SCHEMAS = {
    "card_transactions": CARD_TRANSACTIONS,
    "customer_master": CUSTOMER_MASTER,
    "marketing_campaigns": MARKETING_CAMPAIGNS,
}

# Columns the processing extract keeps from card_transactions.
EXTRACT_TRANSACTION_COLUMNS = [f.name for f in CARD_TRANSACTIONS.fields if f.name != "transaction_status"]

# Columns the customer extract keeps from customer_master.
EXTRACT_CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_MASTER.fields if f.name != "status"]

TRANSACTIONS_PROCESSED = T.StructType(
    [f for f in CARD_TRANSACTIONS.fields if f.name != "transaction_status"]
    + [
        T.StructField("transaction_month", T.StringType()),
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("transaction_quarter", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("amount_bucket", T.StringType()),
    ]
)

CUSTOMERS_ENHANCED = T.StructType(
    [f for f in CUSTOMER_MASTER.fields if f.name != "status"]
    + [
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("avg_transaction_amount", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("spend_volatility", T.DoubleType()),
        T.StructField("first_transaction", T.DateType()),
        T.StructField("last_transaction", T.DateType()),
        T.StructField("unique_categories", T.LongType()),
        T.StructField("days_active", T.IntegerType()),
        T.StructField("avg_monthly_spend", T.DoubleType()),
        T.StructField("transaction_frequency", T.DoubleType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("credit_utilization", T.DoubleType()),
        T.StructField("customer_tenure_months", T.DoubleType()),
    ]
)

CAMPAIGNS_SUMMARY = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("responses", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("campaign_cost", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("response_rate", T.DoubleType()),
        T.StructField("conversion_rate", T.DoubleType()),
        T.StructField("roi", T.DoubleType()),
        T.StructField("cost_per_acquisition", T.DoubleType()),
    ]
)

PROCESSED_SCHEMAS = {
    "transactions_processed": TRANSACTIONS_PROCESSED,
    "customers_enhanced": CUSTOMERS_ENHANCED,
    "campaigns_summary": CAMPAIGNS_SUMMARY,
}


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns in order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
