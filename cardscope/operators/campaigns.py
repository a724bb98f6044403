"""Campaign rollups, return metrics and the dashboard's campaign views."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscope import config, schemas
from cardscope.functions.numeric import round_half_even, safe_divide
from cardscope.session import checkpoint_dir
from cardscope.sources.extract import extract_campaigns

CAMPAIGN_KEYS = ["campaign_id", "campaign_name", "campaign_type", "channel"]


# Any cost in cents, shifted by half of this, lies between 0 and this.
_COST_SPAN = Decimal(2 * 10**18)


def lowest_customer_cost() -> dict[str, Column]:
    """Aggregates from which :func:`campaign_cost` reads the cost of the lowest customer_id.

    Id and cost are packed into one decimal, ordered by id and then cost. Unlike the
    minimum of a struct, that of a decimal can be kept in a hash aggregate, so no
    group is sorted. Rows without an id have a minimum of their own. Both
    minima can be merged by taking minima again.
    """
    cost = F.col("campaign_cost").cast("decimal(18,2)")
    cents = (cost * 100).cast("decimal(19,0)") + F.lit(_COST_SPAN / 2)
    packed = F.col("customer_id").cast("decimal(19,0)") * F.lit(_COST_SPAN) + cents
    return {
        "cost_by_id": F.min(packed.cast("decimal(38,0)")),
        "cost_without_id": F.min(F.when(F.col("customer_id").isNull(), cost)),
    }


def campaign_cost() -> Column:
    """Cost on the row with the lowest customer_id (NULL ids last), lowest cost on a tie."""
    cents = (F.pmod("cost_by_id", F.lit(_COST_SPAN)) - F.lit(_COST_SPAN / 2)).cast("decimal(19,0)")
    return F.coalesce((cents * F.lit(Decimal("0.01"))).cast("decimal(18,2)"), F.col("cost_without_id"))


def campaign_rollup(contacts: DataFrame) -> DataFrame:
    """Per (campaign_id, campaign_name, campaign_type, channel): contacts, flags, one cost, revenue."""
    keyed = contacts.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull()
                           & F.col("campaign_type").isNotNull() & F.col("channel").isNotNull())
    agg = keyed.groupBy(*CAMPAIGN_KEYS).agg(
        F.count("customer_id").alias("total_customers"),
        F.coalesce(F.sum("response_flag"), F.lit(0)).cast("long").alias("responses"),
        F.coalesce(F.sum("conversion_flag"), F.lit(0)).cast("long").alias("conversions"),
        *[x.alias(name) for name, x in lowest_customer_cost().items()],
        F.coalesce(F.sum("revenue_generated"), F.lit(0)).cast("double").alias("revenue"),
    )
    return agg.select(*CAMPAIGN_KEYS, "total_customers", "responses", "conversions",
                      campaign_cost().cast("double").alias("campaign_cost"), "revenue")


def with_campaign_rates(rollup: DataFrame) -> DataFrame:
    """Add response_rate, conversion_rate, roi and cost_per_acquisition, rounded to 2 places."""
    return rollup.withColumns(
        {
            "response_rate": round_half_even(safe_divide("responses", "total_customers") * F.lit(100.0)),
            "conversion_rate": round_half_even(safe_divide("conversions", "total_customers") * F.lit(100.0)),
            "roi": round_half_even(
                safe_divide(F.col("revenue") - F.col("campaign_cost"), F.col("campaign_cost")) * F.lit(100.0)
            ),
            "cost_per_acquisition": round_half_even(safe_divide("campaign_cost", "conversions")),
        }
    )


def campaign_metrics(contacts: DataFrame) -> DataFrame:
    """Campaign rollup over the given contacts with its four rates."""
    return schemas.conform(with_campaign_rates(campaign_rollup(contacts)), schemas.CAMPAIGNS_SUMMARY)


def campaigns_summary(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Campaign metrics over contacts of campaigns started in the last 12 months."""
    return campaign_metrics(extract_campaigns(campaigns, as_of))


def _mean_of_rounded(col: str) -> Column:
    """Mean of a value already rounded to 2 places, summed exactly as a decimal."""
    c = F.col(col)
    return safe_divide(F.sum(c.cast("decimal(38,2)")), F.count(c))


def campaign_kpis(summary: DataFrame) -> DataFrame:
    """Unweighted means of response rate, conversion rate and ROI over campaign rows."""
    return summary.agg(
        _mean_of_rounded("response_rate").alias("avg_response_rate"),
        _mean_of_rounded("conversion_rate").alias("avg_conversion_rate"),
        _mean_of_rounded("roi").alias("avg_roi"),
    )


def _means_by(summary: DataFrame, key: str) -> DataFrame:
    return summary.groupBy(key).agg(
        _mean_of_rounded("response_rate").alias("response_rate"),
        _mean_of_rounded("conversion_rate").alias("conversion_rate"),
        _mean_of_rounded("roi").alias("roi"),
    )


def campaign_type_performance(summary: DataFrame) -> DataFrame:
    """Mean rates and ROI per campaign type."""
    return _means_by(summary, "campaign_type")


def channel_effectiveness(summary: DataFrame) -> DataFrame:
    """Mean rates and ROI per contact channel."""
    return _means_by(summary, "channel")


def top_campaigns(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest ROI (NULL last, ties by the campaign key)."""
    order = [F.col("roi").desc_nulls_last()] + [F.col(c).asc() for c in CAMPAIGN_KEYS]
    return summary.orderBy(*order).limit(k).select(
        *CAMPAIGN_KEYS, "response_rate", "conversion_rate", "roi"
    )


# Days after a campaign's start (its start day included) over which spend is compared.
LIFT_WINDOW_DAYS = 90


def _campaign_windows(contacts: DataFrame, as_of: date) -> DataFrame:
    """One row per campaign started by ``as_of``: start, type and the last day of its spend window."""
    started = contacts.where(F.col("campaign_id").isNotNull() & (F.col("start_date") <= F.lit(as_of)))
    return (
        started.groupBy("campaign_id")
        .agg(F.min("start_date").alias("start_date"), F.min("campaign_type").alias("campaign_type"))
        .withColumn("window_end", F.least(F.date_add("start_date", LIFT_WINDOW_DAYS - 1), F.lit(as_of)))
    )


def campaign_customer_lift(contacts: DataFrame, customers: DataFrame, transactions: DataFrame,
                           as_of: date) -> DataFrame:
    """Approved spend of contacted versus other active customers in the 90 days after each campaign start.

    Both groups are drawn from the active customers; a customer contacted
    twice by a campaign counts once, and a customer without spend in the
    window counts with zero. Spend is first summed per customer and day, so
    an account with a large share of all rows costs at most one row per day.
    Those sums are stored once, from the earliest campaign start on, as both
    groups need them.
    Contacted spend joins contacts to those daily sums on ``customer_id``
    with the window as a join condition. Spend of all active customers
    comes from one total per day, equi-joined to each campaign's window days
    (at most 90 per campaign), so no side of any join is a product of the
    campaigns with the customers. Other customers' spend is the difference.
    """
    population = customers.where(F.col("status") == F.lit(config.ACTIVE)).select("customer_id")
    checkpoint_dir(contacts.sparkSession)
    windows = _campaign_windows(contacts, as_of).checkpoint()
    earliest = windows.agg(F.min("start_date")).first()[0] or as_of

    contacted = (
        contacts.where(F.col("campaign_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("campaign_id", "customer_id")
        .join(population, "customer_id", "left_semi")
        .dropDuplicates(["campaign_id", "customer_id"])
        .join(windows.select("campaign_id", "start_date", "window_end"), "campaign_id")
    )
    daily = (
        transactions.where(
            (F.col("transaction_status") == F.lit(config.APPROVED))
            & F.col("transaction_date").between(F.lit(earliest), F.lit(as_of))
            & F.col("customer_id").isNotNull()
        )
        .join(population, "customer_id", "left_semi")
        .groupBy("customer_id", "transaction_date")
        .agg(F.sum("transaction_amount").alias("day_sum"))
    ).checkpoint()

    contacted_counts = contacted.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("contacted_customers"))
    in_window = (F.col("transaction_date") >= F.col("start_date")) & (F.col("transaction_date") <= F.col("window_end"))
    contacted_spend = (
        contacted.join(daily, "customer_id").where(in_window)
        .groupBy("campaign_id").agg(F.sum("day_sum").alias("_contacted_sum"))
    )

    day_totals = daily.groupBy("transaction_date").agg(F.sum("day_sum").alias("day_total"))
    campaign_days = windows.select(
        "campaign_id", F.explode(F.sequence("start_date", "window_end")).alias("transaction_date")
    )
    population_spend = (
        campaign_days.join(day_totals, "transaction_date")
        .groupBy("campaign_id").agg(F.sum("day_total").alias("_population_sum"))
    )

    population_count = population.agg(F.count(F.lit(1))).scalar()
    zero = F.lit(0).cast("decimal(38,2)")
    joined = (
        windows.join(contacted_counts, "campaign_id", "left")
        .join(contacted_spend, "campaign_id", "left")
        .join(population_spend, "campaign_id", "left")
        .withColumns({
            "contacted_customers": F.coalesce(F.col("contacted_customers"), F.lit(0)).cast("long"),
            "_contacted_sum": F.coalesce(F.col("_contacted_sum"), zero),
            "_population_sum": F.coalesce(F.col("_population_sum"), zero),
        })
        .withColumn("other_customers", population_count - F.col("contacted_customers"))
        .withColumn("_other_sum", F.col("_population_sum") - F.col("_contacted_sum"))
        .withColumn("contacted_spend_per_customer", safe_divide("_contacted_sum", "contacted_customers"))
        .withColumn("other_spend_per_customer", safe_divide("_other_sum", "other_customers"))
    )
    lift = safe_divide("contacted_spend_per_customer", "other_spend_per_customer") * F.lit(100.0) - F.lit(100.0)
    return joined.select(
        "campaign_id",
        "campaign_type",
        "start_date",
        "window_end",
        "contacted_customers",
        F.col("_contacted_sum").cast("double").alias("contacted_spend"),
        "contacted_spend_per_customer",
        "other_customers",
        F.col("_other_sum").cast("double").alias("other_spend"),
        "other_spend_per_customer",
        lift.alias("spend_lift_pct"),
    ).orderBy(F.col("start_date").desc(), F.col("campaign_id"))
