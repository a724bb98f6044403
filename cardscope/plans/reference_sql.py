"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant is one statement over the source tables registered as views
``card_transactions``, ``customer_master`` and ``marketing_campaigns``,
for the default report date 2025-06-30. Arithmetic follows the same
operation order as the Spark code: money is summed as decimals and divided
as doubles, and rounding is half to even after scaling.
"""

AS_OF = "DATE '2025-06-30'"


def _r(expr: str, places: int = 2) -> str:
    scale = 10**places
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale}, 0) / {scale})"


def _div(num: str, den: str) -> str:
    return f"(CAST(({num}) AS DOUBLE) / NULLIF(CAST(({den}) AS DOUBLE), 0))"


APPROVED = "transaction_status = 'APPROVED'"
SINCE_12M = f"transaction_date >= CAST({AS_OF} - INTERVAL 12 MONTH AS DATE)"
SINCE_24M = f"transaction_date >= CAST({AS_OF} - INTERVAL 24 MONTH AS DATE)"
IN_WINDOW = f"transaction_date BETWEEN {AS_OF} - 365 AND {AS_OF}"

AMOUNT_BUCKET = """CASE WHEN transaction_amount > 0 AND transaction_amount <= 50 THEN 'Small'
    WHEN transaction_amount > 50 AND transaction_amount <= 200 THEN 'Medium'
    WHEN transaction_amount > 200 AND transaction_amount <= 500 THEN 'Large'
    WHEN transaction_amount > 500 AND transaction_amount <= 1000 THEN 'Very Large'
    WHEN transaction_amount > 1000 THEN 'Premium' END"""

CALENDAR = """strftime(transaction_date, '%Y-%m') AS transaction_month,
    CAST(year(transaction_date) AS INTEGER) AS transaction_year,
    CAST(quarter(transaction_date) AS INTEGER) AS transaction_quarter,
    dayname(transaction_date) AS day_of_week,
    isodow(transaction_date) >= 6 AS is_weekend"""

TX_COLUMNS = """transaction_id, card_number_hash, customer_id, transaction_date, transaction_amount,
    merchant_category, merchant_name, transaction_type, authorization_code, country_code, city, created_timestamp"""

CUSTOMER_COLUMNS = """customer_id, customer_since_date, customer_segment, annual_income, credit_limit, age_group,
    employment_status, geographic_region, primary_card_type"""

# --- processed tables -------------------------------------------------------

TRANSACTIONS_PROCESSED = f"""
SELECT {TX_COLUMNS},
    {CALENDAR},
    {AMOUNT_BUCKET} AS amount_bucket
FROM card_transactions
WHERE {APPROVED} AND {IN_WINDOW}
"""

CALENDAR_FEATURES = f"""
SELECT transaction_id, transaction_date, {CALENDAR}
FROM card_transactions
"""

AMOUNT_BUCKETS = f"""
SELECT transaction_id, transaction_amount, {AMOUNT_BUCKET} AS amount_bucket
FROM card_transactions
"""

EXTRACTED_TRANSACTIONS = f"""
SELECT {TX_COLUMNS} FROM card_transactions WHERE {APPROVED} AND {IN_WINDOW}
"""

EXTRACTED_CUSTOMERS = f"""
SELECT {CUSTOMER_COLUMNS},
    CASE WHEN isnan(digital_engagement_score) THEN NULL ELSE digital_engagement_score END AS digital_engagement_score
FROM customer_master WHERE status = 'ACTIVE'
"""

EXTRACTED_CAMPAIGNS = f"""
SELECT * FROM marketing_campaigns WHERE start_date >= CAST({AS_OF} - INTERVAL 12 MONTH AS DATE)
"""

_SPEND_METRICS_CTE = f"""
metrics AS (
    SELECT customer_id,
        {_r("COALESCE(SUM(transaction_amount), 0)")} AS total_spend,
        {_r(_div("SUM(transaction_amount)", "COUNT(transaction_amount)"))} AS avg_transaction_amount,
        COUNT(transaction_amount) AS transaction_count,
        {_r("STDDEV_SAMP(CAST(transaction_amount AS DOUBLE))")} AS spend_volatility,
        MIN(transaction_date) AS first_transaction,
        MAX(transaction_date) AS last_transaction,
        COUNT(DISTINCT merchant_category) AS unique_categories
    FROM card_transactions
    WHERE {APPROVED} AND {IN_WINDOW} AND customer_id IS NOT NULL
    GROUP BY customer_id
)"""

_ACTIVITY_CTE = f"""{_SPEND_METRICS_CTE},
rates AS (
    SELECT *,
        CAST(date_diff('day', first_transaction, last_transaction) + 1 AS INTEGER) AS days_active,
        total_spend / NULLIF((date_diff('day', first_transaction, last_transaction) + 1) / 30.44::DOUBLE, 0)
            AS avg_monthly_spend,
        {_div("transaction_count", "date_diff('day', first_transaction, last_transaction) + 1")} * 30.44::DOUBLE
            AS transaction_frequency,
        CAST(date_diff('day', last_transaction, {AS_OF}) AS INTEGER) AS recency_days
    FROM metrics
)"""

CUSTOMER_SPEND_METRICS = f"""
WITH {_SPEND_METRICS_CTE}
SELECT * FROM metrics
"""

CUSTOMER_ACTIVITY_RATES = f"""
WITH {_ACTIVITY_CTE}
SELECT customer_id, total_spend, transaction_count, first_transaction, last_transaction, days_active,
    avg_monthly_spend, transaction_frequency, recency_days
FROM rates
"""

_ENHANCED_CTE = f"""{_ACTIVITY_CTE},
ce AS (
    SELECT c.customer_id, c.customer_since_date, c.customer_segment, c.annual_income, c.credit_limit, c.age_group,
        c.employment_status, c.geographic_region, c.primary_card_type,
        CASE WHEN isnan(c.digital_engagement_score) THEN NULL ELSE c.digital_engagement_score END
            AS digital_engagement_score,
        r.total_spend, r.avg_transaction_amount, r.transaction_count, r.spend_volatility, r.first_transaction,
        r.last_transaction, r.unique_categories, r.days_active, r.avg_monthly_spend, r.transaction_frequency,
        r.recency_days,
        {_div("r.avg_monthly_spend", "c.credit_limit")} * 100.0::DOUBLE AS credit_utilization,
        date_diff('day', c.customer_since_date, {AS_OF}) / 30.44::DOUBLE AS customer_tenure_months
    FROM customer_master c LEFT JOIN rates r ON c.customer_id = r.customer_id
    WHERE c.status = 'ACTIVE'
)"""

CUSTOMERS_ENHANCED = f"""
WITH {_ENHANCED_CTE}
SELECT * FROM ce
"""

_ROLLUP_SELECT = """
    SELECT campaign_id, campaign_name, campaign_type, channel,
        COUNT(customer_id) AS total_customers,
        CAST(COALESCE(SUM(response_flag), 0) AS BIGINT) AS responses,
        CAST(COALESCE(SUM(conversion_flag), 0) AS BIGINT) AS conversions,
        CAST(first(campaign_cost ORDER BY customer_id ASC NULLS LAST, campaign_cost ASC)
            FILTER (WHERE campaign_cost IS NOT NULL) AS DOUBLE) AS campaign_cost,
        CAST(COALESCE(SUM(revenue_generated), 0) AS DOUBLE) AS revenue
    FROM {source}
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND campaign_type IS NOT NULL AND channel IS NOT NULL
    GROUP BY campaign_id, campaign_name, campaign_type, channel"""

_RATES_SELECT = f"""
    SELECT *,
        {_r(_div("responses", "total_customers") + " * 100.0::DOUBLE")} AS response_rate,
        {_r(_div("conversions", "total_customers") + " * 100.0::DOUBLE")} AS conversion_rate,
        {_r(_div("revenue - campaign_cost", "campaign_cost") + " * 100.0::DOUBLE")} AS roi,
        {_r(_div("campaign_cost", "conversions"))} AS cost_per_acquisition
    FROM rollup"""

CAMPAIGN_ROLLUP = _ROLLUP_SELECT.format(source="marketing_campaigns")

CAMPAIGN_METRICS = f"""
WITH rollup AS ({_ROLLUP_SELECT.format(source="marketing_campaigns")})
{_RATES_SELECT}
"""

_SUMMARY_CTE = f"""recent AS (
    SELECT * FROM marketing_campaigns WHERE start_date >= CAST({AS_OF} - INTERVAL 12 MONTH AS DATE)
),
rollup AS ({_ROLLUP_SELECT.format(source="recent")}),
cs AS ({_RATES_SELECT})"""

CAMPAIGNS_SUMMARY = f"""
WITH {_SUMMARY_CTE}
SELECT * FROM cs
"""

# --- portfolio reports -------------------------------------------------------

MONTHLY_SPEND_GROWTH = f"""
WITH m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
        COUNT(*) AS transaction_count,
        SUM(transaction_amount) AS s,
        COUNT(transaction_amount) AS n,
        COUNT(DISTINCT customer_id) AS active_customers
    FROM card_transactions
    WHERE {APPROVED} AND {SINCE_24M}
    GROUP BY 1
), r AS (
    SELECT month, transaction_count, CAST(s AS DOUBLE) AS total_spend, {_div("s", "n")} AS avg_transaction_amount,
        active_customers
    FROM m
)
SELECT month, transaction_count, total_spend, avg_transaction_amount, active_customers,
    (total_spend - LAG(total_spend) OVER (ORDER BY month)) / NULLIF(LAG(total_spend) OVER (ORDER BY month), 0)
        * 100.0::DOUBLE AS spend_growth_pct
FROM r
ORDER BY month DESC
"""

_PER_CUSTOMER_12M = f"""pc AS (
    SELECT customer_id, SUM(transaction_amount) AS cust_sum, COUNT(transaction_amount) AS cust_n,
        COUNT(*) AS cust_rows, MAX(transaction_date) AS last_date
    FROM card_transactions
    WHERE {APPROVED} AND {SINCE_12M}
    GROUP BY customer_id
)"""

SEGMENT_PERFORMANCE = f"""
WITH {_PER_CUSTOMER_12M},
j AS (
    SELECT c.customer_segment, pc.*, date_diff('day', pc.last_date, {AS_OF}) AS recency_days
    FROM customer_master c JOIN pc ON c.customer_id = pc.customer_id
    WHERE c.status = 'ACTIVE'
)
SELECT customer_segment,
    COUNT(*) AS customer_count,
    {_div("SUM(cust_sum)", "COUNT(cust_sum)")} AS avg_customer_spend,
    CAST(SUM(cust_sum) AS DOUBLE) AS segment_total_spend,
    {_div("SUM(cust_rows)", "COUNT(cust_rows)")} AS avg_transactions_per_customer,
    {_div("SUM(recency_days)", "COUNT(recency_days)")} AS avg_recency_days,
    CAST(COUNT(*) FILTER (WHERE recency_days <= 30) AS DOUBLE) * 100.0::DOUBLE / COUNT(*) AS active_rate_30d
FROM j
GROUP BY customer_segment
ORDER BY segment_total_spend DESC NULLS LAST, customer_segment
"""

GEOGRAPHIC_PERFORMANCE = f"""
WITH {_PER_CUSTOMER_12M},
j AS (
    SELECT c.geographic_region, pc.*
    FROM customer_master c JOIN pc ON c.customer_id = pc.customer_id
    WHERE c.status = 'ACTIVE'
)
SELECT geographic_region,
    COUNT(*) AS customer_count,
    CAST(SUM(cust_sum) AS DOUBLE) AS total_spend,
    {_div("SUM(cust_sum)", "SUM(cust_n)")} AS avg_transaction_amount,
    CAST(SUM(cust_rows) AS BIGINT) AS total_transactions,
    {_div("SUM(cust_sum)", "COUNT(*)")} AS spend_per_customer
FROM j
GROUP BY geographic_region
ORDER BY total_spend DESC NULLS LAST, geographic_region
"""

MERCHANT_CATEGORY_SHARE = f"""
WITH g AS (
    SELECT merchant_category, COUNT(*) AS transaction_count, SUM(transaction_amount) AS s,
        COUNT(transaction_amount) AS n, COUNT(DISTINCT customer_id) AS unique_customers,
        COUNT(DISTINCT merchant_name) AS unique_merchants
    FROM card_transactions
    WHERE {APPROVED} AND {SINCE_12M}
    GROUP BY merchant_category
)
SELECT merchant_category, transaction_count, CAST(s AS DOUBLE) AS total_spend, {_div("s", "n")} AS avg_transaction_amount,
    unique_customers, unique_merchants,
    CAST(s * 100 AS DOUBLE) / NULLIF(CAST(SUM(s) OVER () AS DOUBLE), 0) AS spend_percentage
FROM g
ORDER BY total_spend DESC NULLS LAST, merchant_category
"""

CLV_TIERS = f"""
WITH pc AS (
    SELECT customer_id, SUM(transaction_amount) AS cust_sum
    FROM card_transactions WHERE {APPROVED}
    GROUP BY customer_id
), j AS (
    SELECT pc.cust_sum, date_diff('day', c.customer_since_date, {AS_OF}) / 365.25::DOUBLE AS tenure_years
    FROM customer_master c JOIN pc ON c.customer_id = pc.customer_id
    WHERE c.status = 'ACTIVE'
), k AS (
    SELECT *, CAST(cust_sum AS DOUBLE) / NULLIF(tenure_years, 0) AS annual_spend_rate FROM j WHERE tenure_years > 0
), t AS (
    SELECT *, CASE WHEN annual_spend_rate >= 50000 THEN 'High Value'
        WHEN annual_spend_rate >= 20000 THEN 'Medium Value'
        WHEN annual_spend_rate >= 5000 THEN 'Low Value'
        ELSE 'Minimal Value' END AS clv_segment
    FROM k
)
SELECT clv_segment, COUNT(*) AS customer_count, {_div("SUM(cust_sum)", "COUNT(cust_sum)")} AS avg_total_spend,
    AVG(annual_spend_rate) AS avg_annual_spend, AVG(tenure_years) AS avg_tenure_years
FROM t
GROUP BY clv_segment
ORDER BY avg_annual_spend DESC NULLS LAST, clv_segment
"""

_RISK_CUSTOMERS_CTE = f"""pc AS (
    SELECT customer_id, MAX(transaction_date) AS last_transaction_date, SUM(transaction_amount) AS cust_sum
    FROM card_transactions WHERE {APPROVED} AND {SINCE_12M}
    GROUP BY customer_id
), k AS (
    SELECT pc.*, CAST(date_diff('day', last_transaction_date, {AS_OF}) AS INTEGER) AS days_since
    FROM pc WHERE customer_id IN (SELECT customer_id FROM customer_master WHERE status = 'ACTIVE')
), t AS (
    SELECT *, CASE WHEN days_since > 90 THEN 'High Risk' WHEN days_since > 60 THEN 'Medium Risk'
        WHEN days_since > 30 THEN 'Low Risk' ELSE 'Active' END AS churn_risk_category
    FROM k
)"""

CHURN_RISK_TIERS = f"""
WITH {_RISK_CUSTOMERS_CTE},
g AS (
    SELECT churn_risk_category, COUNT(*) AS customer_count, {_div("SUM(cust_sum)", "COUNT(cust_sum)")} AS avg_spend_12m
    FROM t GROUP BY churn_risk_category
)
SELECT churn_risk_category, customer_count, avg_spend_12m,
    CAST(customer_count AS DOUBLE) * 100.0::DOUBLE / CAST(SUM(customer_count) OVER () AS DOUBLE) AS percentage_of_portfolio
FROM g
ORDER BY CASE churn_risk_category WHEN 'High Risk' THEN 1 WHEN 'Medium Risk' THEN 2 WHEN 'Low Risk' THEN 3 ELSE 4 END
"""

CHURN_RISK_CUSTOMERS = f"""
WITH {_RISK_CUSTOMERS_CTE}
SELECT customer_id, last_transaction_date, days_since, churn_risk_category FROM t
"""

MONTHLY_CATEGORY_SPEND = f"""
WITH g AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, merchant_category, COUNT(*) AS transaction_count,
        SUM(transaction_amount) AS s, COUNT(transaction_amount) AS n, COUNT(DISTINCT customer_id) AS unique_customers
    FROM card_transactions
    WHERE {APPROVED} AND {SINCE_12M}
    GROUP BY 1, 2
)
SELECT month, merchant_category, transaction_count, CAST(s AS DOUBLE) AS total_spend,
    {_div("s", "n")} AS avg_transaction_amount, unique_customers,
    CAST(s * 100 AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY month) AS DOUBLE), 0) AS spend_share_pct
FROM g
ORDER BY month DESC, total_spend DESC NULLS LAST, merchant_category
"""

CAMPAIGN_CUSTOMER_LIFT = f"""
WITH pop AS (
    SELECT customer_id FROM customer_master WHERE status = 'ACTIVE'
), k AS (
    SELECT campaign_id, MIN(start_date) AS start_date, MIN(campaign_type) AS campaign_type
    FROM marketing_campaigns
    WHERE campaign_id IS NOT NULL AND start_date <= {AS_OF}
    GROUP BY campaign_id
), w AS (
    SELECT *, LEAST(start_date + 89, {AS_OF}) AS window_end FROM k
), contacted AS (
    SELECT DISTINCT m.campaign_id, m.customer_id
    FROM marketing_campaigns m JOIN pop ON m.customer_id = pop.customer_id
    WHERE m.campaign_id IS NOT NULL
), daily AS (
    SELECT customer_id, transaction_date, SUM(transaction_amount) AS day_sum
    FROM card_transactions
    WHERE {APPROVED} AND transaction_date <= {AS_OF} AND customer_id IN (SELECT customer_id FROM pop)
    GROUP BY 1, 2
), cc AS (
    SELECT campaign_id, COUNT(*) AS contacted_customers FROM contacted GROUP BY 1
), cs AS (
    SELECT c.campaign_id, SUM(d.day_sum) AS contacted_sum
    FROM contacted c JOIN w ON c.campaign_id = w.campaign_id
    JOIN daily d ON d.customer_id = c.customer_id AND d.transaction_date BETWEEN w.start_date AND w.window_end
    GROUP BY 1
), ps AS (
    SELECT w.campaign_id, SUM(d.day_sum) AS population_sum
    FROM w JOIN daily d ON d.transaction_date BETWEEN w.start_date AND w.window_end
    GROUP BY 1
), j AS (
    SELECT w.campaign_id, w.campaign_type, w.start_date, w.window_end,
        COALESCE(cc.contacted_customers, 0) AS contacted_customers,
        COALESCE(cs.contacted_sum, 0) AS contacted_sum,
        (SELECT COUNT(*) FROM pop) - COALESCE(cc.contacted_customers, 0) AS other_customers,
        COALESCE(ps.population_sum, 0) - COALESCE(cs.contacted_sum, 0) AS other_sum
    FROM w LEFT JOIN cc ON cc.campaign_id = w.campaign_id
    LEFT JOIN cs ON cs.campaign_id = w.campaign_id
    LEFT JOIN ps ON ps.campaign_id = w.campaign_id
), r AS (
    SELECT *, {_div("contacted_sum", "contacted_customers")} AS contacted_spend_per_customer,
        {_div("other_sum", "other_customers")} AS other_spend_per_customer
    FROM j
)
SELECT campaign_id, campaign_type, start_date, window_end, contacted_customers,
    CAST(contacted_sum AS DOUBLE) AS contacted_spend, contacted_spend_per_customer, other_customers,
    CAST(other_sum AS DOUBLE) AS other_spend, other_spend_per_customer,
    {_div("contacted_spend_per_customer", "other_spend_per_customer")} * 100.0 - 100.0 AS spend_lift_pct
FROM r
ORDER BY start_date DESC, campaign_id
"""

DUPLICATE_TRANSACTIONS = """
WITH d AS (
    SELECT transaction_id, COUNT(*) AS copies,
        COUNT(DISTINCT (card_number_hash, customer_id, transaction_date, transaction_amount, merchant_category,
            merchant_name, transaction_type, authorization_code, country_code, city, created_timestamp,
            transaction_status)) AS variants
    FROM card_transactions GROUP BY transaction_id
)
SELECT transaction_id, copies, variants = 1 AS identical FROM d WHERE copies > 1
"""

# --- profiles over the processed tables ---------------------------------------

_TP_CTE = f"""tp AS ({TRANSACTIONS_PROCESSED})"""


def _sum2(col: str) -> str:
    return f"CAST(COALESCE(SUM(CAST({col} AS DECIMAL(38,2))), 0) AS DOUBLE)"


def _mean2(col: str) -> str:
    return _div(f"SUM(CAST({col} AS DECIMAL(38,2)))", f"COUNT({col})")


def _share(col: str) -> str:
    return _r(_div(col, f"SUM({col}) OVER ()") + " * 100.0::DOUBLE", 1)


TABLE_COUNTS = f"""
WITH {_TP_CTE}, {_ENHANCED_CTE}, {_SUMMARY_CTE}
SELECT 'transactions_processed' AS table_name, COUNT(*) AS row_count FROM tp
UNION ALL SELECT 'customers_enhanced', COUNT(*) FROM ce
UNION ALL SELECT 'campaigns_summary', COUNT(*) FROM cs
"""

MONTHLY_PERFORMANCE = f"""
WITH {_TP_CTE}
SELECT transaction_month AS transaction_date,
    {_r("COALESCE(SUM(transaction_amount), 0)")} AS total_spend,
    {_r(_div("SUM(transaction_amount)", "COUNT(transaction_amount)"))} AS avg_transaction,
    COUNT(transaction_amount) AS transaction_count,
    COUNT(DISTINCT customer_id) AS active_customers
FROM tp GROUP BY transaction_month
"""

_SEGMENT_PROFILE_CTE = f"""sp AS (
    SELECT customer_segment, customer_count, total_spend, avg_customer_spend, avg_monthly_spend, avg_transactions,
        avg_utilization, avg_tenure, {_share("total_spend")} AS spend_percentage,
        {_share("customer_count")} AS customer_percentage
    FROM (
        SELECT customer_segment, COUNT(*) AS customer_count,
            {_r(_sum2("total_spend"))} AS total_spend,
            {_r(_mean2("total_spend"))} AS avg_customer_spend,
            {_r("AVG(avg_monthly_spend)")} AS avg_monthly_spend,
            {_r("AVG(transaction_count)")} AS avg_transactions,
            {_r("AVG(credit_utilization)")} AS avg_utilization,
            {_r("AVG(customer_tenure_months)")} AS avg_tenure
        FROM ce WHERE customer_segment IS NOT NULL GROUP BY customer_segment
    ) g
)"""

SEGMENT_PROFILE = f"""
WITH {_ENHANCED_CTE}, {_SEGMENT_PROFILE_CTE}
SELECT * FROM sp
"""

_CATEGORY_PROFILE_CTE = f"""cp AS (
    SELECT merchant_category, total_spend, avg_transaction, transaction_count, unique_customers,
        {_share("total_spend")} AS spend_percentage
    FROM (
        SELECT merchant_category,
            {_r("COALESCE(SUM(transaction_amount), 0)")} AS total_spend,
            {_r(_div("SUM(transaction_amount)", "COUNT(transaction_amount)"))} AS avg_transaction,
            COUNT(transaction_amount) AS transaction_count,
            COUNT(DISTINCT customer_id) AS unique_customers
        FROM tp WHERE merchant_category IS NOT NULL GROUP BY merchant_category
    ) g
    ORDER BY total_spend DESC, merchant_category ASC
    LIMIT 10
)"""

CATEGORY_PROFILE = f"""
WITH {_TP_CTE}, {_CATEGORY_PROFILE_CTE}
SELECT * FROM cp ORDER BY total_spend DESC, merchant_category
"""

_GEO_PROFILE_CTE = f"""gp AS (
    SELECT geographic_region, COUNT(*) AS customer_count,
        {_r(_sum2("total_spend"))} AS total_spend,
        {_r(_mean2("total_spend"))} AS avg_customer_spend,
        {_r("AVG(avg_monthly_spend)")} AS avg_monthly_spend,
        {_r("AVG(credit_utilization)")} AS avg_utilization
    FROM ce WHERE geographic_region IS NOT NULL GROUP BY geographic_region
)"""

GEO_PROFILE = f"""
WITH {_ENHANCED_CTE}, {_GEO_PROFILE_CTE}
SELECT * FROM gp ORDER BY total_spend DESC, geographic_region
"""


def _bin(rank: str, n: str, q: int) -> str:
    return (f"(CASE WHEN ({rank}) IS NULL THEN NULL WHEN {n} = 1 THEN 1 "
            f"ELSE GREATEST(1, CAST(ceil(({rank} - 1) * {q} / ({n} - 1)) AS INTEGER)) END)")


_QUARTILE_CTE = f"""cq AS (
    SELECT clv_quartile, customer_count, total_spend, avg_clv, avg_tenure, avg_transactions, avg_monthly_spend,
        {_share("total_spend")} AS clv_contribution
    FROM (
        SELECT 'Q' || CAST(qb AS VARCHAR) AS clv_quartile, COUNT(*) AS customer_count,
            {_r(_sum2("total_spend"))} AS total_spend,
            {_r(_mean2("total_spend"))} AS avg_clv,
            {_r("AVG(customer_tenure_months)")} AS avg_tenure,
            {_r("AVG(transaction_count)")} AS avg_transactions,
            {_r("AVG(avg_monthly_spend)")} AS avg_monthly_spend
        FROM (
            SELECT *, {_bin("RANK() OVER (ORDER BY total_spend)", "COUNT(*) OVER ()", 4)} AS qb
            FROM ce WHERE total_spend IS NOT NULL
        ) b
        GROUP BY qb
    ) g
)"""

CLV_QUARTILES = f"""
WITH {_ENHANCED_CTE}, {_QUARTILE_CTE}
SELECT * FROM cq
"""

KEY_INSIGHTS = f"""
WITH {_TP_CTE}, {_ENHANCED_CTE}, {_SEGMENT_PROFILE_CTE}, {_CATEGORY_PROFILE_CTE}, {_GEO_PROFILE_CTE}, {_QUARTILE_CTE}
SELECT
    (SELECT COUNT(*) FROM ce) AS portfolio_size,
    (SELECT {_sum2("total_spend")} FROM ce) AS total_portfolio_spend,
    (SELECT {_mean2("total_spend")} FROM ce) AS average_customer_value,
    (SELECT customer_segment FROM sp ORDER BY total_spend DESC, customer_segment LIMIT 1) AS top_segment_by_spend,
    (SELECT geographic_region FROM gp ORDER BY total_spend DESC, geographic_region LIMIT 1) AS top_geographic_region,
    (SELECT merchant_category FROM cp ORDER BY total_spend DESC, merchant_category LIMIT 1) AS top_category_by_volume,
    (SELECT MAX(clv_contribution) FROM cq WHERE clv_quartile = 'Q4') AS high_value_contribution,
    (SELECT AVG(credit_utilization) FROM ce) AS average_credit_utilization
"""

# --- dashboard views -----------------------------------------------------------

PORTFOLIO_KPIS = f"""
WITH {_ENHANCED_CTE}
SELECT COUNT(*) AS total_customers, {_sum2("total_spend")} AS total_spend, {_mean2("total_spend")} AS avg_customer_value,
    CAST(COUNT(*) FILTER (WHERE recency_days <= 30) AS DOUBLE) * 100.0::DOUBLE / COUNT(*) AS active_rate_30d
FROM ce
"""

SEGMENT_COUNTS = f"""
WITH {_ENHANCED_CTE}
SELECT customer_segment, COUNT(*) AS customer_count FROM ce WHERE customer_segment IS NOT NULL
GROUP BY customer_segment ORDER BY customer_count DESC, customer_segment
"""

SEGMENT_SPEND = f"""
WITH {_ENHANCED_CTE}
SELECT customer_segment, {_sum2("total_spend")} AS total_spend FROM ce WHERE customer_segment IS NOT NULL
GROUP BY customer_segment
"""

GEO_OVERVIEW = f"""
WITH {_ENHANCED_CTE}
SELECT geographic_region AS region, COUNT(*) AS customer_count, {_sum2("total_spend")} AS total_spend,
    AVG(avg_monthly_spend) AS avg_monthly_spend
FROM ce WHERE geographic_region IS NOT NULL GROUP BY geographic_region
"""

SPEND_HISTOGRAM = f"""
WITH {_ENHANCED_CTE},
v AS (SELECT total_spend AS x FROM ce WHERE total_spend IS NOT NULL),
st AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n, (MAX(x) - MIN(x)) / 50.0::DOUBLE AS w FROM v HAVING COUNT(*) > 0),
b AS (
    SELECT LEAST(50, CAST(floor((x - lo) / w) AS INTEGER) + 1) AS bin, COUNT(*) AS cnt
    FROM v CROSS JOIN st WHERE hi > lo GROUP BY 1
),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, COALESCE(b.cnt, 0) AS count
FROM grid g CROSS JOIN st LEFT JOIN b ON b.bin = g.bin
WHERE hi > lo
UNION ALL
SELECT 1, lo, lo, n FROM st WHERE hi = lo
"""

UTILIZATION_BOX_STATS = f"""
WITH {_ENHANCED_CTE},
v AS (
    SELECT customer_segment, credit_utilization AS x FROM ce
    WHERE customer_segment IS NOT NULL AND credit_utilization IS NOT NULL
),
o AS (
    SELECT customer_segment, x, ROW_NUMBER() OVER (PARTITION BY customer_segment ORDER BY x) - 1 AS k,
        COUNT(*) OVER (PARTITION BY customer_segment) AS n
    FROM v
),
sizes AS (SELECT DISTINCT customer_segment, n FROM o),
p AS (
    SELECT s.customer_segment, s.n, t.pi, t.p::DOUBLE * (s.n - 1) AS pos
    FROM sizes s CROSS JOIN (VALUES (0, 0.25), (1, 0.5), (2, 0.75)) t(pi, p)
),
q AS (
    SELECT p.customer_segment, p.n, p.pi, p.pos,
        MAX(CASE WHEN o.k = floor(p.pos) THEN o.x END) AS lo_v,
        MAX(CASE WHEN o.k = ceil(p.pos) THEN o.x END) AS hi_v
    FROM p JOIN o ON o.customer_segment = p.customer_segment
    GROUP BY p.customer_segment, p.n, p.pi, p.pos
),
quart AS (
    SELECT customer_segment, n,
        MAX(CASE WHEN pi = 0 THEN lo_v + (hi_v - lo_v) * (pos - floor(pos)) END) AS q1,
        MAX(CASE WHEN pi = 1 THEN lo_v + (hi_v - lo_v) * (pos - floor(pos)) END) AS median,
        MAX(CASE WHEN pi = 2 THEN lo_v + (hi_v - lo_v) * (pos - floor(pos)) END) AS q3
    FROM q GROUP BY customer_segment, n
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM quart)
SELECT f.customer_segment, f.n, f.q1, f.median, f.q3,
    MIN(CASE WHEN v.x >= f.lo_f THEN v.x END) AS lower_whisker,
    MAX(CASE WHEN v.x <= f.hi_f THEN v.x END) AS upper_whisker,
    COUNT(*) FILTER (WHERE v.x < f.lo_f OR v.x > f.hi_f) AS outliers
FROM f JOIN v ON v.customer_segment = f.customer_segment
GROUP BY f.customer_segment, f.n, f.q1, f.median, f.q3
"""

# --- RFM -----------------------------------------------------------------------

_RFM_CASE = """CASE
    WHEN rfm_score IN ('445','454','455','544','545','554','555') THEN 'Champions'
    WHEN rfm_score IN ('335','344','345','354','355','435','444','543') THEN 'Loyal Customers'
    WHEN rfm_score IN ('311','411','412','421','422','511','512') THEN 'Potential Loyalists'
    WHEN rfm_score IN ('313','314','315','413','414','415','424','425','513','514','515','521','522','523','531','532',
        '533') THEN 'New Customers'
    WHEN rfm_score IN ('114','115','144','154','155','214','215') THEN 'At Risk'
    WHEN rfm_score IN ('124','125','134','135','142','143','145','152','153','224','225','234','235','242','243','244',
        '245','252','253','254','255') THEN 'Cannot Lose Them'
    WHEN rfm_score IN ('113') THEN 'Hibernating'
    ELSE 'Lost' END"""

_RFM_CTE = f"""ranks AS (
    SELECT customer_id,
        CASE WHEN recency_days IS NOT NULL THEN RANK() OVER (ORDER BY recency_days) END AS r_rank,
        COUNT(recency_days) OVER () AS r_n,
        CASE WHEN transaction_frequency IS NOT NULL
            THEN ROW_NUMBER() OVER (ORDER BY transaction_frequency, customer_id) END AS f_pos,
        COUNT(transaction_frequency) OVER () AS f_n,
        CASE WHEN total_spend IS NOT NULL THEN RANK() OVER (ORDER BY total_spend) END AS m_rank,
        COUNT(total_spend) OVER () AS m_n
    FROM ce
),
rfm AS (
    SELECT customer_id,
        CAST(6 - {_bin("r_rank", "r_n", 5)} AS INTEGER) AS recency_score,
        CAST({_bin("f_pos", "f_n", 5)} AS INTEGER) AS frequency_score,
        CAST({_bin("m_rank", "m_n", 5)} AS INTEGER) AS monetary_score
    FROM ranks
),
scores AS (
    SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR)
        AS rfm_score
    FROM rfm
),
cats AS (SELECT customer_id, rfm_score, {_RFM_CASE} AS customer_category FROM scores)"""

RFM_SCORES = f"""
WITH {_ENHANCED_CTE}, {_RFM_CTE}
SELECT * FROM scores
"""

RFM_CATEGORY = f"""
WITH {_ENHANCED_CTE}, {_RFM_CTE}
SELECT * FROM cats
"""

RFM_SUMMARY = f"""
WITH {_ENHANCED_CTE}, {_RFM_CTE}
SELECT k.customer_category, COUNT(*) AS customer_count, {_sum2("c.total_spend")} AS total_spend,
    AVG(c.avg_monthly_spend) AS avg_monthly_spend
FROM cats k JOIN ce c ON c.customer_id = k.customer_id
GROUP BY k.customer_category
"""

_UTIL_CASE = """CASE WHEN credit_utilization > 0 AND credit_utilization <= 25 THEN 'Low'
    WHEN credit_utilization > 25 AND credit_utilization <= 50 THEN 'Medium'
    WHEN credit_utilization > 50 AND credit_utilization <= 75 THEN 'High'
    WHEN credit_utilization > 75 AND credit_utilization <= 100 THEN 'Very High'
    WHEN credit_utilization > 100 THEN 'Overlimit' END"""

_CLV_CTE = f"""clv AS (
    SELECT customer_id,
        CASE WHEN total_spend IS NOT NULL THEN
            list_extract(['Low', 'Medium-Low', 'Medium', 'Medium-High', 'High'],
                {_bin("RANK() OVER (ORDER BY total_spend)", "COUNT(total_spend) OVER ()", 5)})
        END AS clv_segment
    FROM ce
)"""

_C360_CTE = f"""{_RFM_CTE}, {_CLV_CTE},
c360 AS (
    SELECT c.customer_id, c.customer_segment, c.geographic_region, c.total_spend, c.avg_monthly_spend, c.recency_days,
        c.credit_utilization, CASE WHEN c.recency_days > 60 THEN 1 ELSE 0 END AS is_churned,
        {_UTIL_CASE.replace("credit_utilization", "c.credit_utilization")} AS utilization_category,
        l.clv_segment, s.recency_score, s.frequency_score, s.monetary_score, s.rfm_score, k.customer_category
    FROM ce c
    JOIN clv l ON l.customer_id = c.customer_id
    JOIN scores s ON s.customer_id = c.customer_id
    JOIN cats k ON k.customer_id = c.customer_id
)"""

CUSTOMER_360 = f"""
WITH {_ENHANCED_CTE}, {_C360_CTE}
SELECT * FROM c360
"""

RFM_CHURN_CROSSTAB = f"""
WITH {_ENHANCED_CTE}, {_C360_CTE},
g AS (
    SELECT customer_category, is_churned, COUNT(*) AS customer_count, {_sum2("total_spend")} AS total_spend,
        AVG(recency_days) AS avg_recency_days
    FROM c360 GROUP BY customer_category, is_churned
)
SELECT *, CAST(customer_count AS DOUBLE) * 100.0::DOUBLE
    / CAST(SUM(customer_count) OVER (PARTITION BY customer_category) AS DOUBLE) AS share_of_category
FROM g
"""

# --- campaign views --------------------------------------------------------------


def _mean_rounded(col: str) -> str:
    return _div(f"SUM(CAST({col} AS DECIMAL(38,2)))", f"COUNT({col})")


CAMPAIGN_KPIS = f"""
WITH {_SUMMARY_CTE}
SELECT {_mean_rounded("response_rate")} AS avg_response_rate, {_mean_rounded("conversion_rate")} AS avg_conversion_rate,
    {_mean_rounded("roi")} AS avg_roi
FROM cs
"""

CAMPAIGN_TYPE_PERFORMANCE = f"""
WITH {_SUMMARY_CTE}
SELECT campaign_type, {_mean_rounded("response_rate")} AS response_rate,
    {_mean_rounded("conversion_rate")} AS conversion_rate, {_mean_rounded("roi")} AS roi
FROM cs GROUP BY campaign_type
"""

CHANNEL_EFFECTIVENESS = f"""
WITH {_SUMMARY_CTE}
SELECT channel, {_mean_rounded("response_rate")} AS response_rate,
    {_mean_rounded("conversion_rate")} AS conversion_rate, {_mean_rounded("roi")} AS roi
FROM cs GROUP BY channel
"""

TOP_CAMPAIGNS = f"""
WITH {_SUMMARY_CTE}
SELECT campaign_id, campaign_name, campaign_type, channel, response_rate, conversion_rate, roi
FROM cs ORDER BY roi DESC NULLS LAST, campaign_id, campaign_name, campaign_type, channel
LIMIT 10
"""

# --- churn features ----------------------------------------------------------------

CHURN_LABEL = f"""
WITH {_ENHANCED_CTE}
SELECT customer_id, recency_days, CASE WHEN recency_days > 60 THEN 1 ELSE 0 END AS is_churned FROM ce
"""

UTILIZATION_CATEGORY = f"""
WITH {_ENHANCED_CTE}
SELECT customer_id, credit_utilization, {_UTIL_CASE} AS utilization_category FROM ce
"""

CLV_QUINTILES = f"""
WITH {_ENHANCED_CTE}, {_CLV_CTE}
SELECT c.customer_id, c.total_spend, l.clv_segment FROM ce c JOIN clv l ON l.customer_id = c.customer_id
"""

_CATEGORICAL = ["customer_segment", "age_group", "employment_status", "geographic_region", "primary_card_type",
                "utilization_category", "clv_segment"]

_ENCODE_CTE = f"""cat AS (
    SELECT c.*, {_UTIL_CASE.replace("credit_utilization", "c.credit_utilization")} AS utilization_category,
        l.clv_segment
    FROM ce c JOIN clv l ON l.customer_id = c.customer_id
),
codes AS (
    SELECT *, {", ".join(
        f"CAST(DENSE_RANK() OVER (ORDER BY COALESCE({c}, 'nan')) - 1 AS INTEGER) AS {c}_encoded" for c in _CATEGORICAL
    )}
    FROM cat
)"""

LABEL_ENCODE = f"""
WITH {_ENHANCED_CTE}, {_CLV_CTE}, {_ENCODE_CTE}
SELECT customer_id, {", ".join(f"{c}_encoded" for c in _CATEGORICAL)} FROM codes
"""

_FEATURES = ["customer_tenure_months", "total_spend", "avg_transaction_amount", "transaction_count", "spend_volatility",
             "avg_monthly_spend", "transaction_frequency", "recency_days", "credit_utilization", "unique_categories",
             "digital_engagement_score", "annual_income"] + [f"{c}_encoded" for c in _CATEGORICAL]

_MATRIX_CTE = f"""{_CLV_CTE}, {_ENCODE_CTE},
matrix AS (
    SELECT customer_id,
        {", ".join(f"COALESCE(CAST({f} AS DOUBLE), 0.0) AS {f}" for f in _FEATURES)},
        0.0::DOUBLE AS spend_trend,
        CASE WHEN recency_days > 60 THEN 1 ELSE 0 END AS is_churned
    FROM codes
)"""

CHURN_FEATURE_MATRIX = f"""
WITH {_ENHANCED_CTE}, {_MATRIX_CTE}
SELECT * FROM matrix
"""

STANDARD_SCALE = f"""
WITH {_ENHANCED_CTE}, {_MATRIX_CTE}
SELECT customer_id, {", ".join(
    f"({f} - AVG({f}) OVER ()) / COALESCE(NULLIF(STDDEV_POP({f}) OVER (), 0), 1.0) AS {f}" for f in _FEATURES + ["spend_trend"]
)}
FROM matrix
"""

SPEND_TREND = f"""
WITH m AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
        CAST(SUM(transaction_amount) AS DOUBLE) AS monthly_spend
    FROM card_transactions
    WHERE {APPROVED} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2
), f AS (
    SELECT *, LAST_VALUE(monthly_spend IGNORE NULLS) OVER (
        PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM m
), g AS (
    SELECT *, LAG(filled, 3) OVER (PARTITION BY customer_id ORDER BY month) AS base FROM f
)
SELECT customer_id, month, monthly_spend,
    CASE WHEN base IS NULL OR base = 0 OR filled IS NULL THEN 0.0 ELSE filled / base - 1 END AS spend_trend
FROM g
"""

ENGAGEMENT_SCORE_AUC = f"""
WITH {_ENHANCED_CTE}, {_MATRIX_CTE},
r AS (
    SELECT is_churned, RANK() OVER (ORDER BY digital_engagement_score) AS rk,
        COUNT(*) OVER (PARTITION BY digital_engagement_score) AS ties
    FROM matrix
), t AS (
    SELECT COUNT(*) FILTER (WHERE is_churned = 1) AS positives, COUNT(*) FILTER (WHERE is_churned = 0) AS negatives,
        SUM(CASE WHEN is_churned = 1 THEN rk + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum
    FROM r
)
SELECT positives, negatives,
    CASE WHEN positives > 0 AND negatives > 0
        THEN (CAST(rank_sum AS DOUBLE) - positives * (positives + 1) / 2.0) / (CAST(positives AS DOUBLE) * negatives)
    END AS auc
FROM t
"""

RECENCY_RULE_REPORT = f"""
WITH {_ENHANCED_CTE}, {_MATRIX_CTE},
c AS (
    SELECT COUNT(*) FILTER (WHERE is_churned = 1 AND recency_days > 45) AS tp,
        COUNT(*) FILTER (WHERE is_churned = 0 AND recency_days > 45) AS fp,
        COUNT(*) FILTER (WHERE is_churned = 1 AND NOT recency_days > 45) AS fn,
        COUNT(*) FILTER (WHERE is_churned = 0 AND NOT recency_days > 45) AS tn
    FROM matrix
), k AS (
    SELECT '0' AS label, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall, tn + fp AS support FROM c
    UNION ALL
    SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn FROM c
), kf AS (
    SELECT label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
        CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
        CAST(support AS BIGINT) AS support
    FROM k
), n AS (SELECT CAST(SUM(support) AS BIGINT) AS n FROM kf)
SELECT label, precision, recall, CAST(f1 AS DOUBLE) AS f1, support FROM kf
UNION ALL
SELECT 'accuracy', a, a, a, n FROM (SELECT CAST(c.tp + c.tn AS DOUBLE) / NULLIF(c.tp + c.fp + c.fn + c.tn, 0) AS a,
    c.tp + c.fp + c.fn + c.tn AS n FROM c) x
UNION ALL
SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), (SELECT n FROM n) FROM kf
UNION ALL
SELECT 'weighted avg', SUM(precision * support) / (SELECT n FROM n), SUM(recall * support) / (SELECT n FROM n),
    SUM(f1 * support) / (SELECT n FROM n), (SELECT n FROM n) FROM kf
"""


CHURN_TIER_MOVES = f"""
WITH ends AS (SELECT last_day(CAST({AS_OF} - to_months(CAST(k AS INTEGER)) AS DATE)) AS d FROM range(0, 13) t(k)),
latest AS (
    SELECT d, c.customer_id, max(t.transaction_date) AS latest
    FROM ends CROSS JOIN customer_master c
    LEFT JOIN card_transactions t ON t.customer_id = c.customer_id AND {APPROVED}
        AND t.transaction_date BETWEEN CAST(d - INTERVAL 12 MONTH AS DATE) AND d
    WHERE c.status = 'ACTIVE' GROUP BY d, c.customer_id),
tiers AS (
    SELECT d, customer_id, CASE WHEN latest IS NULL THEN 'No Activity' WHEN d - latest > 90 THEN 'High Risk'
        WHEN d - latest > 60 THEN 'Medium Risk' WHEN d - latest > 30 THEN 'Low Risk' ELSE 'Active' END AS tier
    FROM latest),
moves AS (
    SELECT b.d AS month_end, a.tier AS from_tier, b.tier AS to_tier, count(*) AS customer_count
    FROM tiers a JOIN tiers b ON a.customer_id = b.customer_id AND b.d = last_day(a.d + 1)
    GROUP BY b.d, a.tier, b.tier)
SELECT *, CAST(customer_count AS DOUBLE) * 100 / sum(customer_count) OVER (PARTITION BY month_end, from_tier) AS share_of_from_tier
FROM moves
"""

COHORT_RETENTION = f"""
WITH counted AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_amount
    FROM card_transactions WHERE {APPROVED} AND customer_id IS NOT NULL AND transaction_date <= {AS_OF}),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM counted GROUP BY customer_id),
grid AS (
    SELECT cohort_month, CAST(k AS INTEGER) AS months_since, CAST(cohort_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month, cohort_size
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month), range(0, 2400) t(k)
    WHERE cohort_month + to_months(CAST(k AS INTEGER)) <= {AS_OF}),
activity AS (
    SELECT cohort_month, month, count(DISTINCT customer_id) AS active, coalesce(sum(transaction_amount), 0) AS spend
    FROM counted JOIN cohorts USING (customer_id) GROUP BY cohort_month, month)
SELECT cohort_month, months_since, cohort_size, coalesce(active, 0) AS active_customers,
    CAST(coalesce(active, 0) AS DOUBLE) * 100 / cohort_size AS retention_pct, CAST(coalesce(spend, 0) AS DOUBLE) AS total_spend,
    CAST(sum(coalesce(spend, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE) / cohort_size AS cumulative_spend_per_customer
FROM grid LEFT JOIN activity USING (cohort_month, month)
"""

ETL_RECONCILIATION = f"""
SELECT transaction_date, count(*) AS expected_rows, count(*) AS stored_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows,
    CAST(coalesce(sum(transaction_amount), 0) AS DOUBLE) AS expected_spend, CAST(coalesce(sum(transaction_amount), 0) AS DOUBLE) AS stored_spend
FROM card_transactions WHERE {APPROVED} AND {IN_WINDOW} GROUP BY transaction_date
"""
