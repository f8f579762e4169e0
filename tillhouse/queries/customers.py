"""Customer analytics: cohorts, activity, revenue concentration and order history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import rankings, retention
from tillhouse.queries._facts import (
    DATED_SALES_SQL,
    SALES_SQL,
    percent_sql,
    read_sales,
    total_sql,
)
from tillhouse.queries.summaries import CUSTOMER_SUMMARY_SQL, customer_summary

_CUSTOMER_DAYS_SQL = f"""
SELECT customer_id, order_date, date_trunc('month', order_date)::DATE AS month_start,
    sum(amount) AS amount, row_number() OVER history AS visit,
    order_date - lag(order_date) OVER history AS gap,
    date_trunc('month', first_value(order_date) OVER history)::DATE AS cohort_month
FROM ({DATED_SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id, order_date
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
"""


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly acquisition cohort."""
    return retention.cohort_summary(read_sales(spark, data_dir, "customer_id"))


COHORT_SUMMARY_SQL = f"""
WITH days AS ({_CUSTOMER_DAYS_SQL}),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM days GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    {percent_sql("active_customers", "cohort_size")} AS retention_pct,
    {total_sql("amount")} AS total_amount
FROM days JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""


def repurchase_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between first and second purchase dates for each monthly cohort."""
    return retention.repurchase_by_cohort(read_sales(spark, data_dir, "customer_id"))


REPURCHASE_BY_COHORT_SQL = f"""
WITH customers AS (
    SELECT cohort_month, customer_id, min(gap) FILTER (WHERE visit = 2) AS wait
    FROM ({_CUSTOMER_DAYS_SQL}) GROUP BY ALL)
SELECT cohort_month, count(*) AS cohort_size, count(wait) AS repeat_customers,
    count(*) FILTER (WHERE wait <= 30) AS within_30,
    count(*) FILTER (WHERE wait <= 60) AS within_60,
    count(*) FILTER (WHERE wait <= 90) AS within_90, median(wait) AS median_wait
FROM customers GROUP BY cohort_month
"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier repurchase curve, accounting for right-censored customers."""
    return retention.repurchase_curve(read_sales(spark, data_dir, "customer_id"))


REPURCHASE_CURVE_SQL = f"""
WITH customers AS (
    SELECT min(gap) FILTER (WHERE visit = 2) AS wait,
        coalesce(wait, (SELECT max(order_date) FROM ({SALES_SQL})) - min(order_date)) AS observed
    FROM ({_CUSTOMER_DAYS_SQL}) GROUP BY customer_id),
steps AS (
    SELECT days, count(*) AS waiting_customers,
        count(*) FILTER (WHERE wait = days) AS returning_customers
    FROM (SELECT DISTINCT wait::INT AS days FROM customers) JOIN customers ON observed >= days
    GROUP BY days)
SELECT *,
    1 - product(1 - returning_customers / waiting_customers) OVER (ORDER BY days)
        AS repurchased_share
FROM steps
"""


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly counts of active, new, retained, reactivated and lapsed customers."""
    return retention.monthly_activity(read_sales(spark, data_dir, "customer_id"))


MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_id, month_start, cohort_month FROM ({_CUSTOMER_DAYS_SQL})),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM active),
carried AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active),
states AS (SELECT * FROM active FULL JOIN carried USING (customer_id, month_start))
SELECT month_start, count(cohort_month) AS active_customers,
    count(*) FILTER (WHERE cohort_month = month_start) AS new_customers,
    count(cohort_month) FILTER (WHERE was_active) AS retained_customers,
    active_customers - new_customers - retained_customers AS reactivated_customers,
    count(was_active) FILTER (WHERE cohort_month IS NULL) AS lapsed_customers
FROM calendar LEFT JOIN states USING (month_start) GROUP BY month_start
"""


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat customers well past their median purchase interval, for win-back campaigns."""
    return retention.overdue_customers(read_sales(spark, data_dir, "customer_id"))


OVERDUE_CUSTOMERS_SQL = f"""
SELECT * FROM (
    SELECT customer_id, count(*) AS order_days, median(gap) AS median_gap,
        max(order_date) AS last_order_date,
        ((SELECT max(order_date) FROM ({SALES_SQL})) - max(order_date))::INT AS recency_days,
        {total_sql("amount")} AS total_amount
    FROM ({_CUSTOMER_DAYS_SQL}) GROUP BY customer_id)
WHERE order_days >= 3 AND recency_days > 90 AND recency_days > 2 * median_gap
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue by customer percentile, top spenders first (Pareto analysis)."""
    return rankings.revenue_concentration(customer_summary(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT total_amount AS amount,
        ceil(100 * row_number() OVER (ORDER BY total_amount DESC) / count(*) OVER ())::INT
            AS percentile
    FROM ({CUSTOMER_SUMMARY_SQL})),
percentiles AS (
    SELECT percentile, count(*) AS user_count, {total_sql("amount")} AS total_amount,
        sum(sum(amount)) OVER (ORDER BY percentile)::DECIMAL(14, 2) AS cumulative_amount
    FROM ranked GROUP BY percentile)
SELECT *, {percent_sql("cumulative_amount", "SELECT sum(amount) FROM ranked")} AS cumulative_pct
FROM percentiles
"""


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's totals, per-customer sequence number and days since the prior order."""
    return rankings.summarise_invoices(read_sales(spark, data_dir, "customer_id"))


INVOICE_SUMMARY_SQL = f"""
WITH invoices AS (
    SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_date) AS ordered_at,
        count(*) AS line_count, count(DISTINCT stock_code) AS product_count,
        sum(quantity)::BIGINT AS total_quantity, {total_sql("amount")} AS total_amount
    FROM ({SALES_SQL}) WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
histories AS (
    SELECT invoice_no, row_number() OVER history AS order_number,
        (ordered_at::DATE - lag(ordered_at::DATE) OVER history)::INT AS days_since_previous
    FROM invoices WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY ordered_at, invoice_no))
SELECT * FROM invoices LEFT JOIN histories USING (invoice_no)
"""
