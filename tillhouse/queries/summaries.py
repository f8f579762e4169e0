"""Warehouse summaries and business metrics, computed directly from raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.operators import metrics, summaries
from tillhouse.operators.cleaning import clean_sales
from tillhouse.operators.relational import join_null_safe
from tillhouse.queries._facts import (
    SALES_SQL,
    percent_sql,
    quotient_sql,
    read_lines,
    read_sales,
    total_sql,
)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, spend and recency by customer and country, as input for segmentation."""
    sales = read_sales(spark, data_dir, "customer_id", "country")
    return summaries.summarise_customers(sales, lines=read_lines(spark, data_dir))


def customer_summary_sql(sales: str) -> str:
    """Build the customer summary SQL over the ``sales`` subquery."""
    return f"""
WITH sales AS ({sales})
SELECT customer_id, country, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, count(DISTINCT order_date) AS order_days,
    count(DISTINCT invoice_no) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
    {total_sql("amount")} AS total_amount, count(DISTINCT stock_code) AS product_count,
    {quotient_sql("total_amount", "total_orders")}::DECIMAL(12, 2) AS avg_order_amount,
    ((SELECT max(order_date) FROM sales) - max(order_date))::INT AS recency_days
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id, country
"""


CUSTOMER_SUMMARY_SQL = customer_summary_sql(SALES_SQL)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, orders, customers and average price by product."""
    sales = read_sales(spark, data_dir, "customer_id", "description", by="stock_code")
    return summaries.summarise_products(sales)


PRODUCT_SUMMARY_SQL = f"""
WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS uses FROM ({SALES_SQL}))
SELECT stock_code,
    first(description ORDER BY coalesce(description, '') = '', uses DESC, description NULLS FIRST)
        AS description,
    sum(quantity)::BIGINT AS total_quantity, {total_sql("amount")} AS total_amount,
    count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customer_count,
    avg(unit_price) AS avg_unit_price
FROM sales GROUP BY stock_code
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, units, products and customers by trading day."""
    sales = read_sales(spark, data_dir, "customer_id")
    return summaries.summarise_days(sales, read_lines(spark, data_dir))


def daily_summary_sql(sales: str) -> str:
    """Build the daily summary SQL over the ``sales`` subquery."""
    return f"""
SELECT order_date, year, month, quarter, dayofweek, count(DISTINCT invoice_no) AS order_count,
    {total_sql("amount")} AS total_amount, sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT stock_code) AS product_count, count(DISTINCT customer_id) AS customer_count
FROM ({sales}) GROUP BY ALL
"""


DAILY_SUMMARY_SQL = daily_summary_sql(SALES_SQL)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and customers by country."""
    return summaries.summarise_countries(
        read_sales(spark, data_dir, "customer_id", "country")
    )


COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(DISTINCT invoice_no) AS order_count, {total_sql("amount")} AS total_amount,
    count(DISTINCT customer_id) AS customer_count
FROM ({SALES_SQL}) GROUP BY country
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily summary by month. Customer totals count customer-days, not customers."""
    return metrics.monthly_trend(daily_summary(spark, data_dir))


MONTHLY_TREND_SQL = f"""
SELECT year, month, sum(order_count)::BIGINT AS total_orders,
    {total_sql("total_amount")} AS total_amount, sum(total_quantity)::BIGINT AS total_quantity,
    sum(customer_count)::BIGINT AS total_customers, count(order_date) AS active_days,
    {quotient_sql("sum(total_amount)", "active_days")}::DECIMAL(12, 2) AS avg_daily_amount
FROM ({DAILY_SUMMARY_SQL}) GROUP BY year, month
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products, ranked by gross revenue."""
    revenue = summaries.product_revenue(read_sales(spark, data_dir, by="stock_code"))
    top_stock_codes = broadcast(metrics.top_products(revenue).select("stock_code"))
    # Descriptions and distinct counts are expensive, so compute them only for the top 20.
    lines = join_null_safe(
        read_lines(spark, data_dir), top_stock_codes, ["stock_code"], "semi"
    )
    sales = clean_sales(lines, keep_together=None)
    return metrics.top_products(summaries.summarise_products(sales))


TOP_PRODUCTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_amount DESC, stock_code)::INT AS rank
FROM ({PRODUCT_SUMMARY_SQL}) QUALIFY rank <= 20
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries, ranked by gross revenue."""
    return metrics.top_countries(country_summary(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_amount DESC, country)::INT AS rank
FROM ({COUNTRY_SUMMARY_SQL}) QUALIFY rank <= 10
"""


def repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of (customer, country) pairs with at least two orders."""
    return metrics.repurchase_rate(customer_summary(spark, data_dir))


REPURCHASE_RATE_SQL = f"""
SELECT count(*) AS total_users, count(*) FILTER (WHERE total_orders >= 2) AS repurchase_users,
    {percent_sql("repurchase_users", "total_users")} AS repurchase_rate_pct
FROM ({CUSTOMER_SUMMARY_SQL})
"""


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs: customers, average spend and orders, trading days, products and countries."""
    sales = read_sales(spark, data_dir, "customer_id", "country")
    return metrics.headline_metrics_from_sales(sales)


SUMMARY_KPIS_SQL = f"""
WITH days AS ({DAILY_SUMMARY_SQL})
SELECT count(*) AS user_count, avg(total_amount) AS avg_user_amount,
    avg(total_orders) AS avg_user_orders, (SELECT count(*) FROM days) AS trading_days,
    (SELECT avg(total_amount) FROM days) AS avg_daily_amount,
    (SELECT count(*) FROM ({PRODUCT_SUMMARY_SQL})) AS product_count,
    (SELECT count(*) FROM ({COUNTRY_SUMMARY_SQL})) AS country_count
FROM ({CUSTOMER_SUMMARY_SQL})
"""


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average monthly revenue and the month with the highest revenue."""
    return metrics.peak_month(monthly_trend(spark, data_dir))


PEAK_MONTH_SQL = f"""
WITH months AS (SELECT * FROM ({MONTHLY_TREND_SQL}) WHERE year IS NOT NULL),
overall AS (
    SELECT count(*) AS month_count,
        {quotient_sql("sum(total_amount)", "count(*)")}::DECIMAL(14, 2) AS avg_monthly_amount,
        first(months ORDER BY total_amount DESC, year, month) AS peak
    FROM months)
SELECT month_count, avg_monthly_amount, peak.year AS peak_year, peak.month AS peak_month,
    peak.total_amount AS peak_amount, peak.total_orders AS peak_orders,
    peak.total_customers AS peak_customers
FROM overall
"""
