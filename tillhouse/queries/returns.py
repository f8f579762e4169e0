"""Net revenue, return rates and return-to-sale matching."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import returns
from tillhouse.queries._facts import (
    LINE_VALUE_SQL,
    RETURNS_SQL,
    SALES_SQL,
    percent_sql,
    read_sales_and_returns,
    total_sql,
)

_MOVEMENTS_SQL = f"""
({SALES_SQL})
UNION ALL BY NAME
SELECT * REPLACE (trim(country, ' ') AS country),
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    CASE WHEN unit_price >= 0 THEN abs({LINE_VALUE_SQL}) END AS refund
FROM ({RETURNS_SQL})
"""

_LINE_COUNTS_SQL = """
count(*) FILTER (WHERE is_return = 0) AS sale_rows,
count(*) FILTER (WHERE is_return = 1) AS return_rows
"""
_NET_AMOUNT_SQL = (
    f"({total_sql('amount')} - {total_sql('refund')})::DECIMAL(14, 2) AS net_amount"
)
_RETURN_RATE_SQL = f"{percent_sql('return_rows', 'count(*)')} AS return_rate_pct"


def customer_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's revenue net of returns, across all countries."""
    facts = read_sales_and_returns(spark, data_dir, "customer_id", "country")
    return returns.customer_net_value(*facts)


CUSTOMER_NET_VALUE_SQL = f"""
SELECT customer_id, count(DISTINCT invoice_no) FILTER (WHERE is_return = 0) AS total_orders,
    count(DISTINCT invoice_no) FILTER (WHERE is_return = 1) AS return_orders,
    count(DISTINCT [country]) FILTER (WHERE is_return = 0) AS country_count,
    {total_sql("amount")} AS gross_amount, {total_sql("refund")} AS returned_amount,
    {_NET_AMOUNT_SQL}
FROM ({_MOVEMENTS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue and return rate per month and country."""
    return returns.net_revenue_monthly(
        *read_sales_and_returns(spark, data_dir, "country")
    )


NET_REVENUE_MONTHLY_SQL = f"""
SELECT year, month, country, {_LINE_COUNTS_SQL}, {total_sql("amount")} AS gross_amount,
    {total_sql("refund")} AS returned_amount, {_NET_AMOUNT_SQL}, {_RETURN_RATE_SQL}
FROM ({_MOVEMENTS_SQL}) GROUP BY year, month, country
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate and net revenue per product."""
    return returns.product_return_rates(*read_sales_and_returns(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""
SELECT stock_code, {_LINE_COUNTS_SQL},
    coalesce(sum(quantity * (1 - is_return)), 0)::BIGINT AS sold_quantity,
    coalesce(sum(abs(quantity::BIGINT) * is_return), 0)::BIGINT AS returned_quantity,
    {_NET_AMOUNT_SQL}, {_RETURN_RATE_SQL}
FROM ({_MOVEMENTS_SQL}) GROUP BY stock_code
"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest prior purchase of the product (as-of join)."""
    return returns.match_returns(
        *read_sales_and_returns(spark, data_dir, "customer_id")
    )


RETURN_MATCHING_SQL = f"""
SELECT r.invoice_no, r.stock_code, r.invoice_date, r.customer_id, r.quantity,
    s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date, s.quantity AS sale_quantity,
    (r.invoice_date::DATE - s.order_date)::INT AS days_to_return
FROM ({RETURNS_SQL}) r LEFT JOIN ({SALES_SQL}) s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
        AND s.invoice_date <= r.invoice_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.invoice_no, r.stock_code, r.invoice_date
    ORDER BY s.invoice_date DESC, s.invoice_no DESC)
"""
