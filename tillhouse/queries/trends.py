"""Revenue trend queries: growth, rolling KPIs, weekly seasonality and the sales cube."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import quality, trends
from tillhouse.queries._facts import (
    DATED_SALES_SQL,
    LINE_KEY_SQL,
    percent_sql,
    quotient_sql,
    read_lines,
    read_sales,
    total_sql,
)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by country, with MoM and YoY growth and year-to-date totals."""
    return trends.monthly_growth(read_sales(spark, data_dir, "country"))


MONTHLY_GROWTH_SQL = f"""
WITH months AS (
    SELECT country, year, month, year * 12 + month AS number, {total_sql("amount")} AS total_amount
    FROM ({DATED_SALES_SQL}) GROUP BY country, year, month)
SELECT m.country, m.year, m.month, m.total_amount,
    {total_sql("o.total_amount", "o.number = m.number - 1")} AS previous_amount,
    {total_sql("o.total_amount", "o.number = m.number - 12")} AS year_ago_amount,
    (m.total_amount - previous_amount) / nullif(previous_amount, 0) AS month_growth,
    (m.total_amount - year_ago_amount) / nullif(year_ago_amount, 0) AS year_growth,
    {total_sql("o.total_amount", "o.year = m.year AND o.month <= m.month")} AS ytd_amount
FROM months m JOIN months o ON o.country IS NOT DISTINCT FROM m.country GROUP BY 1, 2, 3, 4
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly YoY revenue change into volume, price, new and dropped product effects."""
    return trends.revenue_bridge(read_sales(spark, data_dir, by="stock_code"))


REVENUE_BRIDGE_SQL = f"""
WITH months AS (
    SELECT [stock_code] AS product, year, month, sum(quantity) AS units, sum(amount) AS amount
    FROM ({DATED_SALES_SQL}) GROUP BY ALL),
compared AS (
    SELECT year, month, a.amount AS old_amount, b.amount AS new_amount,
        {quotient_sql("a.amount * b.units::BIGINT", "a.units")} AS at_old_price
    FROM (SELECT * REPLACE (year + 1 AS year) FROM months) a
    FULL JOIN months b USING (product, year, month))
SELECT year, month, {total_sql("old_amount")} AS year_ago_amount,
    {total_sql("at_old_price - old_amount")} AS volume_effect,
    {total_sql("new_amount - at_old_price")} AS price_effect,
    {total_sql("new_amount", "old_amount IS NULL")} AS new_products_effect,
    {total_sql("-old_amount", "new_amount IS NULL")} AS dropped_products_effect,
    {total_sql("new_amount")} AS total_amount
FROM compared GROUP BY year, month HAVING count(old_amount) > 0 AND count(new_amount) > 0
"""


def unusual_days(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect days with a suspected duplicate or missing export, or with outlier revenue."""
    return quality.detect_volume_anomalies(read_lines(spark, data_dir), as_of)


UNUSUAL_DAYS_SQL = f"""
WITH received AS (
    SELECT invoice_date::DATE AS order_date, count(*) AS n, count(DISTINCT ({LINE_KEY_SQL})) AS keys
    FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM received),
days AS (
    SELECT order_date, coalesce(n, 0) AS raw_rows, coalesce(keys, 0) AS line_keys,
        {total_sql("amount")} AS total_amount
    FROM calendar LEFT JOIN received USING (order_date)
    LEFT JOIN ({DATED_SALES_SQL}) USING (order_date) GROUP BY 1, 2, 3),
compared AS (
    SELECT d.*, CASE WHEN count(*) = 8
        THEN quantile_cont(e.total_amount::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) END AS q
    FROM days d LEFT JOIN days e
        ON d.order_date - e.order_date BETWEEN 7 AND 56 AND (d.order_date - e.order_date) % 7 = 0
    GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (q), q[3] AS usual_amount,
    CASE WHEN raw_rows > 0 AND raw_rows >= 1.75 * line_keys THEN 'doubled'
         WHEN coalesce(q[2], 0) = 0 THEN NULL
         WHEN raw_rows = 0 THEN 'missing'
         WHEN total_amount > q[5] * greatest((q[4] / q[2]) ** 2, 2) THEN 'high'
         WHEN total_amount < q[1] / greatest((q[4] / q[2]) ** 2, 2) THEN 'low' END AS finding
FROM compared WHERE finding IS NOT NULL
"""


def rolling_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day revenue and distinct customers for each calendar day."""
    return trends.rolling_daily_kpis(read_sales(spark, data_dir, "customer_id"))


ROLLING_DAILY_KPIS_SQL = f"""
WITH sales AS ({DATED_SALES_SQL}),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sales)
SELECT day AS order_date, {total_sql("amount", "sales.order_date = day")} AS total_amount,
    {total_sql("amount", "sales.order_date > day - 7")} AS amount_7d,
    {total_sql("amount")} AS amount_28d,
    count(DISTINCT customer_id) FILTER (WHERE sales.order_date > day - 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_28d
FROM calendar LEFT JOIN sales ON sales.order_date BETWEEN day - 27 AND day GROUP BY day
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by weekday and hour, with one row for each of the week's 168 hours."""
    return trends.weekday_hour_profile(read_sales(spark, data_dir, "customer_id"))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH week AS (SELECT (n // 24 + 1)::INT AS dayofweek, (n % 24)::INT AS hour FROM range(168) t(n))
SELECT dayofweek, hour, count(DISTINCT invoice_no) AS order_count,
    count(DISTINCT customer_id) AS customer_count, {total_sql("amount")} AS total_amount,
    {percent_sql("sum(amount)", "sum(sum(amount)) OVER ()")} AS amount_pct
FROM week LEFT JOIN ({DATED_SALES_SQL}) USING (dayofweek, hour) GROUP BY dayofweek, hour
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales metrics by month, quarter, year and all time, per country and overall."""
    return trends.sales_cube(read_sales(spark, data_dir, "customer_id", "country"))


SALES_CUBE_SQL = f"""
WITH periods AS (
    SELECT *, date_trunc(nullif(grain, 'all'), order_date)::DATE AS period_start
    FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM ({DATED_SALES_SQL})))
SELECT grain, period_start, grouping(country) = 1 AS all_countries, country,
    count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS total_quantity, {total_sql("amount")} AS total_amount
FROM periods GROUP BY grain, period_start, ROLLUP (country)
"""


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue for each country and month."""
    return trends.top_products_by_country_month(read_sales(spark, data_dir, "country"))


TOP_PRODUCTS_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, year, month,
    row_number() OVER (
        PARTITION BY country, year, month ORDER BY sum(amount) DESC, stock_code)::INT AS rank,
    stock_code, {total_sql("amount")} AS total_amount, sum(quantity)::BIGINT AS total_quantity
FROM ({DATED_SALES_SQL}) GROUP BY country, year, month, stock_code QUALIFY rank <= 20
"""
