"""Product analytics: ABC classes, names, categories, price history and quantity outliers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories
from tillhouse.operators import products, rankings
from tillhouse.operators.relational import join_null_safe
from tillhouse.operators.summaries import product_revenue
from tillhouse.queries._facts import (
    DATED_SALES_SQL,
    RETURNS_SQL,
    SALES_SQL,
    read_sales,
    read_sales_and_returns,
    total_sql,
)
from tillhouse.sources.scratch import checkpoint


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue as A (first 80%), B (up to 95%) or C."""
    return rankings.abc_classes(
        product_revenue(read_sales(spark, data_dir, by="stock_code"))
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH products AS (
    SELECT stock_code, {total_sql("amount")} AS total_amount, row_number() OVER best AS rank,
        sum(sum(amount)) OVER best::DECIMAL(14, 2) AS cumulative_amount,
        sum(sum(amount)) OVER () AS revenue
    FROM ({SALES_SQL}) GROUP BY stock_code WINDOW best AS (ORDER BY sum(amount) DESC, stock_code))
SELECT * EXCLUDE (revenue),
    CASE WHEN cumulative_amount - total_amount < 0.8 * revenue THEN 'A'
         WHEN cumulative_amount - total_amount < 0.95 * revenue THEN 'B' ELSE 'C' END AS abc_class
FROM products
"""


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dimension with canonical names and first and last order dates."""
    return products.product_names(
        read_sales(spark, data_dir, "description", by="stock_code")
    )


PRODUCT_NAMES_SQL = f"""
WITH named AS (
    SELECT *, nullif(description, '') AS name,
        count(*) OVER (PARTITION BY stock_code, description) AS uses
    FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL)
SELECT stock_code, first(name ORDER BY name IS NULL, uses DESC, name) AS product_name,
    count(DISTINCT name) AS name_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM named GROUP BY stock_code
"""


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's category from its name, and add product and category revenue."""
    sales_df = read_sales(spark, data_dir, "description", by="stock_code")
    products_df = products.product_names(sales_df).select("stock_code", "product_name")
    products_df = join_null_safe(
        product_revenue(sales_df), products_df, ["stock_code"], "left"
    )
    products_df = checkpoint(
        products_df.select("stock_code", "product_name", "total_amount")
    )
    return categories.with_category_totals(categories.categorise_products(products_df))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily selling price."""
    return products.price_history(read_sales(spark, data_dir, by="stock_code"))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH days AS (
    SELECT stock_code, order_date, unit_price
    FROM ({DATED_SALES_SQL}) WHERE stock_code IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stock_code, order_date ORDER BY count(*) DESC, unit_price)),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY order_date)
        - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY order_date) AS run
    FROM days)
SELECT stock_code, min(order_date) AS valid_from,
    lead(min(order_date)) OVER (PARTITION BY stock_code ORDER BY min(order_date)) AS valid_to,
    unit_price, count(*) AS selling_days
FROM runs GROUP BY stock_code, unit_price, run
"""


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales quantity outliers per product and flag those cancelled within 24 hours."""
    facts = read_sales_and_returns(spark, data_dir, "customer_id", by="stock_code")
    return products.quantity_outliers(*facts)


QUANTITY_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, median(quantity) OVER product AS median_quantity, count(*) OVER product AS sales
    FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL WINDOW product AS (PARTITION BY stock_code)),
spread AS (
    SELECT *, median(abs(quantity - median_quantity)) OVER (PARTITION BY stock_code) AS deviation
    FROM centred WHERE sales >= 10)
SELECT invoice_no, stock_code, invoice_date, quantity, amount, median_quantity, deviation,
    EXISTS (
        FROM ({RETURNS_SQL}) r
        WHERE r.customer_id = s.customer_id AND r.stock_code = s.stock_code
            AND r.quantity = -s.quantity
            AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOURS
    ) AS cancelled
FROM spread s WHERE quantity > median_quantity + 50 * greatest(deviation, 1)
"""
