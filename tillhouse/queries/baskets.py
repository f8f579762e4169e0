"""Market basket analysis and customer similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, similarity
from tillhouse.queries._facts import SALES_SQL, read_sales

_BASKETS_SQL = f"""
contents AS (
    SELECT DISTINCT invoice_no, stock_code FROM ({SALES_SQL})
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
members AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS orders FROM contents),
pairs AS (
    SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM members a JOIN members b USING (invoice_no) GROUP BY ALL)
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs in at least 10 orders, with confidence and lift, for cross-selling."""
    return baskets.product_pairs(read_sales(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS_SQL}
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
    pair_orders * (SELECT count(DISTINCT invoice_no) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs WHERE product_a < product_b AND pair_orders >= 10
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: itemsets with at least 25 orders and 0.2% support."""
    return baskets.frequent_itemsets(read_sales(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_BASKETS_SQL},
occurrences AS (
    SELECT invoice_no, [stock_code] AS products, orders AS order_count FROM members
    UNION ALL
    SELECT invoice_no, list_append(o.products, stock_code),
        count(*) OVER (PARTITION BY o.products, stock_code) AS baskets
    FROM occurrences o JOIN contents USING (invoice_no) WHERE stock_code > o.products[-1]
    QUALIFY baskets >= 25 AND baskets * 500 >= (SELECT count(DISTINCT invoice_no) FROM contents))
SELECT DISTINCT products, len(products)::INT AS set_size, order_count
FROM occurrences WHERE len(products) > 1
"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components, linking those frequently bought together."""
    return baskets.product_groups(read_sales(spark, data_dir))


PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKETS_SQL},
links AS MATERIALIZED (
    FROM pairs WHERE pair_orders >= 5 AND pair_orders * 10 >= orders_a + orders_b - pair_orders),
reach AS (
    SELECT DISTINCT stock_code, stock_code AS other FROM contents
    UNION
    SELECT stock_code, product_b FROM reach JOIN links ON product_a = other)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code
"""


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest neighbour by similarity of purchased products."""
    return similarity.similar_customers(
        read_sales(spark, data_dir, "customer_id", by="stock_code")
    )
