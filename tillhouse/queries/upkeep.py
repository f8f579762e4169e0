"""Table maintenance queries: erasure, compaction, customer history and the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    left,
    lit,
    when,
    zeroifnull,
)

from tillhouse import schemas
from tillhouse.functions import dates, money
from tillhouse.operators import history
from tillhouse.operators.cleaning import LINE_KEY
from tillhouse.operators.skew import apply_by_key
from tillhouse.plans import build
from tillhouse.plans.compaction import RawArchive, lookup_by_group
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import TABLES, Warehouse, layer_of, revenue_column
from tillhouse.queries._facts import DATED_SALES_SQL, read_lines, read_sales, total_sql
from tillhouse.queries.incremental import build_incremental_warehouse
from tillhouse.queries.warehouse import TABLE_SQL
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Table

_BY_MONTH = ("ods", "dwd")

# Names of the customer count column in tables that have no customer_id.
_CUSTOMER_COUNTS = ("customer_count", "total_customers", "total_users")


def _customer_measures(name: str) -> tuple[str, str]:
    """Return SQL aggregates for customer and anonymous row counts, valid in Spark and DuckDB."""
    if "customer_id" in TABLES[name]:
        return "count(DISTINCT customer_id)", "count(*) - count(customer_id)"
    (count_col,) = (column for column in _CUSTOMER_COUNTS if column in TABLES[name])
    return f"CAST(coalesce(sum({count_col}), 0) AS bigint)", "CAST(0 AS bigint)"


def _customer_counts(warehouse: Warehouse, name: str) -> DataFrame:
    customer_count, anonymous_count = map(expr, _customer_measures(name))
    revenue = F.sum(revenue_column(name)) if revenue_column(name) else lit(None)
    group_cols = schemas.MONTH if layer_of(name) in _BY_MONTH else ()
    table_stats = (
        warehouse.read(name)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            customer_count.alias("customers"),
            anonymous_count.alias("anonymous_rows"),
            revenue.cast(money.total_type()).alias("total_amount"),
        )
    )
    return table_stats.select(lit(name).alias("table_name"), "*")


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a built warehouse and count the remaining customers per table."""
    warehouse = build_incremental_warehouse(read_lines(spark, data_dir))
    build.resume(spark, warehouse.root)
    months = erase_customers(
        spark, warehouse.root, read_input(spark, data_dir, "erasure_requests")
    )

    table_stats = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (_customer_counts(warehouse, name) for name in TABLES),
    )
    affected = lookup_by_group(
        array(*schemas.MONTH), dict.fromkeys(months, True), "boolean"
    )
    by_month = left("table_name", lit(3)).isin(*_BY_MONTH)
    return table_stats.withColumn(
        "affected", when(by_month, coalesce(affected, lit(False)))
    )


def _customer_counts_sql(name: str) -> str:
    table_sql, revenue_expr = TABLE_SQL[name]
    customer_count, anonymous_count = _customer_measures(name)
    by_month = layer_of(name) in _BY_MONTH
    date_expr = "invoice_date" if by_month else "NULL::DATE"
    return f"""
    SELECT '{name}' AS table_name, year({date_expr})::INT AS year, month({date_expr})::INT AS month,
        count(*) AS row_count, {customer_count} AS customers, {anonymous_count} AS anonymous_rows,
        sum({revenue_expr})::DECIMAL(14, 2) AS total_amount
    FROM ({table_sql}) {"GROUP BY 2, 3" if by_month else ""}
    """


CUSTOMER_ERASURE_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(customer_id IN (SELECT customer_id FROM erasure_requests), false) AS listed
    FROM main.invoice_lines),
invoice_lines AS (SELECT * REPLACE (if(listed, NULL, customer_id) AS customer_id) FROM marked)
SELECT *, CASE WHEN table_name[:3] IN {_BY_MONTH} THEN EXISTS (
    FROM marked WHERE listed AND year(invoice_date) IS NOT DISTINCT FROM year
        AND month(invoice_date) IS NOT DISTINCT FROM month) END AS affected
FROM ({" UNION ALL ".join(map(_customer_counts_sql, TABLES))})
"""


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the raw layer by day, compact small files and return monthly stats."""
    archive = RawArchive(spark, f"{create_scratch_folder(spark)}/ods_retail.parquet")
    archive.table.overwrite(
        read_lines(spark, data_dir).withColumns(dates.month_fields())
    )
    archive.append_deliveries(read_input(spark, data_dir, "invoice_feed"))
    files_before = archive.file_counts()
    rewritten = archive.compact()

    def aggregate_by_line_key(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*schemas.MONTH, *LINE_KEY).agg(
            count("*").alias("copies"), F.sum("quantity").alias("quantity")
        )

    month_key = array(*schemas.MONTH)
    line_key_stats = apply_by_key(
        archive.table.read(), "invoice_no", aggregate_by_line_key
    )
    monthly_stats = line_key_stats.groupBy(*schemas.MONTH).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("line_keys"),
        zeroifnull(F.sum("quantity")).alias("total_quantity"),
    )
    return monthly_stats.withColumns(
        {
            "files_before": lookup_by_group(month_key, files_before, "bigint"),
            "files_after": lookup_by_group(month_key, archive.file_counts(), "bigint"),
            "rewritten": lookup_by_group(
                month_key, {key: key in rewritten for key in files_before}, "boolean"
            ),
        }
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer metrics as an SCD Type 2 table for point-in-time lookups."""
    path = f"{create_scratch_folder(spark)}/customer_history.parquet"
    table = Table(spark, path, history.CUSTOMER_HISTORY_SCHEMA)
    sales = read_sales(spark, data_dir, "customer_id", "country")
    table.overwrite(history.customer_history(sales, read_lines(spark, data_dir)))
    return table.read()


CUSTOMER_HISTORY_SQL = f"""
WITH sales AS (SELECT * FROM ({DATED_SALES_SQL}) WHERE customer_id IS NOT NULL),
periods AS (
    SELECT customer_id, country, order_date AS valid_from,
        lead(order_date) OVER (PARTITION BY customer_id, country ORDER BY order_date) AS valid_to
    FROM sales GROUP BY 1, 2, 3)
SELECT p.*, min(order_date) AS first_order_date, count(DISTINCT order_date) AS order_days,
    count(DISTINCT invoice_no) AS total_orders, count(DISTINCT stock_code) AS product_count,
    sum(quantity)::BIGINT AS total_quantity, {total_sql("amount")} AS total_amount
FROM periods p JOIN sales s ON s.customer_id = p.customer_id
    AND s.country IS NOT DISTINCT FROM p.country AND order_date <= valid_from
GROUP BY 1, 2, 3, 4
"""


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales fact table and three dimensions, merge the feed and return the joined rows."""
    star = StarSchema(build_incremental_warehouse(read_lines(spark, data_dir)))
    star.load()
    star.warehouse.merge(
        read_input(spark, data_dir, "invoice_feed"), "feed", star.refresh
    )
    dimension_keys = ("product_key", "customer_key", "date_key")
    return star.sales().select(
        *LINE_KEY,
        *dimension_keys,
        "customer_id",
        "country",
        "order_date",
        "quantity",
        "amount",
    )
