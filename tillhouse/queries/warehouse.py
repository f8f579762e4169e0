"""Warehouse build queries: full builds, per-layer builds, restart recovery and quality gates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions import money
from tillhouse.plans import build, gate
from tillhouse.plans.figures import log_metrics
from tillhouse.plans.warehouse import LAYERS, TABLES, Warehouse, layer_of
from tillhouse.queries import summaries
from tillhouse.queries._facts import RETURNS_SQL, SALES_SQL, read_lines, total_sql
from tillhouse.queries.exports import ODS_LOAD_SQL
from tillhouse.sources.exports import unpack_exports
from tillhouse.sources.inputs import input_path, read_input
from tillhouse.sources.scratch import create_scratch_folder

# Table name -> (query with the same row count as the table, revenue column or NULL).
TABLE_SQL = {
    "ods_retail": ("SELECT * FROM invoice_lines", "NULL"),
    "dwd_retail_detail": (SALES_SQL, "amount"),
    "dwd_return_detail": (RETURNS_SQL, "NULL"),
    "dws_user": (summaries.CUSTOMER_SUMMARY_SQL, "total_amount"),
    "dws_product": (summaries.PRODUCT_SUMMARY_SQL, "total_amount"),
    "dws_daily": (summaries.DAILY_SUMMARY_SQL, "total_amount"),
    "dws_country": (summaries.COUNTRY_SUMMARY_SQL, "total_amount"),
    "ads_rfm": (summaries.CUSTOMER_SUMMARY_SQL, "total_amount"),
    "ads_monthly_trend": (summaries.MONTHLY_TREND_SQL, "total_amount"),
    "ads_top_products": (summaries.TOP_PRODUCTS_SQL, "total_amount"),
    "ads_repurchase_rate": (summaries.REPURCHASE_RATE_SQL, "NULL"),
}

_INVENTORY_SQL = " UNION ALL ".join(f"""
    SELECT '{layer_of(name)}' AS layer, '{name}' AS table_name, count(*) AS row_count,
        {len(TABLES[name])} AS column_count, sum({revenue_expr})::DECIMAL(14, 2) AS total_amount
    FROM ({table_sql})
    """ for name, (table_sql, revenue_expr) in TABLE_SQL.items())


def _build_up_to(spark: SparkSession, data_dir: str, last_layer: str) -> Warehouse:
    """Build a new warehouse from the stored invoice lines, up to and including ``last_layer``."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark), input_path(data_dir, "invoice_lines")
    )
    for layer in LAYERS[1 : LAYERS.index(last_layer) + 1]:
        build.run_layer(warehouse, layer)
    return warehouse


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eleven tables from the CSV exports and return each table's size and revenue."""
    folder = create_scratch_folder(spark)
    unpack_exports(read_input(spark, data_dir, "invoice_csv"), f"{folder}/exports")
    return build.build_warehouse(spark, f"{folder}/exports", folder).inventory()


WAREHOUSE_BUILD_SQL = f"WITH invoice_lines AS ({ODS_LOAD_SQL}) {_INVENTORY_SQL}"


def dwd_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw layer, write the sales and returns tables, and return the sales."""
    warehouse = _build_up_to(spark, data_dir, "dwd")
    log_metrics(warehouse, "dwd")
    return warehouse.read("dwd_retail_detail")


DWD_CLEAN_SQL = SALES_SQL


def dws_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four sales summary tables and return each row's key, order count and revenue."""
    warehouse = _build_up_to(spark, data_dir, "dws")
    log_metrics(warehouse, "dws")

    def read_summary(name: str) -> DataFrame:
        df = warehouse.read(name).withColumnRenamed("total_orders", "order_count")
        return df.withColumn("table_name", lit(name))

    combined = read_summary("dws_user")
    for name in ("dws_product", "dws_daily", "dws_country"):
        combined = combined.unionByName(read_summary(name), allowMissingColumns=True)
    key_cols = ("customer_id", "stock_code", "order_date", "country")
    return combined.select("table_name", *key_cols, "order_count", "total_amount")


DWS_AGGREGATE_SQL = f"""
SELECT table_name, customer_id, stock_code, order_date, country,
    coalesce(order_count, total_orders) AS order_count, total_amount
FROM (
    SELECT 'dws_user' AS table_name, * FROM ({summaries.CUSTOMER_SUMMARY_SQL})
    UNION ALL BY NAME SELECT 'dws_product' AS table_name, * FROM ({summaries.PRODUCT_SUMMARY_SQL})
    UNION ALL BY NAME SELECT 'dws_daily' AS table_name, * FROM ({summaries.DAILY_SUMMARY_SQL})
    UNION ALL BY NAME SELECT 'dws_country' AS table_name, * FROM ({summaries.COUNTRY_SUMMARY_SQL}))
"""


def ads_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four business reports as CSV and return each row's key and two main metrics."""
    return report_listing(_build_up_to(spark, data_dir, "ads"))


def report_listing(warehouse: Warehouse) -> DataFrame:
    """Union the four CSV reports, projecting each row to its key and two main metrics."""

    def project_report(
        name: str, item_expr: str, integer_col: str, decimal_col: str
    ) -> DataFrame:
        return warehouse.read_report(name).select(
            lit(name).alias("report"),
            expr(item_expr).cast("string").alias("item"),
            col(integer_col).cast("bigint").alias("tally"),
            col(decimal_col).cast(money.total_type()).alias("figure"),
        )

    month_expr = "lpad(year, 4, '0') || '-' || lpad(month, 2, '0')"
    return (
        project_report("ads_monthly_trend", month_expr, "total_orders", "total_amount")
        .union(project_report("ads_top_products", "stock_code", "rank", "total_amount"))
        .union(
            project_report(
                "ads_repurchase_rate", "NULL", "repurchase_users", "repurchase_rate_pct"
            )
        )
        .union(project_report("ads_rfm", "customer_id", "f", "m"))
    )


ADS_METRICS_SQL = f"""
SELECT 'ads_monthly_trend' AS report, printf('%04d-%02d', year, month) AS item,
    total_orders AS tally, total_amount AS figure
FROM ({summaries.MONTHLY_TREND_SQL})
UNION ALL
SELECT 'ads_top_products', nullif(stock_code, ''), rank, total_amount
FROM ({summaries.TOP_PRODUCTS_SQL})
UNION ALL
SELECT 'ads_repurchase_rate', NULL, repurchase_users, repurchase_rate_pct::DECIMAL(14, 2)
FROM ({summaries.REPURCHASE_RATE_SQL})
UNION ALL
SELECT 'ads_rfm', customer_id::VARCHAR, total_orders, total_amount
FROM ({summaries.CUSTOMER_SUMMARY_SQL})
"""


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a build interrupted in the summary layer, then resume it from the stored tables."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    build.load_lines(warehouse, read_lines(spark, data_dir))
    build.run_layer(warehouse, "dwd")
    build.run_layer(warehouse, "dws", only=["dws_user"])

    rerun_layers = build.resume(spark, warehouse.root)
    inventory = warehouse.inventory().drop("column_count")
    return inventory.withColumn("rerun", col("layer").isin(*rerun_layers))


WAREHOUSE_RESTART_SQL = f"""
SELECT * EXCLUDE (column_count), layer IN ('dws', 'ads') AS rerun FROM ({_INVENTORY_SQL})
"""


def gated_nightly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with a row-count check after each layer. A failed check blocks downstream layers."""
    checks = gate.build_with_checks(
        Warehouse(spark, create_scratch_folder(spark)),
        lambda warehouse: build.load_lines(warehouse, read_lines(spark, data_dir)),
        read_input(spark, data_dir, "row_limits"),
    )
    return gate.checks_to_dataframe(spark, checks)


GATED_NIGHTLY_BUILD_SQL = f"""
WITH checked AS (
    SELECT *, list_position({list(LAYERS)}, layer) AS step,
        coalesce(row_count < min_rows OR row_count > max_rows, false) AS failed
    FROM ({_INVENTORY_SQL}) LEFT JOIN row_limits USING (table_name)),
gated AS (SELECT *, step > min(step) FILTER (WHERE failed) OVER () AS blocked FROM checked)
SELECT layer, table_name, CASE WHEN blocked THEN NULL ELSE row_count END AS row_count,
    min_rows, max_rows,
    CASE WHEN blocked THEN 'blocked' WHEN failed THEN 'failed' ELSE 'passed' END AS status
FROM gated
"""


def warehouse_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the warehouse as SQL views and join its layers for top product revenue by country."""
    return _build_up_to(spark, data_dir, "ads").sql(f"""
        WITH markets AS (
            SELECT /*+ BROADCAST(best) */ best.rank, best.stock_code, sales.country,
                CAST(sum(sales.amount) AS {money.total_type()}) AS total_amount
            FROM dwd_retail_detail sales
            JOIN ads_top_products best ON best.stock_code <=> sales.stock_code
            GROUP BY best.rank, best.stock_code, sales.country)
        SELECT markets.*,
            try_divide(double(markets.total_amount), double(countries.total_amount))
                AS country_share
        FROM markets JOIN dws_country countries ON countries.country <=> markets.country
    """)


WAREHOUSE_SQL_VIEWS_SQL = f"""
SELECT rank, s.stock_code, s.country, {total_sql("amount")} AS total_amount,
    sum(amount) / nullif(c.total_amount, 0) AS country_share
FROM ({SALES_SQL}) s
JOIN ({summaries.TOP_PRODUCTS_SQL}) p ON p.stock_code IS NOT DISTINCT FROM s.stock_code
JOIN ({summaries.COUNTRY_SUMMARY_SQL}) c ON c.country IS NOT DISTINCT FROM s.country
GROUP BY rank, s.stock_code, s.country, c.total_amount
"""
