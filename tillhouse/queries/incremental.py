"""Incremental loads of nightly batches and back-office corrections into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions import dates
from tillhouse.operators import corrections
from tillhouse.operators.cleaning import DETAIL_COLUMNS
from tillhouse.plans import build
from tillhouse.plans.incremental import IncrementalWarehouse
from tillhouse.queries._facts import (
    LINE_KEY_SQL,
    SALES_SQL,
    SURVIVORS_SQL,
    read_lines,
    read_sales,
    sales_sql,
    deduplicate_sql,
    total_sql,
)
from tillhouse.queries.summaries import customer_summary_sql, daily_summary_sql
from tillhouse.sources.feed import split_deliveries
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import create_scratch_folder


def build_incremental_warehouse(lines: DataFrame) -> IncrementalWarehouse:
    """Build a scratch incremental warehouse from ``lines``, up to the detail (DWD) layer."""
    warehouse = IncrementalWarehouse(
        lines.sparkSession, create_scratch_folder(lines.sparkSession)
    )
    build.load_lines(warehouse, lines)
    build.run_layer(warehouse, "dwd")
    return warehouse


def _split_feed_into_deliveries(
    spark: SparkSession, data_dir: str, count: int
) -> list[tuple[str, DataFrame]]:
    batches = split_deliveries(read_input(spark, data_dir, "invoice_feed"), count)
    return [
        (f"feed-{index}", batch_df) for index, batch_df in enumerate(batches, start=1)
    ]


def nightly_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into stored sales in three batches, replaying the last to simulate a retry."""
    warehouse = build_incremental_warehouse(read_lines(spark, data_dir))
    batches = _split_feed_into_deliveries(spark, data_dir, 3)
    for batch_id, batch_df in [*batches, batches[-1]]:
        warehouse.merge(batch_df, batch_id)
    return warehouse.read("dwd_retail_detail").select(*schemas.SALE)


NIGHTLY_SALES_MERGE_SQL = sales_sql(
    deduplicate_sql("(FROM invoice_lines UNION ALL BY NAME FROM invoice_feed)")
)


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily summary and monthly trend, recomputing only the dates in each batch."""
    warehouse = build_incremental_warehouse(read_lines(spark, data_dir))
    warehouse.rebuild("dws_daily")
    refreshed_dates: set[str | None] = set()
    for batch_id, batch_df in _split_feed_into_deliveries(spark, data_dir, 2):
        refreshed_dates |= warehouse.merge(
            batch_df, batch_id, warehouse.refresh_days_and_trend
        ).days
    daily_df = warehouse.read("dws_daily")
    return daily_df.withColumn(
        "refreshed", dates.is_in_dates("order_date", refreshed_dates)
    )


DAILY_SUMMARY_REFRESH_SQL = f"""
SELECT *,
    EXISTS (FROM invoice_feed WHERE invoice_date::DATE IS NOT DISTINCT FROM order_date) AS refreshed
FROM ({daily_summary_sql(NIGHTLY_SALES_MERGE_SQL)})
"""


def customer_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the summary for affected customers only, and update recency for all customers."""
    warehouse = build_incremental_warehouse(read_lines(spark, data_dir))
    warehouse.rebuild("dws_user")
    for batch_id, batch_df in _split_feed_into_deliveries(spark, data_dir, 2):
        warehouse.merge(batch_df, batch_id, warehouse.refresh_customers)
    return warehouse.read("dws_user")


CUSTOMER_SUMMARY_REFRESH_SQL = customer_summary_sql(NIGHTLY_SALES_MERGE_SQL)


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each line's latest correction to stored sales as an update, insert or delete."""
    warehouse = build_incremental_warehouse(read_lines(spark, data_dir))
    warehouse.correct(read_input(spark, data_dir, "line_corrections"), "back-office")
    return warehouse.read("dwd_retail_detail")


CORRECTIONS_UPSERT_SQL = sales_sql(
    f"""
    SELECT * FROM (({SURVIVORS_SQL}) UNION ALL BY NAME FROM line_corrections)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {LINE_KEY_SQL} ORDER BY corrected_at DESC, correction_id DESC)
    """,
    ", correction_id IS NOT NULL AS corrected",
)


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row and revenue changes that corrections make to previously reported months."""
    return corrections.monthly_restatement(
        read_sales(spark, data_dir, *DETAIL_COLUMNS),
        read_input(spark, data_dir, "line_corrections"),
    )


_VERSION_SQL = f"""
SELECT year, month, ({LINE_KEY_SQL}) AS line, amount,
    (quantity, unit_price, customer_id, country, description) AS content
"""

MONTHLY_RESTATEMENT_SQL = f"""
SELECT coalesce(b.year, a.year) AS year, coalesce(b.month, a.month) AS month,
    count(*) - count(b.amount) AS added_rows, count(*) - count(a.amount) AS removed_rows,
    count(a.amount + b.amount) FILTER (WHERE a.content IS DISTINCT FROM b.content) AS changed_rows,
    {total_sql("b.amount")} AS amount_before, {total_sql("a.amount")} AS amount_after,
    (amount_after - amount_before)::DECIMAL(14, 2) AS amount_change
FROM ({_VERSION_SQL} FROM ({SALES_SQL})) b
FULL JOIN ({_VERSION_SQL} FROM ({CORRECTIONS_UPSERT_SQL})) a ON a.line IS NOT DISTINCT FROM b.line
GROUP BY 1, 2 HAVING added_rows + removed_rows + changed_rows > 0
"""
