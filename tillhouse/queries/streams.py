"""Streaming queries that replay archived input, stopping and restarting between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries._facts import (
    IS_RETURN_SQL,
    read_lines,
    sales_sql,
    deduplicate_sql,
    total_sql,
)
from tillhouse.queries.exports import PARSED_RECORDS_SQL
from tillhouse.queries.segments import RFM_ASSIGN_SQL, rfm_assign
from tillhouse.queries.summaries import customer_summary_sql, daily_summary_sql
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming import live_tables, monitors
from tillhouse.streaming.alerts import QuickReturnAlerts
from tillhouse.streaming.ingest import ExportIngest
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.replay import replay_exports, replay_feed
from tillhouse.streaming.segments import LiveSegments
from tillhouse.streaming.visits import OrderSessions

_DATED_MESSAGES_SQL = (
    "SELECT DISTINCT * FROM invoice_feed WHERE invoice_date IS NOT NULL"
)
_LIVE_SALES_SQL = sales_sql(_DATED_MESSAGES_SQL, ", feed_id, sent_at")


def _replay(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay_feed(job, read_input(job.spark, data_dir, "invoice_feed"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from a landing folder exactly once, even across a restart."""
    job = ExportIngest(spark, create_scratch_folder(spark))
    return replay_exports(job, read_input(spark, data_dir, "invoice_csv"))


STREAM_CSV_INGEST_SQL = PARSED_RECORDS_SQL


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update cleaned sales and returns from the feed, matching batch cleaning."""
    return _replay(live_tables.LiveSales(spark, create_scratch_folder(spark)), data_dir)


STREAM_CLEAN_SALES_SQL = sales_sql(deduplicate_sql("invoice_feed"))


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily summary from the feed, matching the nightly build."""
    return _replay(
        live_tables.LiveDailySummary(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_DAILY_SUMMARY_SQL = daily_summary_sql(STREAM_CLEAN_SALES_SQL)


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's recency, frequency and monetary value (RFM) from the feed."""
    return _replay(
        live_tables.LiveCustomers(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_CUSTOMER_RFM_SQL = f"""
SELECT customer_id, country, last_order_date,
    recency_days AS r, total_orders AS f, total_amount AS m
FROM ({customer_summary_sql(STREAM_CLEAN_SALES_SQL)})
"""


def stream_segment_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four segment centroids as orders arrive and return their values per batch."""
    job = LiveSegments(spark, create_scratch_folder(spark))
    job.initialise(read_lines(spark, data_dir))
    return _replay(job, data_dir)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by hour and country, reporting lines sent over 24 hours late separately."""
    return _replay(
        monitors.HourlyRevenue(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', invoice_date) AS window_start, country,
    count(*) FILTER (WHERE NOT late) AS line_count,
    {total_sql("amount", "NOT late")} AS total_amount,
    count(*) FILTER (WHERE late) AS late_lines, {total_sql("amount", "late")} AS late_amount
FROM (SELECT *, sent_at > invoice_date + INTERVAL 24 HOURS AS late FROM ({_LIVE_SALES_SQL}))
GROUP BY 1, 2
"""


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily streaming revenue to static customer segments built from historical data."""
    job = monitors.SegmentRevenue(
        spark, create_scratch_folder(spark), rfm_assign(spark, data_dir)
    )
    return _replay(job, data_dir)


STREAM_SEGMENT_REVENUE_SQL = f"""
SELECT order_date,
    CASE WHEN s.customer_id IS NULL THEN 'anonymous'
         ELSE coalesce(c.user_segment, 'unsegmented') END AS user_segment,
    count(*) AS line_count, {total_sql("amount")} AS total_amount
FROM ({_LIVE_SALES_SQL}) s LEFT JOIN ({RFM_ASSIGN_SQL}) c
    ON s.customer_id = c.customer_id AND s.country IS NOT DISTINCT FROM c.country
GROUP BY 1, 2
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the feed's top 20 products by revenue in each sliding seven-day window."""
    return _replay(
        monitors.TrendingProducts(spark, create_scratch_folder(spark)), data_dir
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY sum(amount) DESC, stock_code)::INT
        AS rank,
    stock_code, {total_sql("amount")} AS total_amount, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, order_date - unnest(range(7))::INT AS window_start FROM ({_LIVE_SALES_SQL}))
WHERE stock_code IS NOT NULL GROUP BY window_start, stock_code QUALIFY rank <= 20
"""


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders so that a split order doesn't count as a repurchase."""
    return _replay(OrderSessions(spark, create_scratch_folder(spark)), data_dir)


STREAM_ORDER_SESSIONS_SQL = f"""
WITH sales AS (SELECT * FROM ({_LIVE_SALES_SQL}) WHERE customer_id IS NOT NULL),
starts AS (
    SELECT customer_id, invoice_date AS session_start FROM sales
    QUALIFY coalesce(
        invoice_date - INTERVAL 30 MINUTES
            > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date),
        true))
SELECT sales.customer_id, session_start, max(invoice_date) AS session_end, count(*) AS line_count,
    count(DISTINCT invoice_no) AS order_count, {total_sql("amount")} AS total_amount
FROM sales ASOF JOIN starts
    ON sales.customer_id = starts.customer_id AND invoice_date >= session_start
GROUP BY 1, 2
"""


def stream_quick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a customer returns a product within 24 hours of buying it."""
    return _replay(QuickReturnAlerts(spark, create_scratch_folder(spark)), data_dir)


STREAM_QUICK_RETURNS_SQL = f"""
SELECT s.feed_id AS sale_feed_id, r.feed_id AS return_feed_id, customer_id, stock_code,
    s.quantity AS sale_quantity, r.quantity AS return_quantity,
    date_sub('minute', s.invoice_date, r.invoice_date)::INT AS minutes_between
FROM ({_LIVE_SALES_SQL}) s
JOIN (SELECT * FROM ({_DATED_MESSAGES_SQL}) WHERE {IS_RETURN_SQL}) r USING (customer_id, stock_code)
WHERE r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOURS
"""
