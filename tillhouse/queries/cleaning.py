"""Data cleaning queries and data quality audits for invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, quality
from tillhouse.queries._facts import (
    IS_RETURN_SQL,
    IS_SALE_SQL,
    LINE_COLUMNS_SQL,
    LINE_KEY_SQL,
    LINE_VALUE_SQL,
    RETURNS_SQL,
    SALES_SQL,
    SURVIVORS_SQL,
    percent_sql,
    read_lines,
    read_sales,
    total_sql,
)
from tillhouse.sources.inputs import read_input


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deterministically to one unmodified row per invoice, product and timestamp."""
    return cleaning.deduplicate(read_lines(spark, data_dir), keep_together="invoice_no")


DEDUP_LINES_SQL = SURVIVORS_SQL


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the deduplicated lines of return invoices, preserving their raw values."""
    return cleaning.clean_returns(read_lines(spark, data_dir))


RETURN_LINES_SQL = RETURNS_SQL


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines with their rejection reason so they can be corrected."""
    return cleaning.rejected_lines(read_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
SELECT {LINE_COLUMNS_SQL},
    CASE WHEN quantity IS NULL THEN 'missing_quantity'
         WHEN quantity <= 0 THEN 'nonpositive_quantity'
         WHEN unit_price IS NULL THEN 'missing_price'
         ELSE 'nonpositive_price' END AS reason
FROM ({SURVIVORS_SQL}) WHERE NOT {IS_RETURN_SQL} AND NOT {IS_SALE_SQL}
"""


def raw_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per month and in total to detect missing or duplicate exports."""
    return quality.raw_monthly_volume(read_lines(spark, data_dir))


RAW_MONTHLY_VOLUME_SQL = """
SELECT coalesce(src_year, year(invoice_date))::INT AS year,
    coalesce(src_month, month(invoice_date))::INT AS month,
    count(*) AS row_count, (SELECT count(*) FROM invoice_lines) AS total_rows
FROM invoice_lines GROUP BY 1, 2
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome (duplicate, sale, return, rejected) and compute the return rate."""
    return quality.cleaning_audit(read_lines(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
        (SELECT count(*) FROM ({SURVIVORS_SQL})) AS deduped_rows,
        (SELECT count(*) FROM ({SALES_SQL})) AS sale_rows,
        (SELECT count(*) FROM ({RETURNS_SQL})) AS return_rows)
SELECT raw_rows, deduped_rows, raw_rows - deduped_rows AS duplicate_rows, sale_rows, return_rows,
    deduped_rows - sale_rows - return_rows AS rejected_rows,
    {percent_sql("return_rows", "sale_rows + return_rows")} AS return_rate_pct
FROM counts
"""


def sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sales for null customer IDs and dates, date range and distinct country count."""
    return quality.sales_quality(read_sales(spark, data_dir, "customer_id", "country"))


SALES_QUALITY_SQL = f"""
WITH sales AS ({SALES_SQL})
SELECT count(*) AS sale_rows, count(*) - count(customer_id) AS missing_customer_rows,
    count(*) - count(order_date) AS undated_rows,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (SELECT count(*) FROM (SELECT DISTINCT country FROM sales)) AS country_count
FROM sales
"""


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct country value in sales to its canonical (most frequent) spelling."""
    return quality.country_spellings(read_sales(spark, data_dir, "country"))


COUNTRY_SPELLINGS_SQL = f"""
SELECT country, count(*) AS sale_rows, first_value(country) OVER (
    PARTITION BY lower(trim(country, ' ' || chr(9) || chr(160)))
    ORDER BY count(*) DESC, country) AS main_spelling
FROM ({SALES_SQL}) GROUP BY country
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates with conflicting quantity or price, and the revenue dropped with them."""
    return quality.duplicate_conflicts(read_lines(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""
WITH versions AS (
    SELECT {LINE_KEY_SQL}, count(*) AS copies,
        CASE WHEN {IS_SALE_SQL} THEN {LINE_VALUE_SQL} ELSE 0 END AS amount,
        row_number() OVER (
            PARTITION BY {LINE_KEY_SQL} ORDER BY quantity DESC, unit_price DESC) AS place
    FROM invoice_lines GROUP BY {LINE_KEY_SQL}, quantity, unit_price)
SELECT {LINE_KEY_SQL}, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    {total_sql("amount", "place = 1")}::DECIMAL(12, 2) AS kept_amount,
    {total_sql("amount", "place > 1")} AS dropped_amount
FROM versions GROUP BY ALL HAVING count(*) > 1
"""


def source_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the source's amount and calendar fields and recomputed values."""
    return quality.source_field_audit(read_lines(spark, data_dir))


SOURCE_FIELD_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_rows,
        count({name}) - count({match_condition}) AS unchecked_rows,
        count(*) FILTER (WHERE {match_condition}) AS matching_rows,
        count(*) FILTER (WHERE NOT ({match_condition})) AS differing_rows
    FROM invoice_lines
    """
    for name, match_condition in {
        "src_amount": "abs(src_amount - quantity * unit_price) < 0.005",
        "src_year": "src_year = year(invoice_date)",
        "src_month": "src_month = month(invoice_date)",
        "src_day": "src_day = day(invoice_date)",
        "src_hour": "src_hour = hour(invoice_date)",
        "src_weekday": "src_weekday = dayname(invoice_date)",
    }.items()
)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw line amounts with reported revenue by month."""
    return quality.revenue_reconciliation(read_lines(spark, data_dir))


REVENUE_RECONCILIATION_SQL = f"""
WITH lines AS (
    SELECT *, {LINE_VALUE_SQL} AS value, {IS_RETURN_SQL} AS returned, {IS_SALE_SQL} AS sold,
        1 = row_number() OVER (
            PARTITION BY {LINE_KEY_SQL}
            ORDER BY quantity DESC, unit_price DESC, customer_id) AS kept
    FROM invoice_lines)
SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    {total_sql("value")} AS raw_amount,
    {total_sql("value", "NOT kept")} AS duplicate_amount,
    {total_sql("value", "kept AND returned")} AS return_amount,
    {total_sql("value", "kept AND NOT returned AND NOT sold")} AS rejected_amount,
    {total_sql("value", "kept AND sold")} AS sales_amount,
    {total_sql("value", "kept AND sold AND customer_id IS NULL")} AS anonymous_amount
FROM lines GROUP BY 1, 2
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late messages, redeliveries and the oldest affected invoice date per send date."""
    return quality.feed_lateness(read_input(spark, data_dir, "invoice_feed"))


FEED_LATENESS_SQL = """
SELECT sent_at::DATE AS sent_day, count(DISTINCT feed_id) AS messages,
    count(*) - messages AS redeliveries,
    count(DISTINCT feed_id) FILTER (WHERE delay IS NULL) AS undated,
    count(DISTINCT feed_id) FILTER (WHERE sent_at < invoice_date) AS sent_early,
    count(DISTINCT feed_id) FILTER (WHERE delay > INTERVAL 1 DAY) AS late_over_1d,
    count(DISTINCT feed_id) FILTER (WHERE delay > INTERVAL 7 DAYS) AS late_over_7d,
    count(DISTINCT feed_id) FILTER (WHERE delay > INTERVAL 30 DAYS) AS late_over_30d,
    min(invoice_date)::DATE AS oldest_invoice_day
FROM (SELECT *, sent_at - invoice_date AS delay FROM invoice_feed) GROUP BY 1
"""
