"""Readers for the cleaned fact data used by most queries, and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_returns, clean_sales, prune_columns
from tillhouse.sources.inputs import read_input


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_input(spark, data_dir, "invoice_lines")


def read_sales(
    spark: SparkSession, data_dir: str, *detail_columns: str, by: str = "invoice_no"
) -> DataFrame:
    """Read cleaned sales, keeping customer, country and description as ``detail_columns`` require.

    Lines with the same value of ``by`` are colocated.
    """
    return clean_sales(
        prune_columns(read_lines(spark, data_dir), *detail_columns), keep_together=by
    )


def read_sales_and_returns(
    spark: SparkSession, data_dir: str, *detail_columns: str, by: str = "invoice_no"
) -> tuple[DataFrame, DataFrame]:
    """Read sales as in ``read_sales``, along with returns with the same detail columns."""
    lines = prune_columns(read_lines(spark, data_dir), *detail_columns)
    return clean_sales(lines, keep_together=by), clean_returns(lines)


LINE_KEY_SQL = "invoice_no, stock_code, invoice_date"
LINE_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
LINE_VALUE_SQL = (
    "round(quantity * unit_price::VARCHAR::DECIMAL(27, 15), 2)::DECIMAL(24, 2)"
)
IS_RETURN_SQL = "coalesce(invoice_no LIKE 'C%', false)"
IS_SALE_SQL = (
    f"coalesce(NOT {IS_RETURN_SQL} AND quantity > 0 AND unit_price > 0, false)"
)


def total_sql(amount: str, where: str = "true") -> str:
    """Return SQL for a monetary sum that defaults to 0 for empty input."""
    return f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)::DECIMAL(14, 2)"


def quotient_sql(dividend: str, divisor: str) -> str:
    """Return SQL for a non-negative quotient, rounded half up to two decimals without doubles."""
    numerator = f"(({dividend}) * 100)::HUGEINT"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    return (
        f"(((200 * {numerator} + {denominator}) // (2 * {denominator}))::BIGINT * 0.01)"
    )


def percent_sql(part: str, total: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals, or 0 if ``total`` is 0."""
    return f"coalesce({quotient_sql(f'100 * ({part})', total)}, 0)::DOUBLE"


def deduplicate_sql(relation: str, extra_tie_breakers: str = "") -> str:
    """Return SQL that deduplicates ``relation`` to one row per line key."""
    return f"""
SELECT * FROM {relation}
QUALIFY 1 = row_number() OVER (
    PARTITION BY {LINE_KEY_SQL}
    ORDER BY quantity DESC, unit_price DESC, customer_id, country, description {extra_tie_breakers})
"""


def sales_sql(lines_query: str, extra_columns: str = "") -> str:
    """Return SQL that selects the valid sales from ``lines_query``."""
    return f"""
SELECT invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, 0 AS is_return,
    invoice_date::DATE AS order_date, year(invoice_date)::INT AS year,
    month(invoice_date)::INT AS month, quarter(invoice_date)::INT AS quarter,
    (dayofweek(invoice_date) + 1)::INT AS dayofweek, hour(invoice_date)::INT AS hour,
    {LINE_VALUE_SQL}::DECIMAL(12, 2) AS amount, trim(country, ' ') AS country,
    trim(description, ' ') AS description {extra_columns}
FROM ({lines_query}) WHERE {IS_SALE_SQL}
"""


SURVIVORS_SQL = deduplicate_sql(
    "invoice_lines", ", src_amount, src_year, src_month, src_day, src_hour, src_weekday"
)
SALES_SQL = sales_sql(SURVIVORS_SQL)
DATED_SALES_SQL = f"SELECT * FROM ({SALES_SQL}) WHERE order_date IS NOT NULL"
RETURNS_SQL = f"SELECT *, 1 AS is_return FROM ({SURVIVORS_SQL}) WHERE {IS_RETURN_SQL}"
