"""Product names, price history and quantity outliers derived from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    percentile,
    row_number,
    struct,
    to_date,
    when,
)

from tillhouse.operators.cleaning import LINE_KEY


def product_names(sales: DataFrame) -> DataFrame:
    """Build the product dimension with each product's most frequent name and order date range."""
    name_stats = (
        sales.filter(isnotnull("stock_code"))
        .groupBy("stock_code", nullif("description", lit("")).alias("name"))
        .agg(
            count("*").alias("lines"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    sort_key = when(isnotnull("name"), struct(-col("lines"), "name"))
    return name_stats.groupBy("stock_code").agg(
        F.min(sort_key)["name"].alias("product_name"),
        count("name").alias("name_count"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Return the periods during which each product's daily modal price was unchanged.

    The modal price is the one on the most lines, with ties going to the lowest. ``valid_to`` is
    exclusive, and null for the current period. Windows process at most one row per product and day.
    """
    daily_prices = (
        sales.filter("stock_code IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("stock_code", "order_date", "unit_price")
        .count()
        .groupBy("stock_code", "order_date")
        .agg(
            F.min(struct(-col("count"), "unit_price"))["unit_price"].alias("unit_price")
        )
    )
    product_window = Window.partitionBy("stock_code")
    date_window = product_window.orderBy("order_date")
    price_changes = daily_prices.select(
        "*",
        row_number().over(date_window).alias("day_no"),
        count("*").over(product_window).alias("day_count"),
        lag("unit_price").over(date_window).alias("price_before"),
    ).filter("price_before IS DISTINCT FROM unit_price")
    next_day_no = coalesce(lead("day_no").over(date_window), col("day_count") + 1)
    return price_changes.select(
        "stock_code",
        col("order_date").alias("valid_from"),
        lead("order_date").over(date_window).alias("valid_to"),
        "unit_price",
        (next_day_no - col("day_no")).alias("selling_days"),
    )


def quantity_outliers(
    sales: DataFrame,
    returns: DataFrame,
    min_sales: int = 10,
    mad_threshold: float = 50.0,
) -> DataFrame:
    """Find sales whose quantity is more than ``mad_threshold`` MADs above the product's median.

    The median absolute deviation (MAD) is floored at 1. ``cancelled`` is true if the customer
    returned exactly that quantity within 24 hours, which usually indicates a data entry error.
    """
    upper_bound = (
        col("median_quantity") + greatest("deviation", lit(1.0)) * mad_threshold
    )
    stats = _quantity_stats(sales, min_sales)
    # The median and floored MAD are both at least 1, so most rows can be filtered before the join.
    candidates = sales.filter(col("quantity") > 1 + mad_threshold)
    outliers = candidates.join(stats, "stock_code").filter(
        col("quantity") > upper_bound
    )
    return _with_cancelled(outliers, returns).select(
        *LINE_KEY, "quantity", "amount", "median_quantity", "deviation", "cancelled"
    )


def _quantity_stats(sales: DataFrame, min_sales: int) -> DataFrame:
    """Compute each product's exact median and MAD, using a quantity histogram to limit skew."""
    median = percentile("quantity", 0.5, col("count")).over(
        Window.partitionBy("stock_code")
    )
    abs_deviation = F.abs(col("quantity") - col("median_quantity"))
    return (
        sales.groupBy("stock_code", "quantity")
        .count()
        .withColumn("median_quantity", median)
        .groupBy("stock_code", "median_quantity")
        .agg(
            percentile(abs_deviation, 0.5, col("count")).alias("deviation"),
            F.sum("count").alias("sales"),
        )
        .filter(col("sales") >= min_sales)
    )


def _with_cancelled(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Flag sales that have an offsetting return within 24 hours, using one lookup per sale.

    A match exists if the last same-day return is at or after the sale, or if the first next-day
    return is within 24 hours of it.
    """
    join_keys = ["customer_id", "stock_code", "quantity", "order_date"]
    return_times = (
        returns.withColumn("days_later", explode(lit([0, 1])))
        .withColumn("quantity", -col("quantity").cast("bigint"))
        .withColumn("order_date", date_sub(to_date("invoice_date"), "days_later"))
        .groupBy(*join_keys)
        .agg(
            expr("max(invoice_date) FILTER (WHERE days_later = 0) AS last_same_day"),
            expr("min(invoice_date) FILTER (WHERE days_later = 1) AS first_next_day"),
        )
    )
    is_cancelled = expr("""
        (last_same_day >= invoice_date OR first_next_day <= invoice_date + INTERVAL 24 HOURS)
        IS TRUE
    """)
    return sales.join(return_times, join_keys, "left").withColumn(
        "cancelled", is_cancelled
    )
