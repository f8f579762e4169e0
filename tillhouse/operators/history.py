"""Point-in-time history (SCD Type 2) of the customer summary, which is overwritten nightly."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lead

from tillhouse import schemas
from tillhouse.functions import money
from tillhouse.operators.skew import aggregate_per_value
from tillhouse.operators.summaries import CUSTOMER_KEY, order_totals

CUSTOMER_HISTORY_SCHEMA = {
    "customer_id": "bigint",
    "country": "string",
    "valid_from": "date",
    "valid_to": "date",
    "first_order_date": "date",
    "order_days": "bigint",
    "total_orders": "bigint",
    "product_count": "bigint",
    "total_quantity": "bigint",
    "total_amount": schemas.TOTAL,
}


def customer_history(sales: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Compute cumulative metrics per customer and order date, valid until their next order date.

    Invoices and products are counted on the date they first appear, which turns running distinct
    counts into running sums. Each customer's window has at most one row per day, bounding its size.
    If ``sales`` is not materialized, pass its source ``lines`` so that the tasks can be sized.
    """
    customer_sales = sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    first_invoice_date = F.min("order_date").over(
        Window.partitionBy(*CUSTOMER_KEY, "invoice_no")
    )
    orders = order_totals(customer_sales, "country", "order_date").withColumn(
        "is_new", isnotnull("invoice_no") & (col("order_date") == first_invoice_date)
    )
    first_purchase_date = F.min("order_date").alias("order_date")
    products = aggregate_per_value(
        customer_sales, CUSTOMER_KEY, "stock_code", first_purchase_date, lines
    )
    daily_totals = (
        orders.unionByName(products, allowMissingColumns=True)
        .groupBy(*CUSTOMER_KEY, col("order_date").alias("valid_from"))
        .agg(
            count_if("is_new").alias("new_orders"),
            count("stock_code").alias("new_products"),
            F.sum("quantity").alias("quantity"),
            money.total("amount").alias("amount"),
        )
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("valid_from")

    def running_sum(name: str) -> Column:
        return F.sum(name).over(customer_window)

    return daily_totals.select(
        *CUSTOMER_KEY,
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
        F.min("valid_from").over(customer_window).alias("first_order_date"),
        count("*").over(customer_window).alias("order_days"),
        running_sum("new_orders").alias("total_orders"),
        running_sum("new_products").alias("product_count"),
        running_sum("quantity").alias("total_quantity"),
        money.cast_to_total(running_sum("amount")).alias("total_amount"),
    )


def snapshot_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the ``customer_history`` rows that were valid at the end of the ``as_of`` date."""
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & not_expired)
