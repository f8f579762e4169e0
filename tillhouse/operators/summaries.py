"""Aggregations of the sales fact by customer, product, day and country.

Distinct counts are exact. Spark shuffles them by grouping key and value, so a heavily skewed
country or account is still distributed across all tasks.

The optional ``lines`` argument holds the stored source rows that the sales were cleaned from. It is
only used to size tasks, and is unnecessary if the sales are already materialized.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse import schemas
from tillhouse.functions import dates, money
from tillhouse.operators.relational import join_null_safe
from tillhouse.operators.skew import apply_by_key, aggregate_per_value

# Someone who buys from two countries counts as two customers, unless a report says otherwise.
CUSTOMER_KEY = ("customer_id", "country")


def latest_order_date(sales: DataFrame) -> Column:
    """Return the latest order date, the reference date for recency, as a scalar subquery."""
    return sales.agg(F.max("order_date")).scalar()


def customer_totals(
    sales: DataFrame, by_country: bool = True, lines: DataFrame | None = None
) -> DataFrame:
    """Build the customer summary except recency, the one column that depends on other customers."""
    keys = CUSTOMER_KEY if by_country else ("customer_id",)
    customer_sales = sales.filter(isnotnull("customer_id"))
    totals = (
        order_totals(customer_sales, *keys[1:], "order_date")
        .groupBy(*keys)
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_date").alias("order_days"),
            count_distinct("invoice_no").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            money.total("amount").alias("total_amount"),
        )
    )
    average = money.average("total_amount", "total_orders")
    return with_product_count(totals, customer_sales, keys, lines).withColumn(
        "avg_order_amount", average
    )


def with_product_count(
    summary: DataFrame,
    sales: DataFrame,
    keys: Sequence[str],
    lines: DataFrame | None = None,
) -> DataFrame:
    """Add the distinct ``product_count`` to a ``summary`` of ``sales`` grouped by ``keys``.

    It is computed separately because it is the only metric that needs line-level data.
    """
    # A struct join key is null-safe and lets Spark eliminate the join when the count is unused.
    join_key = struct(*keys)
    counts = (
        aggregate_per_value(sales, keys, "stock_code", count("*"), lines)
        .groupBy(join_key.alias("_group"))
        .agg(count("stock_code").alias("product_count"))
    )
    joined = summary.join(counts, join_key == col("_group"), "left")
    return joined.select(
        *summary.columns, zeroifnull("product_count").alias("product_count")
    )


def with_recency(customers: DataFrame, as_of: Column | date | None) -> DataFrame:
    """Set ``recency_days`` to the days from each customer's last order to ``as_of``."""
    return customers.withColumn("recency_days", datediff(lit(as_of), "last_order_date"))


def summarise_customers(
    sales: DataFrame,
    by_country: bool = True,
    as_of: date | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Compute orders, spend and recency for each identified customer, per country by default.

    Recency is relative to ``as_of``, which defaults to the latest sale, including anonymous sales.
    """
    totals = customer_totals(sales, by_country, lines)
    return with_recency(totals, as_of or latest_order_date(sales))


def product_revenue(sales: DataFrame) -> DataFrame:
    """Compute only ``total_amount`` per product, which is sufficient for ranking."""
    return sales.groupBy("stock_code").agg(money.total("amount").alias("total_amount"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Build the product summary without descriptions. Sales partitioned by product aren't shuffled.

    Each line is exploded into an invoice row, which carries the measures, and a customer row. With
    two distinct counts, Spark would expand it to three rows and shuffle regardless of partitioning.
    """
    by_invoice = col("_by_invoice")
    exploded = sales.withColumn("_by_invoice", explode(lit([True, False]))).select(
        "stock_code",
        when(~by_invoice, col("customer_id")).alias("customer_id"),
        *(
            when(by_invoice, col(name)).alias(name)
            for name in ("invoice_no", "quantity", "amount", "unit_price")
        ),
    )
    return (
        exploded.groupBy("stock_code", "invoice_no", "customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("quantity", "amount", "unit_price")),
            count("unit_price").alias("prices"),
        )
        .groupBy("stock_code")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            money.total("amount").alias("total_amount"),
            count("invoice_no").alias("order_count"),
            count("customer_id").alias("customer_count"),
            money.safe_ratio(F.sum("unit_price"), F.sum("prices")).alias(
                "avg_unit_price"
            ),
        )
    )


def summarise_products(sales: DataFrame, stored: bool = False) -> DataFrame:
    """Compute units, revenue, orders, customers, unweighted mean price and description per product.

    If the sales are ``stored``, they are first repartitioned by product into tasks of bounded size.
    """
    if stored:
        totals = apply_by_key(sales, "stock_code", product_totals, weight=2)
    else:
        totals = product_totals(sales)
    return with_descriptions(totals, sales).select(*schemas.PRODUCT_SUMMARY)


def with_descriptions(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Set each product's ``description`` to its most frequent non-empty value.

    It is computed separately because aggregating strings would force a sort-based aggregation for
    the distinct counts.
    """
    sort_key = struct(expr("nvl(description, '') = ''"), -col("count"), "description")
    descriptions = (
        sales.groupBy("stock_code", "description")
        .count()
        .groupBy("stock_code")
        .agg(F.min(sort_key)["description"].alias("description"))
    )
    return join_null_safe(products.drop("description"), descriptions, ["stock_code"])


def recount_customers(summary: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """Recompute ``customer_count`` from ``sales`` for a ``summary`` grouped by ``key``."""
    counts = sales.groupBy(key).agg(
        count_distinct("customer_id").alias("customer_count")
    )
    return join_null_safe(summary.drop("customer_count"), counts, [key])


def summarise_days(sales: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Compute daily orders, revenue, units, products and customers. Undated sales share one row."""
    orders = order_totals(sales, "order_date")
    totals = orders.groupBy("order_date").agg(
        count_distinct("invoice_no").alias("order_count"),
        money.total("amount").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
        count_distinct("customer_id").alias("customer_count"),
    )
    totals = with_product_count(totals, sales, ["order_date"], lines)
    return totals.withColumns(dates.calendar_fields("order_date")).select(
        *schemas.DAILY_SUMMARY
    )


def summarise_countries(sales: DataFrame) -> DataFrame:
    """Compute orders, revenue and customers per country."""
    return (
        order_totals(sales, "country")
        .groupBy("country")
        .agg(
            count_distinct("invoice_no").alias("order_count"),
            money.total("amount").alias("total_amount"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )


def order_totals(sales: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Sum ``quantity`` and ``amount`` by invoice, customer and the given dimensions.

    Spark expands each row once per distinct count and grouping set. Reports that don't need product
    detail use this pre-aggregation so that Spark expands orders rather than lines.
    """
    return sales.groupBy(*dimensions, "invoice_no", "customer_id").agg(
        F.sum("quantity").alias("quantity"), money.total("amount").alias("amount")
    )
