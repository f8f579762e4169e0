"""Net revenue, return rates, and matching of returns to their original sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from tillhouse.functions import dates, money
from tillhouse.functions.lines import return_value
from tillhouse.operators.running import with_running_aggregates


def customer_net_value(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute order counts and revenue net of returns per known customer, across all countries."""
    orders = (
        _union_sales_and_returns(sales, returns, "customer_id", "invoice_no", "country")
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id", "invoice_no", "country", "returned")
        .agg(money.total("amount").alias("amount"))
    )
    is_sale = ~col("returned")
    return orders.groupBy("customer_id").agg(
        count_distinct(when(is_sale, col("invoice_no"))).alias("total_orders"),
        count_distinct(when(~is_sale, col("invoice_no"))).alias("return_orders"),
        count_distinct(when(is_sale, struct("country"))).alias("country_count"),
        *_amounts(),
    )


def net_revenue_monthly(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute net revenue per month and country. Returns count in the month they were made."""
    return (
        _union_sales_and_returns(sales, returns, "invoice_date", "country")
        .withColumns({**dates.month_fields(), "country": trim("country")})
        .groupBy("year", "month", "country")
        .agg(*_line_counts(), *_amounts())
        .withColumn("return_rate_pct", _return_rate())
    )


def product_return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute lines and units sold and returned, net revenue and return rate per product."""
    return (
        _union_sales_and_returns(sales, returns, "stock_code", "quantity")
        .groupBy("stock_code")
        .agg(
            *_line_counts(),
            expr("sum(if(returned, 0, quantity)) AS sold_quantity"),
            expr("sum(if(returned, abs(nvl(quantity, 0L)), 0)) AS returned_quantity"),
            *_amounts(),
        )
        .drop("gross_amount", "returned_amount")
        .withColumn("return_rate_pct", _return_rate())
    )


def match_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before it, if any.

    This as-of join avoids generating sale-return pairs: both are unioned and ordered by time per
    customer and product, and each return takes the running maximum of the preceding sales.
    """
    columns = ("invoice_no", "stock_code", "invoice_date", "customer_id", "quantity")
    join_keys = ["customer_id", "stock_code"]
    returned_keys = returns.select(*join_keys).distinct()
    candidates = sales.filter(isnotnull("invoice_date")).join(
        returned_keys, join_keys, "semi"
    )

    sale_struct = when(
        ~col("returned"), struct("invoice_date", "invoice_no", "quantity")
    )
    timeline = with_running_aggregates(
        _union_sales_and_returns(candidates, returns, *columns).drop("amount"),
        order=["invoice_date", "returned", "invoice_no"],
        within=join_keys,
        maxima={"sale": sale_struct},
    )
    return timeline.filter("returned").select(
        *columns,
        col("sale.invoice_no").alias("sale_invoice_no"),
        col("sale.invoice_date").alias("sale_date"),
        col("sale.quantity").alias("sale_quantity"),
        datediff("invoice_date", "sale.invoice_date").alias("days_to_return"),
    )


def _union_sales_and_returns(
    sales: DataFrame, returns: DataFrame, *columns: str
) -> DataFrame:
    """Union both fact tables, with a non-negative ``amount`` and a ``returned`` flag per row."""
    flagged_sales = sales.select(*columns, "amount", lit(False).alias("returned"))
    return flagged_sales.union(returns.select(*columns, return_value(), lit(True)))


def _line_counts() -> list[Column]:
    is_return = col("returned")
    return [
        count_if(~is_return).alias("sale_rows"),
        count_if(is_return).alias("return_rows"),
    ]


def _amounts() -> list[Column]:
    gross_amount = money.total("amount", where=~col("returned"))
    returned_amount = money.total("amount", where=col("returned"))
    return [
        gross_amount.alias("gross_amount"),
        returned_amount.alias("returned_amount"),
        money.cast_to_total(gross_amount - returned_amount).alias("net_amount"),
    ]


def _return_rate() -> Column:
    return money.percent("return_rows", col("sale_rows") + col("return_rows"))
