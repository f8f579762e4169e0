"""Business reports built from the summary tables rather than the sales fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    max_by,
    struct,
    try_divide,
    when,
)

from tillhouse.functions import money
from tillhouse.operators.relational import revenue_order, top

TOP_PRODUCTS = 20


def monthly_trend(days: DataFrame) -> DataFrame:
    """Roll up the daily summary by month.

    Daily counts are summed, so ``total_customers`` counts customer-days and an invoice is counted
    once for each day it spans. Use ``retention.monthly_activity`` for distinct customer counts.
    """
    return (
        days.groupBy("year", "month")
        .agg(
            F.sum("order_count").alias("total_orders"),
            money.total("total_amount").alias("total_amount"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("customer_count").alias("total_customers"),
            F.count("order_date").alias("active_days"),
        )
        .withColumn("avg_daily_amount", money.average("total_amount", "active_days"))
    )


def top_products(products: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``count`` rows of the product summary, ranked by revenue."""
    return top(products, revenue_order("stock_code"), count)


def top_countries(countries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of the country summary, ranked by revenue."""
    return top(countries, revenue_order("country"), count)


def repurchase_rate(customers: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return one row with the share of customer summary rows having at least ``min_orders`` orders."""
    return customers.agg(
        F.count("*").alias("total_users"),
        count_if(col("total_orders") >= min_orders).alias("repurchase_users"),
    ).withColumn(
        "repurchase_rate_pct", money.percent("repurchase_users", "total_users")
    )


def headline_metrics(
    customers: DataFrame, days: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one row of summary row counts, mean customer spend and orders, and mean daily revenue."""
    mean_amount = money.safe_ratio(F.sum("total_amount"), F.count("*"))
    daily_stats = days.agg(
        struct(F.count("*").alias("days"), mean_amount.alias("amount"))
    ).scalar()
    return customers.agg(
        F.count("*").alias("user_count"),
        mean_amount.alias("avg_user_amount"),
        avg("total_orders").alias("avg_user_orders"),
    ).select(
        "*",
        daily_stats["days"].alias("trading_days"),
        daily_stats["amount"].alias("avg_daily_amount"),
        products.agg(F.count("*")).scalar().alias("product_count"),
        countries.agg(F.count("*")).scalar().alias("country_count"),
    )


def headline_metrics_from_sales(sales: DataFrame) -> DataFrame:
    """Compute ``headline_metrics`` in a single pass over ``sales``, without the summary tables."""
    grains = {
        "customer": ["customer_id", "country", "invoice_no"],
        "day": ["order_date"],
        "product": ["stock_code"],
    }
    group_cols = [name for cols in grains.values() for name in cols]
    grain = coalesce(
        *(when(grouping(cols[0]) == 0, name) for name, cols in grains.items())
    )
    totals = (
        sales.groupingSets(list(grains.values()), *group_cols)
        .agg(grain.alias("subject"), money.total("amount").alias("amount"))
        .groupBy("subject", "customer_id", "country", "order_date", "stock_code")
        .agg(
            F.count("invoice_no").alias("orders"), money.total("amount").alias("amount")
        )
    )
    is_customer, is_day, is_product = (col("subject") == name for name in grains)
    has_customer_id = isnotnull("customer_id")

    def mean_if(measure: str, condition: Column) -> Column:
        return money.safe_ratio(
            F.sum(when(condition, col(measure))), count_if(condition)
        )

    return totals.agg(
        count_if(has_customer_id).alias("user_count"),
        mean_if("amount", has_customer_id).alias("avg_user_amount"),
        mean_if("orders", has_customer_id).alias("avg_user_orders"),
        count_if(is_day).alias("trading_days"),
        mean_if("amount", is_day).alias("avg_daily_amount"),
        count_if(is_product).alias("product_count"),
        count_distinct(when(is_customer, struct("country"))).alias("country_count"),
    )


def peak_month(months: DataFrame) -> DataFrame:
    """Return one row with the mean revenue of non-null months and the peak month (earliest on ties)."""
    sort_key = struct("total_amount", -col("year"), -col("month"))
    peak_columns = {
        "peak_year": "year",
        "peak_month": "month",
        "peak_amount": "total_amount",
        "peak_orders": "total_orders",
        "peak_customers": "total_customers",
    }
    mean_amount = try_divide(F.sum("total_amount"), F.count("*")).cast(
        money.total_type()
    )
    return months.filter(isnotnull("year")).agg(
        F.count("*").alias("month_count"),
        mean_amount.alias("avg_monthly_amount"),
        *(
            max_by(source, sort_key).alias(name)
            for name, source in peak_columns.items()
        ),
    )
