"""Approximate aggregates using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse import schemas
from tillhouse.functions import money
from tillhouse.operators.trends import select_dated_sales, with_periods

DAILY_SKETCH_SCHEMA = {
    "order_date": "date",
    "total_amount": schemas.TOTAL,
    "customers": "binary",
    "orders": "binary",
}

# 2^15 HyperLogLog registers: about 16 KB per sketch, and a standard error of 0.6%.
REGISTER_BITS = 15

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Stock codes tracked by the frequent-items sketch. Keeps the count error below 0.03% of all rows.
TRACKED_CODES = 10_000

# Partial sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Compute exact revenue and HyperLogLog sketches of customers and invoices per trading day."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), REGISTER_BITS)

    return (
        select_dated_sales(sales)
        .groupBy("order_date")
        .agg(
            money.total("amount").alias("total_amount"),
            build_sketch("customer_id").alias("customers"),
            build_sketch("invoice_no").alias("orders"),
        )
    )


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up revenue and customer and order estimates by day, month, quarter, year and overall."""
    periods = with_periods(
        sketches, "order_date", ("day", "month", "quarter", "year", "all")
    )
    return periods.groupBy("grain", "period_start").agg(
        money.total("total_amount").alias("total_amount"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
    )


def order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate order value quantiles per country, with a rank error of at most 1 / ``accuracy``."""
    orders = (
        sales.filter(isnotnull("invoice_no"))
        .groupBy("invoice_no", "country")
        .agg((F.sum("amount") * 100).cast("bigint").alias("cents"))
    )
    quantile_cents = percentile_approx(
        "cents", list(ORDER_VALUE_QUANTILES.values()), accuracy
    )
    return orders.groupBy("country").agg(
        count("*").alias("order_count"),
        *(
            money.cast_to_total(quantile_cents[index].cast("decimal(20)") / 100).alias(
                name
            )
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )


def frequent_products(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find stock codes estimated to occur in at least ``min_share`` of raw rows that have a code.

    Scans a single column once and shuffles one sketch per task, regardless of the number of
    distinct products.
    """
    sketches = (
        lines.filter(isnotnull("stock_code"))
        .select(
            "stock_code", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(stock_code, {TRACKED_CODES}) AS sketch"),
            count("*").alias("lines"),
        )
    )
    # Group by a constant to handle empty input, since combining zero sketches raises an error.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_CODES}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {TRACKED_CODES})"))
    return merged.select(
        estimates.alias("stock_code", "line_estimate"), "total_lines"
    ).filter(col("line_estimate") >= col("total_lines") * min_share)
