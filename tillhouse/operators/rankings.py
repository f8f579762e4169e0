"""Exact global rankings of customers, products and orders, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions import money
from tillhouse.operators.relational import revenue_order
from tillhouse.operators.running import with_running_aggregates, with_rank


def revenue_concentration(customers: DataFrame) -> DataFrame:
    """Compute revenue and its cumulative share per customer percentile, highest revenue first."""
    ranked = with_rank(
        customers.select("customer_id", "total_amount"), revenue_order("customer_id")
    )
    percentiles = (
        ranked.withColumn("users", ranked.agg(count("*")).scalar())
        .groupBy(expr("int((100 * rank + users - 1) div users)").alias("percentile"))
        .agg(
            count("*").alias("user_count"),
            money.total("total_amount").alias("total_amount"),
        )
    )
    running_total = money.cast_to_total(
        F.sum("total_amount").over(Window.orderBy("percentile"))
    )
    grand_total = F.sum("total_amount").over(Window.partitionBy())
    return percentiles.withColumn("cumulative_amount", running_total).withColumn(
        "cumulative_pct", money.percent("cumulative_amount", grand_total)
    )


def abc_classes(
    products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each row of the product summary by cumulative revenue share.

    The share excludes the product's own revenue, so a product that crosses a threshold stays in
    the higher class.
    """
    ranked = with_rank(
        products.select("stock_code", "total_amount"),
        revenue_order("stock_code"),
        sums={"before": col("total_amount")},
    )

    def is_prior_share_below(threshold_pct: int) -> Column:
        return col("before") * 100 < col("revenue") * threshold_pct

    abc_class = (
        when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "revenue", ranked.agg(F.sum("total_amount")).scalar()
    ).select(
        "stock_code",
        "total_amount",
        "rank",
        money.cast_to_total(col("before") + col("total_amount")).alias(
            "cumulative_amount"
        ),
        abc_class.alias("abc_class"),
    )


def quintile_scores(rfm: DataFrame) -> DataFrame:
    """Score ``r``, ``f`` and ``m`` from 1 to 5 by the share of customers ranked strictly lower.

    Only distinct values are ranked. This yields at most five cutoffs per measure, which are
    applied as literals instead of joining ranks back to every customer.
    """
    customers = rfm.filter(isnotnull("r"))
    measures = {"r": -col("r"), "f": col("f"), "m": col("m")}
    value_counts = (
        customers.select(*(column.alias(name) for name, column in measures.items()))
        .unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cutoffs = (
        with_running_aggregates(
            value_counts, ["merit"], within=["measure"], sums={"worse": col("count")}
        )
        .withColumn("customers", customers.agg(count("*")).scalar())
        .groupBy("measure", expr("int(1 + 5 * worse div customers)").alias("score"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def score_measure(measure: str) -> Column:
        qualifying_scores = (
            when(measures[measure] >= row.lowest, row.score)
            for row in cutoffs
            if row.measure == measure
        )
        return array_max(array(lit(1), *qualifying_scores))

    scores = {f"{measure}_score": score_measure(measure) for measure in measures}
    return customers.withColumns(scores).withColumn("rfm_code", concat_ws("", *scores))


def summarise_invoices(sales: DataFrame) -> DataFrame:
    """Return invoice totals, with the customer's order number and days since their previous order.

    The last two are null for invoices without a customer or a timestamp.
    """
    invoices = (
        sales.filter(isnotnull("invoice_no"))
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_date").alias("ordered_at"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("product_count"),
            F.sum("quantity").alias("total_quantity"),
            money.total("amount").alias("total_amount"),
        )
    )
    order_history = with_running_aggregates(
        invoices,
        order=[asc_nulls_last("ordered_at"), "invoice_no"],
        within=["customer_id"],
        sums={"earlier_orders": lit(1)},
        maxima={"previous_at": col("ordered_at")},
    )
    has_customer_and_date = isnotnull("customer_id") & isnotnull("ordered_at")
    return order_history.select(
        *invoices.columns,
        when(has_customer_and_date, col("earlier_orders") + 1).alias("order_number"),
        when(has_customer_and_date, datediff("ordered_at", "previous_at")).alias(
            "days_since_previous"
        ),
    )
