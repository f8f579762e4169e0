"""Customer retention, repurchase and churn metrics.

Customers are identified by ``customer_id`` regardless of country, and undated sales are excluded.
Sales are pre-aggregated to one row per customer and day or month, so every per-customer window and
median is bounded by the date range, however many lines the customer has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    median,
    product,
    row_number,
    trunc,
)

from tillhouse.functions import dates, money
from tillhouse.operators.relational import fill_calendar
from tillhouse.operators.summaries import latest_order_date
from tillhouse.sources.scratch import checkpoint


def cohort_summary(sales: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    month_offset = dates.month_index("month_start") - dates.month_index("cohort_month")
    # All customers are active in their first month, so the peak active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _customer_months(sales)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            count("*").alias("active_customers"),
            money.total("amount").alias("total_amount"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            money.percent("active_customers", "cohort_size").alias("retention_pct"),
            "total_amount",
        )
    )


def repurchase_by_cohort(
    sales: DataFrame, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Count customers who repurchased on a later day, and the days it took, per monthly cohort."""
    first_orders = _first_orders(_buyer_days(sales))
    cohorts = first_orders.groupBy(trunc("order_date", "month").alias("cohort_month"))
    return cohorts.agg(
        count("*").alias("cohort_size"),
        count("wait").alias("repeat_customers"),
        *(count_if(col("wait") <= days).alias(f"within_{days}") for days in horizons),
        median("wait").alias("median_wait"),
    )


def repurchase_curve(sales: DataFrame) -> DataFrame:
    """Estimate the share of new customers who repurchase within N days (Kaplan-Meier).

    Customers with no repurchase are right-censored at the latest order date, so recent customers
    don't bias the curve downwards. Returns one row per observed time to repurchase.
    """
    customer_days = checkpoint(_buyer_days(sales))
    duration = coalesce(
        "wait", datediff(latest_order_date(customer_days), "order_date")
    )
    at_risk = F.sum("customers").over(Window.orderBy(desc("days")))
    survival = product(expr("1 - returning / waiting")).over(Window.orderBy("days"))
    return (
        _first_orders(customer_days)
        .withColumn("days", duration)
        .groupBy("days")
        .agg(count("*").alias("customers"), count("wait").alias("returning"))
        .withColumn("waiting", at_risk)
        .filter("returning > 0")
        .select(
            "days",
            col("waiting").alias("waiting_customers"),
            col("returning").alias("returning_customers"),
            (1 - survival).alias("repurchased_share"),
        )
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Count active, new, retained, reactivated and lapsed customers per calendar month."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    monthly_counts = (
        _customer_months(sales)
        .withColumn("previous", lag("month_start").over(customer_window))
        .groupBy("month_start")
        .agg(
            count("*").alias("active_customers"),
            count_if(isnull("previous")).alias("new_customers"),
            expr(
                "count_if(previous = add_months(month_start, -1)) AS retained_customers"
            ),
            expr(
                "count_if(previous < add_months(month_start, -1)) AS reactivated_customers"
            ),
        )
    )
    previous_active = lag("active_customers", default=0).over(
        Window.orderBy("month_start")
    )
    return fill_calendar(monthly_counts, "month_start", "month").withColumn(
        "lapsed_customers", previous_active - col("retained_customers")
    )


def overdue_customers(
    sales: DataFrame,
    min_order_days: int = 3,
    min_inactive_days: int = 90,
    gap_factor: float = 2.0,
) -> DataFrame:
    """Find repeat customers who are overdue for an order.

    Their inactivity must exceed both ``min_inactive_days`` and ``gap_factor`` times their median
    gap between order days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_days = checkpoint(_buyer_days(sales))
    return (
        customer_days.filter(isnotnull("customer_id"))
        .withColumn(
            "gap", datediff("order_date", lag("order_date").over(customer_window))
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            median("gap").alias("median_gap"),
            F.max("order_date").alias("last_order_date"),
            money.total("amount").alias("total_amount"),
        )
        .select(
            "customer_id",
            "order_days",
            "median_gap",
            "last_order_date",
            datediff(latest_order_date(customer_days), "last_order_date").alias(
                "recency_days"
            ),
            "total_amount",
        )
        .filter(col("order_days") >= min_order_days)
        .filter(col("recency_days") > min_inactive_days)
        .filter(col("recency_days") > col("median_gap") * gap_factor)
    )


def _first_orders(customer_days: DataFrame) -> DataFrame:
    """Return each customer's first ``order_date`` and the days to their second (``wait``), if any."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    visits = customer_days.filter(isnotnull("customer_id")).select(
        "order_date",
        row_number().over(customer_window).alias("visit"),
        datediff(lead("order_date").over(customer_window), "order_date").alias("wait"),
    )
    return visits.filter("visit = 1").drop("visit")


def _buyer_days(sales: DataFrame) -> DataFrame:
    """Sum sales per customer and day. Null customers are kept, as they may have the latest date."""
    dated_sales = sales.filter(isnotnull("order_date"))
    return dated_sales.groupBy("customer_id", "order_date").agg(
        money.total("amount").alias("amount")
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    customer_sales = sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    month_start = trunc("order_date", "month").alias("month_start")
    return customer_sales.groupBy("customer_id", month_start).agg(
        money.total("amount").alias("amount")
    )
