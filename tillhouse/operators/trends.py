"""Revenue trends over time. Sales without an order date have no period and are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions import money
from tillhouse.operators.relational import revenue_order, fill_calendar, top_per_group
from tillhouse.operators.skew import repartition_by_keys
from tillhouse.operators.summaries import order_totals


def select_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null order date."""
    return sales.filter(isnotnull("order_date"))


def with_periods(df: DataFrame, date_col: str, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one per ``grain``, with ``period_start`` derived from ``date_col``.

    Supported grains are "day", "month", "quarter", "year" and "all", which has a null start.
    """
    period_starts = {
        "day": col(date_col),
        **{grain: trunc(date_col, grain) for grain in ("month", "quarter", "year")},
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), period_starts[grain].alias("period_start"))
        for grain in grains
    )
    return df.select("*", inline(array(*periods)))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per country, with MoM and YoY growth and a year-to-date total."""
    month_window = Window.partitionBy("country").orderBy(
        col("year") * 12 + col("month")
    )
    ytd_window = Window.partitionBy("country", "year").orderBy("month")

    def lag_amount(months: int) -> Column:
        return money.cast_to_total(
            F.sum("total_amount").over(month_window.rangeBetween(-months, -months))
        )

    def compute_growth(base_col: str) -> Column:
        return money.safe_ratio(col("total_amount") - col(base_col), base_col)

    return (
        select_dated_sales(sales)
        .groupBy("country", "year", "month")
        .agg(money.total("amount").alias("total_amount"))
        .withColumns(
            {"previous_amount": lag_amount(1), "year_ago_amount": lag_amount(12)}
        )
        .select(
            "*",
            compute_growth("previous_amount").alias("month_growth"),
            compute_growth("year_ago_amount").alias("year_growth"),
            money.cast_to_total(F.sum("total_amount").over(ytd_window)).alias(
                "ytd_amount"
            ),
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change, where both months have sales.

    Products sold in both months contribute a volume effect (the change in units at the prior-year
    mean price) and a price effect (the remainder). Other products count as new or dropped. The
    four effects reconcile with the total change to the cent.
    """
    products = (
        select_dated_sales(sales)
        .groupBy("stock_code", "year", "month")
        .agg(F.sum("quantity").alias("quantity"), money.total("amount").alias("amount"))
        .withColumn("years_ago", explode(lit([0, 1])))
        .groupBy("stock_code", expr("year + years_ago AS year"), "month")
        .agg(
            expr("sum(quantity) FILTER (WHERE years_ago = 1) AS old_units"),
            expr("sum(quantity) FILTER (WHERE years_ago = 0) AS new_units"),
            money.total("amount", where=col("years_ago") == 1).alias("old"),
            money.total("amount", where=col("years_ago") == 0).alias("new"),
        )
        .withColumn("at_old_price", expr("round(old * new_units / old_units, 2)"))
    )
    return (
        products.groupBy("year", "month")
        .agg(
            expr("count(old_units) > 0 AND count(new_units) > 0 AS comparable"),
            money.total("old").alias("year_ago_amount"),
            money.total(expr("at_old_price - old")).alias("volume_effect"),
            money.total(expr("new - at_old_price")).alias("price_effect"),
            money.total("new", where=isnull("old_units")).alias("new_products_effect"),
            money.total(-col("old"), isnull("new_units")).alias(
                "dropped_products_effect"
            ),
            money.total("new").alias("total_amount"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def rolling_daily_kpis(
    sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute rolling revenue and exact distinct customers for each calendar day.

    ``window_sizes`` are the trailing window lengths in days. A purchase counts its customer as
    active until it leaves the window or their next purchase supersedes it. A running sum of these
    entry and exit events gives the distinct counts without exploding a row per day of the window.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    visits = (
        select_dated_sales(sales)
        .groupBy("customer_id", "order_date")
        .agg(money.total("amount").alias("amount"))
        .withColumn("next_visit", lead("order_date").over(customer_window))
    )
    # Span 0 marks the entry event, on the purchase date itself.
    events = visits.withColumn("span", explode(lit([0, *window_sizes]))).withColumn(
        "order_date", least(date_add("order_date", "span"), "next_visit")
    )

    def count_customers(span: int) -> Column:
        return count(when(col("span") == span, col("customer_id")))

    daily_totals = events.groupBy("order_date").agg(
        count_if(col("span") == 0).alias("visits"),
        money.total("amount", where=col("span") == 0).alias("total_amount"),
        *(
            (count_customers(0) - count_customers(span)).alias(f"change_{span}")
            for span in window_sizes
        ),
    )
    date_window = Window.orderBy("order_date")
    remaining_visits = F.sum("visits").over(Window.orderBy(desc("order_date")))
    daily_series = (
        fill_calendar(daily_totals, "order_date", "day")
        .withColumn("visits_from_here", remaining_visits)
        .filter("visits_from_here > 0")
    )

    def sum_rolling_amount(span: int) -> Column:
        return money.cast_to_total(
            F.sum("total_amount").over(date_window.rowsBetween(1 - span, 0))
        )

    return daily_series.select(
        "order_date",
        "total_amount",
        *(sum_rolling_amount(span).alias(f"amount_{span}d") for span in window_sizes),
        *(
            F.sum(f"change_{span}").over(date_window).alias(f"customers_{span}d")
            for span in window_sizes
        ),
    )


def weekday_hour_profile(sales: DataFrame) -> DataFrame:
    """Compute orders, customers and revenue for all 168 hours of the week, zero-filling gaps."""
    hourly_totals = (
        order_totals(select_dated_sales(sales), "dayofweek", "hour")
        .groupBy("dayofweek", "hour")
        .agg(
            count_distinct("invoice_no").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").alias("amount"),
        )
    )
    hour_spine = sales.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS dayofweek", "int(id % 24) AS hour"
    )
    return (
        hour_spine.join(broadcast(hourly_totals), ["dayofweek", "hour"], "left")
        .select(
            "dayofweek",
            "hour",
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("customer_count").alias("customer_count"),
            money.cast_to_total("amount").alias("total_amount"),
            F.sum("amount").over(Window.partitionBy()).alias("week_amount"),
        )
        .withColumn("amount_pct", money.percent("total_amount", "week_amount"))
        .drop("week_amount")
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Compute exact totals by month, quarter, year and overall, per country and for all countries.

    Rows are pre-aggregated by month and country, then repartitioned by invoice or customer. Each
    cube cell can then be deduplicated within partitions, so only partial aggregates are shuffled.
    """
    month_start = trunc("order_date", "month").alias("month_start")
    entity_keys = ["invoice_no", "customer_id"]
    cube_keys = ["grain", "period_start", "all_countries", "country"]
    sum_exprs = [
        F.sum("quantity").alias("quantity"),
        money.total("amount").alias("amount"),
    ]
    stack_expr = (
        "stack(2, invoice_no, NULL, quantity, amount, NULL, customer_id, NULL, NULL)"
    )
    entity_totals = (
        order_totals(select_dated_sales(sales), month_start, "country")
        .select(
            "month_start",
            "country",
            expr(stack_expr).alias(*entity_keys, "quantity", "amount"),
        )
        .groupBy("month_start", "country", *entity_keys)
        .agg(*sum_exprs)
    )
    return (
        with_periods(
            repartition_by_keys(entity_totals, *entity_keys),
            "month_start",
            ("month", "quarter", "year", "all"),
        )
        .withColumn("all_countries", explode(lit([False, True])))
        .withColumn("country", when(~col("all_countries"), col("country")))
        .groupBy(*cube_keys, *entity_keys)
        .agg(*sum_exprs)
        .groupBy(*cube_keys)
        .agg(
            count("invoice_no").alias("order_count"),
            count("customer_id").alias("customer_count"),
            F.sum("quantity").alias("total_quantity"),
            money.total("amount").alias("total_amount"),
        )
    )


def top_products_by_country_month(sales: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and month."""
    group_keys = ("country", "year", "month")
    products = (
        select_dated_sales(sales)
        .groupBy(*group_keys, "stock_code")
        .agg(
            money.total("amount").alias("total_amount"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    top_products = top_per_group(
        products, group_keys, revenue_order("stock_code"), top_n
    )
    return top_products.select(
        *group_keys, "rank", "stock_code", "total_amount", "total_quantity"
    )
