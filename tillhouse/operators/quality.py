"""Data quality reports on raw input, cleaning outcomes and their revenue impact."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    expr,
    first,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    month,
    percentile,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions import dates, money
from tillhouse.functions.lines import is_rejected, is_return, is_sale
from tillhouse.operators.cleaning import LINE_KEY, deduplicate, prune_columns
from tillhouse.operators.relational import fill_calendar
from tillhouse.operators.skew import apply_by_key

# Whitespace characters to trim when comparing country spellings.
PADDING = " \t\N{NO-BREAK SPACE}"

# Source amounts are unrounded, so a difference of less than half a cent counts as a match.
AMOUNT_TOLERANCE = 0.005

LATENESS_DAYS = (1, 7, 30)

# Minimum ratio of raw rows to line keys for a day to be flagged as "doubled".
DOUBLED_ROWS_PER_KEY = 1.75


def raw_monthly_volume(lines: DataFrame) -> DataFrame:
    """Count raw rows per month and overall, using the source's year and month when present."""
    monthly_counts = lines.groupBy(
        coalesce("src_year", year("invoice_date")).alias("year"),
        coalesce("src_month", month("invoice_date")).alias("month"),
    ).agg(count("*").alias("row_count"))
    return monthly_counts.withColumn(
        "total_rows", monthly_counts.agg(F.sum("row_count")).scalar()
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Return a one-row breakdown of raw rows into duplicates, sales, returns and rejects."""
    status_counts = deduplicate(prune_columns(lines), keep_together="invoice_no").agg(
        count("*").alias("deduped_rows"),
        count_if(is_sale()).alias("sale_rows"),
        count_if(is_return()).alias("return_rows"),
        count_if(is_rejected()).alias("rejected_rows"),
    )
    return status_counts.withColumn("raw_rows", lines.agg(count("*")).scalar()).select(
        "raw_rows",
        "deduped_rows",
        expr("raw_rows - deduped_rows AS duplicate_rows"),
        "sale_rows",
        "return_rows",
        "rejected_rows",
        money.percent("return_rows", expr("sale_rows + return_rows")).alias(
            "return_rate_pct"
        ),
    )


def sales_quality(sales: DataFrame) -> DataFrame:
    """Profile missing customers and dates, date range and country count (including null) in one row."""
    country_stats = sales.groupBy("country").agg(
        count("*").alias("sale_rows"),
        count_if(isnull("customer_id")).alias("missing_customer_rows"),
        count_if(isnull("order_date")).alias("undated_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return country_stats.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("sale_rows", "missing_customer_rows", "undated_rows")
        ),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        count("*").alias("country_count"),
    )


def country_spellings(sales: DataFrame) -> DataFrame:
    """Map each distinct country value to its most frequent spelling, ignoring case and padding."""
    country_window = Window.partitionBy(lower(btrim("country", lit(PADDING))))
    main_spelling = first("country").over(
        country_window.orderBy(desc("sale_rows"), "country")
    )
    country_counts = sales.groupBy("country").agg(count("*").alias("sale_rows"))
    return country_counts.withColumn("main_spelling", main_spelling)


def duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Report line keys with conflicting quantities or prices, and the revenue kept and dropped."""
    return apply_by_key(lines, "invoice_no", _find_conflicts)


def source_field_audit(lines: DataFrame) -> DataFrame:
    """Count missing, matching, mismatched and unverifiable values for each sender-derived field."""
    expected = {
        "src_amount": col("quantity") * col("unit_price"),
        "src_year": year("invoice_date"),
        "src_month": month("invoice_date"),
        "src_day": dayofmonth("invoice_date"),
        "src_hour": hour("invoice_date"),
        "src_weekday": dates.weekday_name("invoice_date"),
    }
    field_counts = array(
        *(_field_audit_counts(name, value) for name, value in expected.items())
    )
    return lines.agg(field_counts.alias("tallies")).select(inline("tallies"))


def revenue_reconciliation(lines: DataFrame) -> DataFrame:
    """Break down each month's raw amount into duplicates, returns, rejects and sales."""
    month_cols = [value.alias(name) for name, value in dates.month_fields().items()]
    value = money.line_value(money.RAW_VALUE_TYPE).alias("value")
    status = (
        when(is_return(), "return")
        .when(~is_sale(), "rejected")
        .when(isnull("customer_id"), "anonymous")
        .otherwise("sale")
    )
    raw = lines.select(*month_cols, value, lit("raw").alias("fate"))
    deduped = deduplicate(
        prune_columns(lines, "customer_id"), keep_together="invoice_no"
    )
    deduped = deduped.select(*month_cols, value, status.alias("fate"))

    def sum_by_status(*statuses: str) -> Column:
        return money.total("value", where=col("fate").isin(*statuses))

    signed_value = when(col("fate") == "raw", col("value")).otherwise(-col("value"))
    return (
        raw.unionByName(deduped)
        .groupBy("year", "month", "fate")
        .agg(F.sum("value").alias("value"))
        .groupBy("year", "month")
        .agg(
            sum_by_status("raw").alias("raw_amount"),
            money.total(signed_value).alias("duplicate_amount"),
            sum_by_status("return").alias("return_amount"),
            sum_by_status("rejected").alias("rejected_amount"),
            sum_by_status("sale", "anonymous").alias("sales_amount"),
            sum_by_status("anonymous").alias("anonymous_amount"),
        )
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Report message counts, redeliveries and invoice-to-send delays for each send date.

    ``oldest_invoice_day`` shows how far back that day's delivery changes the stored history.
    """
    messages = (
        feed.groupBy("feed_id", "sent_at", "invoice_date")
        .count()
        .withColumn("delay", col("sent_at") - col("invoice_date"))
    )
    return messages.groupBy(to_date("sent_at").alias("sent_day")).agg(
        count("*").alias("messages"),
        expr("sum(count - 1) AS redeliveries"),
        expr("count_if(delay IS NULL) AS undated"),
        expr("count_if(delay < INTERVAL 0 DAYS) AS sent_early"),
        *(
            expr(f"count_if(delay > INTERVAL {days} DAYS) AS late_over_{days}d")
            for days in LATENESS_DAYS
        ),
        to_date(F.min("invoice_date")).alias("oldest_invoice_day"),
    )


def detect_volume_anomalies(
    lines: DataFrame, as_of: date | None = None, lookback_weeks: int = 8
) -> DataFrame:
    """Return days whose raw ``lines`` suggest a missing or duplicated export, with a ``finding``.

    "doubled" means that most of the day's lines arrived twice. The other findings use the same
    weekday in the previous ``lookback_weeks`` as a baseline. "missing" means no rows on a normal
    trading day. "high" and "low" mean revenue is outside the baseline's min-max range by a factor
    that grows with its spread and is at least 2. The calendar extends to ``as_of`` so that trailing
    missing days are also detected.
    """
    dated_lines = prune_columns(lines).filter(isnotnull("invoice_date"))
    order_date = to_date("invoice_date").alias("order_date")
    amount = when(is_sale(), money.line_value()).alias("amount")
    deduped = deduplicate(dated_lines, keep_together="invoice_no")
    calendar_end = lines.sparkSession.range(1).select(
        lit(as_of).cast("date").alias("order_date")
    )
    daily_totals = (
        deduped.select(order_date, amount, lit(1).alias("survivor"))
        .unionByName(
            dated_lines.select(order_date, lit(1).alias("raw")),
            allowMissingColumns=True,
        )
        .unionByName(calendar_end.dropna(), allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            count("raw").alias("raw_rows"),
            count("survivor").alias("line_keys"),
            money.total("amount").alias("total_amount"),
        )
    )

    baseline_window = Window.partitionBy(weekday("order_date")).orderBy("order_date")
    baseline_window = baseline_window.rowsBetween(-lookback_weeks, -1)
    quartiles = percentile("total_amount", [0.0, 0.25, 0.5, 0.75, 1.0]).over(
        baseline_window
    )
    min_amount, q1, median, q3, max_amount = (col("usual")[n] for n in range(5))
    factor = greatest(F.pow(try_divide(q3, q1), 2), lit(2.0))
    finding = (
        when(try_divide("raw_rows", "line_keys") >= DOUBLED_ROWS_PER_KEY, "doubled")
        .when(q1 == 0, None)
        .when((col("raw_rows") == 0) & (q1 > 0), "missing")
        .when(col("total_amount") > max_amount * factor, "high")
        .when(col("total_amount") < min_amount / factor, "low")
    )
    return (
        fill_calendar(daily_totals, "order_date", "day")
        .withColumn(
            "usual", when(count("*").over(baseline_window) == lookback_weeks, quartiles)
        )
        .select(
            *daily_totals.columns,
            median.alias("usual_amount"),
            finding.alias("finding"),
        )
        .filter(isnotnull("finding"))
    )


def _find_conflicts(lines: DataFrame) -> DataFrame:
    versions = (
        lines.groupBy(*LINE_KEY, "quantity", "unit_price")
        .count()
        .withColumn(
            "amount", when(is_sale(), money.line_value(money.total_type())).otherwise(0)
        )
    )
    kept_amount = max_by("amount", struct("quantity", "unit_price"))
    return (
        versions.groupBy(*LINE_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            kept_amount.cast(money.amount_type()).alias("kept_amount"),
            money.cast_to_total(F.sum("amount") - kept_amount).alias("dropped_amount"),
        )
        .filter("version_count > 1")
    )


def _field_audit_counts(name: str, expected: Column) -> Column:
    actual = col(name)
    if name == "src_amount":
        is_match = F.abs(actual - expected) < AMOUNT_TOLERANCE
    else:
        is_match = actual == expected
    return struct(
        lit(name).alias("column_name"),
        count_if(actual.isNull()).alias("missing_rows"),
        count_if(actual.isNotNull() & expected.isNull()).alias("unchecked_rows"),
        count_if(is_match).alias("matching_rows"),
        count_if(~is_match).alias("differing_rows"),
    )
