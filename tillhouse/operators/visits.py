"""Sessionisation of customer orders based on an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    when,
)

from tillhouse import schemas
from tillhouse.functions import money

SESSION_GAP_MINUTES = 30

ACTIVITY_SCHEMA = {
    "customer_id": "bigint",
    "invoice_date": "timestamp_ntz",
    "invoice_no": "string",
    "line_count": "bigint",
    "amount": schemas.TOTAL,
}

SESSION_SCHEMA = {
    "customer_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "line_count": "bigint",
    "order_count": "bigint",
    "total_amount": schemas.TOTAL,
}


def activity(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer, timestamp and invoice, excluding anonymous and undated sales."""
    return (
        sales.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL")
        .groupBy("customer_id", "invoice_date", "invoice_no")
        .agg(count("*").alias("line_count"), money.total("amount").alias("amount"))
    )


def visits(activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Group ``activity`` into sessions. A gap longer than ``gap_minutes`` starts a new session."""
    return summarise_sessions(with_session_start(activity, gap_minutes))


def with_session_start(
    activity: DataFrame, gap_minutes: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``session_start`` to each row, with sessions partitioned by customer and ``extra_keys``.

    Timestamps are bucketed into slots of ``gap_minutes``, so rows in a slot share a session. The
    per-customer window runs over slots, so the date range bounds its size even for a skewed key.
    """
    elapsed = "invoice_date - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    bucketed = activity.withColumn(
        "slot", expr(f"({elapsed}) div INTERVAL {gap_minutes:d} MINUTES")
    )

    slot_keys = ["customer_id", *extra_keys, "slot"]
    customer_window = Window.partitionBy("customer_id", *extra_keys).orderBy("slot")
    gap = col("first_at") - lag("last_at").over(customer_window)
    is_same_session = coalesce(
        gap <= expr(f"INTERVAL {gap_minutes:d} MINUTES"), lit(False)
    )
    session_starts = (
        bucketed.groupBy(*slot_keys)
        .agg(
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
        )
        .withColumn("opened_at", when(~is_same_session, col("first_at")))
        .select(
            *slot_keys, F.max("opened_at").over(customer_window).alias("session_start")
        )
    )
    return bucketed.join(session_starts, slot_keys)


def summarise_sessions(session_activity: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_session_start`` to one row per session."""
    return session_activity.groupBy("customer_id", "session_start").agg(
        F.max("invoice_date").alias("session_end"),
        F.sum("line_count").alias("line_count"),
        count_distinct("invoice_no").alias("order_count"),
        money.total("amount").alias("total_amount"),
    )
