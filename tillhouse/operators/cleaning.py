"""Clean raw invoice lines into sales and returns.

Deduplication runs before validation, so an invalid row can be kept over a valid one with the same
key. Each deduplicated row is then classified as exactly one of sale, return or reject.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit, trim

from tillhouse import schemas
from tillhouse.functions import dates, money
from tillhouse.functions.lines import is_rejected, is_return, is_sale, reject_reason
from tillhouse.operators.relational import first_per_group
from tillhouse.operators.skew import apply_by_key, is_hot_key
from tillhouse.operators.slices import SLICE_COLUMN, Slices

LINE_KEY = ("invoice_no", "stock_code", "invoice_date")

# Line attributes other than the key, quantity and price, in tie-breaking order.
DETAIL_COLUMNS = ("customer_id", "country", "description")


def dedup_order(lines: DataFrame) -> list[Column]:
    """Return the sort order for deduplication, based on column values rather than arrival order."""
    tie_breakers = [
        name
        for name in (*DETAIL_COLUMNS, *schemas.SENDER_FIELDS)
        if name in lines.columns
    ]
    return [
        desc_nulls_last("quantity"),
        desc_nulls_last("unit_price"),
        *map(asc_nulls_last, tie_breakers),
    ]


def deduplicate(
    lines: DataFrame,
    order: Sequence[Column] | None = None,
    keep_together: str | None = None,
) -> DataFrame:
    """Keep the first row per line key, unchanged, by ``order`` (default: ``dedup_order``).

    Shuffling on the full key spreads each invoice and product across all partitions. Pass either
    column as ``keep_together`` to partition by it alone, so that later aggregations on it avoid a
    second shuffle, even after the lines are stored. Hot keys in that column are still shuffled on
    the full key, which drops duplicates map-side.
    """
    dedup_fn = partial(
        first_per_group, keys=LINE_KEY, order=order or dedup_order(lines)
    )
    return (
        apply_by_key(lines, keep_together, dedup_fn)
        if keep_together
        else dedup_fn(lines)
    )


def deduplicate_by_month(lines: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Deduplicate materialized ``lines``, partitioning by month and keeping invoices together.

    The result can be written by month without another shuffle. Hot invoices are shuffled on the
    full key instead.
    """
    is_hot = is_hot_key(lines, "invoice_no")
    non_hot_lines = Slices.by_month(lines.filter(~is_hot), "invoice_no").dealt()
    deduped = first_per_group(non_hot_lines, (*LINE_KEY, SLICE_COLUMN), order).drop(
        SLICE_COLUMN
    )
    return deduped.union(deduplicate(lines.filter(is_hot), order))


def prune_columns(lines: DataFrame, *details: str) -> DataFrame:
    """Select the key, quantity, price, requested ``details`` and any earlier tie-breakers.

    Spark can't prune tie-breaker columns, even though a later tie-breaker never changes the value
    selected for an earlier one. Pruning them here keeps long text out of the scan and the shuffle.
    """
    num_details = max((DETAIL_COLUMNS.index(name) + 1 for name in details), default=0)
    return lines.selectExpr(
        *LINE_KEY, "quantity", "unit_price", *DETAIL_COLUMNS[:num_details]
    )


def select_sales(lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to valid sales, add calendar fields and amount, and trim text columns.

    Sender-derived fields are dropped. Columns added by the caller follow the sale schema's columns.
    """
    derived = {
        "is_return": lit(0),
        **dates.calendar_fields(),
        "amount": money.line_value(),
        **{
            name: trim(name)
            for name in ("country", "description")
            if name in lines.columns
        },
    }
    sale_cols = [
        name for name in schemas.SALE if name in derived or name in lines.columns
    ]
    extra_cols = [
        name for name in lines.columns if name not in schemas.SALE | schemas.RAW_LINE
    ]
    return (
        lines.filter(is_sale()).withColumns(derived).selectExpr(*sale_cols, *extra_cols)
    )


def select_returns(lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to returns and set ``is_return``, leaving other columns unchanged."""
    return lines.filter(is_return()).withColumn("is_return", lit(1))


def clean_sales(
    lines: DataFrame, keep_together: str | None = "invoice_no"
) -> DataFrame:
    """Build the sales fact table: deduplicate by line key, then keep the valid sales."""
    lines = lines.drop(*schemas.SENDER_FIELDS)
    return select_sales(deduplicate(lines, keep_together=keep_together))


def clean_returns(lines: DataFrame) -> DataFrame:
    """Build the returns fact table, with one raw row per line key of a return invoice."""
    return select_returns(deduplicate(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated rows that are neither sales nor returns, with a rejection ``reason``."""
    deduped = deduplicate(
        lines.drop(*schemas.SENDER_FIELDS), keep_together="invoice_no"
    )
    return deduped.filter(is_rejected()).withColumn("reason", reject_reason())
