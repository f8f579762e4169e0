"""Apply back-office corrections, each of which fully replaces one invoice line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    struct,
    zeroifnull,
)

from tillhouse import schemas
from tillhouse.functions import money
from tillhouse.operators.cleaning import (
    DETAIL_COLUMNS,
    LINE_KEY,
    deduplicate,
    deduplicate_by_month,
    select_sales,
    dedup_order,
)
from tillhouse.operators.relational import join_null_safe

# When a line has several corrections, the latest one by these columns takes precedence.
_VERSION_COLUMNS = ("corrected_at", "correction_id")


def union_corrections(lines: DataFrame, corrections: DataFrame | None) -> DataFrame:
    """Add null version columns to the raw lines and union them with any corrections."""
    versioned = lines.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {schemas.CORRECTION[name]}) AS {name}"
            for name in _VERSION_COLUMNS
        ),
    )
    return (
        versioned
        if corrections is None
        else versioned.unionByName(corrections, allowMissingColumns=True)
    )


def deduplicate_with_corrections(lines: DataFrame, by_month: bool = False) -> DataFrame:
    """Deduplicate ``union_corrections`` output by line key, preferring the latest correction.

    Corrections sort ahead of all raw lines during deduplication, so no join is needed. They are
    flagged as ``corrected``. Set ``by_month`` to partition the result for writing by month.
    """
    order = [*map(desc_nulls_last, _VERSION_COLUMNS), *dedup_order(lines)]
    deduped = (
        deduplicate_by_month(lines, order) if by_month else deduplicate(lines, order)
    )
    return mark_corrected(deduped)


def mark_corrected(deduped: DataFrame) -> DataFrame:
    """Add ``corrected`` to deduplicated ``union_corrections`` rows and drop the version columns."""
    return deduped.withColumn("corrected", isnotnull("correction_id")).drop(
        *_VERSION_COLUMNS
    )


def monthly_restatement(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Report the row and amount changes that corrections would make to ``sales`` per affected month.

    Only the corrected keys are compared, which avoids a self-join of the sales.
    """
    latest_corrections = deduplicate(
        corrections, [*map(desc, _VERSION_COLUMNS)]
    ).select(*schemas.LINE)
    payload = struct("quantity", "unit_price", *DETAIL_COLUMNS, "amount")
    key_cols = ("year", "month", *LINE_KEY)
    affected_sales = join_null_safe(
        sales, latest_corrections.select(*LINE_KEY), LINE_KEY, "semi"
    )
    versions = affected_sales.select(*key_cols, payload.alias("old")).unionByName(
        select_sales(latest_corrections).select(*key_cols, payload.alias("new")),
        allowMissingColumns=True,
    )
    changes = (
        versions.groupBy(*key_cols)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy("year", "month")
        .agg(
            count_if(isnull("old")).alias("added_rows"),
            count_if(isnull("new")).alias("removed_rows"),
            count_if(col("old") != col("new")).alias("changed_rows"),
            (money.total("new.amount") - money.total("old.amount")).alias("difference"),
        )
        .filter("added_rows + removed_rows + changed_rows > 0")
    )
    reported_totals = sales.groupBy("year", "month").agg(
        F.sum("amount").alias("reported")
    )
    return join_null_safe(changes, reported_totals, ["year", "month"], "left").select(
        "year",
        "month",
        "added_rows",
        "removed_rows",
        "changed_rows",
        money.cast_to_total("reported").alias("amount_before"),
        money.cast_to_total(zeroifnull("reported") + col("difference")).alias(
            "amount_after"
        ),
        money.cast_to_total("difference").alias("amount_change"),
    )
