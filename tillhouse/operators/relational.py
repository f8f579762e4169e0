"""Generic relational helpers: null-safe joins, top-k and date gap filling."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lead,
    sequence,
    to_date,
    when,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` with null-safe equality, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing rows that match on ``keys``."""
    return join_null_safe(stored, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )


def revenue_order(tie_breaker: str) -> list[Column]:
    """Return the ranking order: ``total_amount`` descending, then key ascending with nulls last."""
    return [desc("total_amount"), asc_nulls_last(tie_breaker)]


def top(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Only those rows reach the global window."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).withColumn("rank", rank)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, rank="_position").drop("_position")


def fill_calendar(periods: DataFrame, start_col: str, unit: str) -> DataFrame:
    """Fill date gaps with a row of zeros for each missing ``unit`` ("day" or "month").

    ``periods`` has one row per ``start_col`` date, so its size is bounded by the date range.
    """
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = coalesce(
        to_date(lead(start_col).over(Window.orderBy(start_col)) - step), start_col
    )
    is_original = col("_period") == col(start_col)
    return (
        periods.withColumn("_last", gap_end)
        .withColumn("_period", explode(sequence(start_col, "_last", step)))
        .select(
            col("_period").alias(start_col),
            *(
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in periods.columns
                if name != start_col
            ),
        )
    )
