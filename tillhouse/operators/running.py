"""Running aggregates over groups that are too large for a single task.

A window processes each group in one task, or the whole dataset if it is unpartitioned. This module
range-partitions the rows into slices of roughly equal size instead. Each slice computes a local
window, which is then combined with an offset aggregated from the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.operators.relational import join_null_safe
from tillhouse.session import cached
from tillhouse.sources.scratch import checkpoint

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates per ``within`` group, sorted by ``order``, excluding the current row.

    ``sums`` and ``maxima`` map output column names to the expressions to aggregate. For the first
    row of a group, sums are 0 and maxima are null. Only rows that tie on ``order`` must share a
    partition, so it should end with a unique key.

    The partitioned data is checkpointed because the range boundaries are sampled, and the offsets
    are only valid for those same boundaries.
    """
    sums, maxima = sums or {}, maxima or {}
    input_exprs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in input_exprs}

    with cached(df):
        partitioned = df.repartitionByRange(*within, *order)
        sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    partition_keys = (*within, "_slice")

    # Only a slice's first group can start in an earlier slice, so each has at most one offset row.
    preceding_slices = (
        Window.partitionBy(*within).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    offsets = (
        sliced.groupBy(*partition_keys)
        .agg(*(agg_funcs[name](expr).alias(name) for name, expr in input_exprs.items()))
        .select(
            *partition_keys,
            count("*").over(preceding_slices).alias("_earlier"),
            *(
                agg_funcs[name](name).over(preceding_slices).alias(f"_{name}")
                for name in input_exprs
            ),
        )
        .filter("_earlier > 0")
    )

    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    local_aggregates = sliced.withColumns(
        {
            name: agg_funcs[name](expr).over(preceding_rows)
            for name, expr in input_exprs.items()
        }
    )
    return join_null_safe(
        local_aggregates, broadcast(offsets), partition_keys, "left"
    ).select(
        *df.columns,
        *((zeroifnull(name) + zeroifnull(f"_{name}")).alias(name) for name in sums),
        *(greatest(name, f"_{name}").alias(name) for name in maxima),
    )


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a global 1-based row number as ``rank``, and optional ``sums`` over preceding rows."""
    ranked = with_running_aggregates(df, order, sums={"rank": lit(1), **(sums or {})})
    return ranked.withColumn("rank", col("rank") + 1)
