"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts values in logarithmic buckets, so every quantile is accurate to within
``RELATIVE_ERROR``. Sketches are merged by summing their counts, so results are independent of
partitioning and a stored sketch can be updated incrementally.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.005

# Values below this are treated as 0, which limits a sketch to a few thousand buckets.
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _BUCKET_GROWTH_FACTOR))


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` per key and ``bucket`` of a non-negative column, ignoring nulls."""
    bucket = when(
        col(value_col) >= SMALLEST_VALUE, ceil(log(_BUCKET_GROWTH_FACTOR, value_col))
    )
    return (
        df.groupBy(*keys, bucket.otherwise(_ZERO_BUCKET).cast("int").alias("bucket"))
        .agg(count(value_col).alias("n"))
        .filter("n > 0")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the count ``n`` and a quantile column for each name in ``probabilities``."""
    key_window = Window.partitionBy(*keys)
    bucket_midpoint = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    buckets_df = merge(sketches, keys).withColumns(
        {
            "value": when(col("bucket") > _ZERO_BUCKET, bucket_midpoint).otherwise(0.0),
            "reached": F.sum("n").over(key_window.orderBy("bucket"))
            / F.sum("n").over(key_window),
        }
    )
    return buckets_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            F.min(when(col("reached") >= probability, col("value"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )
