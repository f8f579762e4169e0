"""Helpers for reproducible model training, regardless of input partitioning and row order."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

SEED = 42
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 2


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the ``features`` vector column for MLlib."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` and sort by them within each partition.

    MLlib generates random numbers per partition, so a seed alone doesn't make a fit reproducible.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
