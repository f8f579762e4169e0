"""Helpers for materializing intermediate results and joining them back to their documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.skew import MAX_BROADCAST_BYTES
from tillhouse.sources.scratch import materialize_as_parquet

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROW_KEY = ["row_id", "row_check"]


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, the join key between results and their documents.

    The columns are never null. A text checksum distinguishes rows with duplicate or null ids.
    """
    row_id = coalesce(col("doc_id").cast("long"), xxhash64(lit("no id"), "text"))
    return [row_id.alias("row_id"), F.hash("text").alias("row_check")]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and let Spark clean up its shuffle files.

    A multi-step operator then only needs enough local disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its total ``row_bytes`` is within the limit.

    Larger tables fall back to a shuffle join, which gives the same result.
    """
    df = materialize(df)
    n_bytes = df.agg(zeroifnull(F.sum(lit(row_bytes)))).first()[0]
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def wrap_rows_with_key(docs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return a ``key`` struct (row key plus ``extra_keys``) and a ``row`` struct of all columns."""
    return docs.select(
        struct(*row_key(), *extra_keys).alias("key"), struct("*").alias("row")
    )
