"""Data skew handling: hot key detection, salted joins and repartitioning for expensive steps."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.relational import join_null_safe

SAMPLED_SHARE = 0.01

# Keys with fewer rows than this don't cause straggler tasks, whatever their share of the data.
MIN_HOT_ROWS = 10_000

MAX_BROADCAST_BYTES = 32 << 20

# A task can sort or aggregate this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

# Maximum number of 64-bit words in a ``key_bitmap``.
_BITMAP_WORDS = 1 << 19

# Number of hash bits that determine a key's bitmap position. More would only add shuffle volume.
_FINGERPRINT_BITS = 40


def task_count(df: DataFrame, num_rows: float) -> int:
    """Return the task count for ``num_rows``: up to one per core for small inputs, then more."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        2,
        min(cores, math.ceil(num_rows / MIN_HOT_ROWS)),
        math.ceil(num_rows / ROWS_PER_TASK),
    )


def shuffle_settings(spark: SparkSession, num_rows: float) -> dict[str, str]:
    """Return config overrides that raise the shuffle partition count if ``num_rows`` needs more.

    Adaptive execution coalesces an aggregation's small partitions, but never splits large ones.
    """
    num_tasks = math.ceil(num_rows / ROWS_PER_TASK)
    if num_tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return {}
    return {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_tasks)}


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Check whether a row's ``key`` would fill over half a shuffle partition or task. Never null.

    Hot keys are estimated eagerly from a sample of the column, so use this only to choose between
    equivalent plans. There are fewer than two hot keys per partition or task.
    """
    return _estimate_skew(df, key)[0]


def apply_by_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    num_buckets: int = 1,
    weight: float = 1,
) -> DataFrame:
    """Repartition by ``key`` and apply ``transform``, which must process each key independently.

    Aggregations and windows that include the key then need no further shuffle, even downstream.
    Rows with a hot key skip the repartition and use the transform's own finer-grained shuffles.

    The task count is based on row count, since compressed size is a poor predictor of aggregation
    memory. Each task holds keys from only one of ``num_buckets`` hash buckets. ``weight`` is the
    cost of a row relative to a typical one.
    """
    is_hot, num_rows = _estimate_skew(df, key, weight)
    num_tasks = math.ceil(task_count(df, num_rows * weight) / num_buckets) * num_buckets
    return transform(df.filter(~is_hot).repartition(num_tasks, key)).union(
        transform(df.filter(is_hot))
    )


def aggregate_per_value(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    agg_expr: Column,
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``agg_expr`` per ``keys`` and ``value_col``, for about as many groups as rows.

    The task count scales with row count, which bounds the groups per task. Rows with a hot value
    are pre-aggregated before the shuffle instead. If ``df`` is expensive to compute, pass the
    materialized ``source`` it derives from, which is then sampled in its place.
    """
    is_hot, num_rows = _estimate_skew(df if source is None else source, value_col)
    group_keys = (*keys, value_col)
    unskewed = df.filter(~is_hot).repartition(task_count(df, num_rows), *group_keys)
    return (
        unskewed.groupBy(*group_keys)
        .agg(agg_expr)
        .union(df.filter(is_hot).groupBy(*group_keys).agg(agg_expr))
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of a step with high fan-out.

    Adaptive execution would otherwise coalesce partitions by size, ignoring that step's cost.
    """
    return df.repartition(_shuffle_partitions(df), *keys)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted, null-safe join of ``df`` to a ``lookup`` table with few rows per key.

    Rows are salted by a hash of ``salt_by``, and lookup rows are replicated only for the salts that
    occur. This distributes hot keys across all tasks with little replication of rare keys.
    ``df`` is read twice, so it should be materialized.
    """
    num_salts = 4 * _shuffle_partitions(df)
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), num_salts).cast("int"))
    replicated = join_null_safe(salted.select(*keys, "_salt").distinct(), lookup, keys)
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized ``lookup`` if it measures small, else use ``join_salted``."""
    if is_broadcastable(lookup):
        return join_null_safe(df, broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, salt_by, how)


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a null-safe semi join of ``df`` to a much smaller ``lookup`` on ``keys``.

    A bitmap of the lookup's key hashes filters out most non-matching rows before the shuffle. The
    keys must have the same types on both sides.
    """
    if is_broadcast_enabled(df):
        df = filter_by_bitmap(df, key_bitmap(lookup, keys), keys)
    return join_null_safe(df, lookup.select(*keys), keys, "semi")


def key_bitmap(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bounded-size bitmap of the hashed ``keys`` in ``df``, for ``filter_by_bitmap``."""
    return _bitmap(df, _fingerprint(keys))


def repeated_key_bitmap(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a ``key_bitmap`` of the duplicate ``keys`` in ``df``. Only hashes are shuffled."""
    counts = df.groupBy(_fingerprint(keys).alias("_fingerprint")).count()
    return _bitmap(counts.filter(col("count") > 1), col("_fingerprint"))


def filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str], marked: bool = True
) -> DataFrame:
    """Keep rows whose ``keys`` are set in ``bitmap`` (unset if not ``marked``), without a shuffle.

    False positives are possible, but equal keys of the same types always get the same result.
    """
    word_index, bit_mask = _bitmap_position(_fingerprint(keys))
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "semi" if marked else "anti")


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Check whether broadcast joins are enabled in the session of ``df``."""
    return _broadcast_limit(df) > 0


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized ``df`` fits the broadcast limit. Runs a job to measure it."""
    row_bytes = octet_length(to_json(struct("*")))
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= _broadcast_limit(df)


def _estimate_skew(df: DataFrame, key: str, weight: float = 1) -> tuple[Column, float]:
    """Estimate the ``is_hot_key`` predicate and the row count from a single sample."""
    counts = df.select(key).sample(SAMPLED_SHARE, seed=0).groupBy(key).count()
    total = counts.agg(zeroifnull(F.sum("count")).alias("total"))
    half_partition = total.scalar() / (2 * _shuffle_partitions(df))
    half_task = lit(ROWS_PER_TASK * SAMPLED_SHARE / (2 * weight))
    threshold = greatest(
        least(half_partition, half_task), lit(MIN_HOT_ROWS * SAMPLED_SHARE)
    )
    hot_counts = counts.filter(col("count") > threshold)
    stats = hot_counts.unionByName(total, allowMissingColumns=True).collect()
    hot_keys = [row[key] for row in stats if row["total"] is None]
    num_rows = sum(row["total"] or 0 for row in stats) / SAMPLED_SHARE

    non_null_keys = [value for value in hot_keys if value is not None]
    is_hot = (
        isnotnull(key) & col(key).isin(non_null_keys) if non_null_keys else lit(False)
    )
    return is_hot | isnull(key) if None in hot_keys else is_hot, num_rows


def _fingerprint(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS)


def _bitmap(df: DataFrame, fingerprint: Column) -> DataFrame:
    word_index, bit_mask = _bitmap_position(fingerprint)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def _bitmap_position(fingerprint: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(fingerprint, 64).cast("int")
    )
    return pmod(xxhash64(fingerprint), _BITMAP_WORDS), bit_mask


def _broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast limit in bytes, or -1 if the session disables automatic broadcasts."""
    is_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return -1 if is_disabled else MAX_BROADCAST_BYTES


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
