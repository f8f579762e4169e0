"""Helpers for passing Arrow batches of bounded size to Python tasks."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tillhouse.llm.arrays import run_starts

Batches = Iterator[pa.RecordBatch]

SHARD_BYTES_SETTING = "spark.tillhouse.llm.shardBytes"
DEFAULT_SHARD_BYTES = 16 << 20

# Small enough for a task's intermediate arrays to stay in the CPU cache.
SLICE_BYTES = 256 << 10

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, defaulting the session's batch limit to ``BATCH_BYTES``.

    Each batch is copied several times off-heap. At Spark's default batch size, those copies would
    dominate a task's memory usage.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows.mapInArrow(work, schema)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def shard_count(spark: SparkSession, n_bytes: int | None) -> int:
    """Return the number of shards for ``n_bytes`` of input, so that one fits in a task's memory."""
    shard_bytes = int(spark.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES)))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, math.ceil((n_bytes or 0) / shard_bytes))


def text_shard_count(docs: DataFrame) -> int:
    """Return ``shard_count`` for the total text size of ``docs``. Triggers a Spark job."""
    return shard_count(
        docs.sparkSession, docs.agg(F.sum(octet_length("text"))).first()[0]
    )


def slice_batch(
    batch: pa.RecordBatch, sizes: Iterable[int], limit: int = SLICE_BYTES
) -> Batches:
    """Split a batch into slices whose total row ``sizes`` exceed ``limit`` by at most one row."""
    boundaries = run_starts(np.cumsum(sizes, dtype=np.int64) // limit).tolist()
    for start, end in itertools.pairwise([*boundaries, batch.num_rows]):
        yield batch.slice(start, end - start)


def iter_text_slices(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield small batch slices with their texts. Batches must have the ``text_bytes`` column."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        text_iter = iter(texts)
        for rows in slice_batch(batch, [len(text) + 1 for text in texts], limit):
            yield rows, list(itertools.islice(text_iter, rows.num_rows))


def rebatch_by_key(
    batches: Batches,
    key: str,
    get_sizes: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Batches:
    """Resize batches sorted by ``key`` to roughly ``limit`` without splitting a group."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in slice_batch(batch, get_sizes(batch), limit):
            last_group_start = run_starts(rows[key].to_numpy())[-1]
            if last_group_start or (buffered and buffered[-1][key][-1] != rows[key][0]):
                yield pa.concat_batches([*buffered, rows.slice(0, last_group_start)])
                buffered = []
            buffered.append(rows.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and each row's offsets into them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def streaming_cogroup(
    build_df: DataFrame,
    stream_df: DataFrame,
    n_shards: int,
    process_shard: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call ``process_shard`` per ``shard`` with all build rows and an iterator of stream batches.

    This is a cogroup in which only the build side has to fit in memory. Shards are numbered from 0.
    """
    build_columns = build_df.columns
    stream_columns = stream_df.columns

    def process_partition(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            n_build_rows = batch["visiting"].false_count
            buffered.append(batch.slice(0, n_build_rows).select(build_columns))
            if n_build_rows < batch.num_rows:
                batches = itertools.chain([batch.slice(n_build_rows)], batches)
                break
        if buffered:
            build_batch = pa.concat_batches(buffered)
            buffered.clear()
            yield from process_shard(
                build_batch, (batch.select(stream_columns) for batch in batches)
            )

    return (
        build_df.withColumn("visiting", lit(False))
        .unionByName(
            stream_df.withColumn("visiting", lit(True)), allowMissingColumns=True
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("visiting")
        .transform(map_batches, process_partition, schema)
    )
