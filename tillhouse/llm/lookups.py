"""Count keys, such as words, across a corpus and sum their lookup values per document.

The count table stays distributed regardless of its size. Only the most frequent keys are broadcast,
which resolves most lookups map-side. Each document's remaining keys are resolved with a join.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    monotonically_increasing_id,
    zeroifnull,
)

from tillhouse.llm.arrays import reduce_segments, run_starts
from tillhouse.llm.shuffles import ROW_KEY, row_key, materialize
from tillhouse.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    text_bytes,
    iter_text_slices,
)
from tillhouse.operators.skew import join_salted

# Takes texts and returns a flat array of signed 64-bit keys, plus per-text offsets into it.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Each entry takes 16 bytes. Natural text stays far below this limit, since a few common keys
# account for most occurrences.
MAX_BROADCAST_KEYS = 4_000_000

_KEYS_PER_BATCH = 1 << 22


def count_keys(docs: DataFrame, extract: KeyExtractor) -> DataFrame:
    """Return a materialized table of every ``key`` in ``docs`` with its count ``n``."""

    def count_buffered_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        keys.sort()
        starts = run_starts(keys)
        return pa.record_batch(
            {"key": keys[starts], "n": np.diff(starts, append=len(keys))}
        )

    def count_partition(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for _, texts in iter_text_slices(batches):
            buffer.append(extract(texts)[0])
            n_buffered += len(buffer[-1])
            if n_buffered >= _KEYS_PER_BATCH:
                yield count_buffered_keys(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield count_buffered_keys(buffer)

    partial_counts = map_batches(
        docs.select(text_bytes()), count_partition, "key long, n long"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def sum_lookup_values(
    docs: DataFrame,
    extract: KeyExtractor,
    counts: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id``, row key, ``n_keys``, ``n_known`` and ``total`` of its values.

    ``evaluate`` adds a ``value`` column to distinct (``key``, ``n``) rows, where ``n`` is 0 for a
    key missing from ``counts``. ``max_broadcast_keys`` doesn't affect the result.
    """
    frequent = (
        evaluate(_filter_frequent_keys(counts, max_broadcast_keys))
        .select("key", "value")
        .toArrow()
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        [a.to_numpy() for a in frequent.columns]
    )

    def sum_frequent_values(batches: Batches) -> Batches:
        index = pd.Index(broadcast_lookup.value[0])
        values = np.append(broadcast_lookup.value[1], 0.0)
        for rows, texts in iter_text_slices(batches):
            keys, offsets = extract(texts)
            positions = index.get_indexer(keys)
            misses = np.flatnonzero(positions < 0)
            yield (
                rows.drop_columns("text")
                .append_column("n_keys", pa.array(np.diff(offsets)))
                .append_column(
                    "total",
                    pa.array(reduce_segments(np.add, values[positions], offsets)),
                )
                .append_column(
                    "rare",
                    to_list_array(keys[misses], np.searchsorted(misses, offsets)),
                )
            )

    texts = docs.select(col("doc_id").cast("long"), *row_key(), text_bytes())
    schema = "doc_id long, row_id long, row_check int, n_keys long, total double, rare array<long>"
    partial_sums = map_batches(texts, sum_frequent_values, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_sums = materialize(partial_sums)
    rare_keys = partial_sums.select("row", explode("rare").alias("key"))
    values = materialize(
        evaluate(
            rare_keys.select("key").distinct().join(counts, "key", "left").fillna(0)
        )
    )
    rare_sums = (
        join_salted(rare_keys, values, ["key"], "row")
        .groupBy("row")
        .agg(F.sum("value").alias("rest"), count_if(col("n") == 0).alias("n_unknown"))
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        *ROW_KEY,
        "n_keys",
        (col("n_keys") - zeroifnull("n_unknown")).alias("n_known"),
        (col("total") + zeroifnull("rest")).alias("total"),
    )


def _filter_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Return the keys with relative frequency >= 1 / ``limit``; at most ``limit`` keys qualify."""
    total = counts.agg(zeroifnull(F.sum("n"))).first()[0]
    return counts.where(col("n") >= total / limit)
