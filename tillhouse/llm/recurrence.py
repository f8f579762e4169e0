"""Deduplication prefilter that drops entries unique in the corpus, with no false negatives.

Most shingles and passages are unique and cannot match anything. Identifying them requires shuffling
every entry, so entries are packed into arrays and keyed by a 32-bit hash tag. Tag collisions cause
a few false positives, which only add a little downstream work.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import mix64, run_starts
from tillhouse.llm.shuffles import ROW_KEY, row_key
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    text_bytes,
    text_shard_count,
    iter_text_slices,
)

ENTRIES_PER_BATCH = 1 << 18

_NUMPY_TYPES = {"int": np.int32, "long": np.int64}


class HashEntries(NamedTuple):
    """Parallel arrays of hash keys, payload values and known-duplicate flags."""

    keys: np.ndarray
    values: Mapping[str, np.ndarray]
    known: np.ndarray


def find_duplicate_candidates(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch, list[bytes]], HashEntries],
    fields: Mapping[str, str],
) -> DataFrame:
    """Return the values of all entries with a duplicate key, plus a few false positives.

    ``extract_entries`` builds entries from a batch of rows (including the row key) and their texts.
    ``fields`` maps each value column to its type, "int" or "long". Within a batch, a key's first
    occurrence goes to its hash bucket and the rest are salted evenly, so hot keys don't cause skew.
    """
    n_buckets = text_shard_count(docs)
    value_dtypes = {name: _NUMPY_TYPES[sql_type] for name, sql_type in fields.items()}
    packed_dtypes = {"tag": np.uint32, "known": np.bool_, **value_dtypes}

    def pack_by_bucket(batches: Batches) -> Batches:
        for keys, values, is_known_duplicate in _batch_entries(
            extract_entries(*text_slice) for text_slice in iter_text_slices(batches)
        ):
            keys = mix64(keys)
            codes = pd.factorize(keys)[0]
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            salt = np.where(is_first, 0, np.arange(len(keys)))
            buckets = ((keys >> 32).view(np.int64) + salt) % n_buckets
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            bucket_starts = run_starts(buckets[order])
            columns = {
                "tag": keys,
                "known": is_known_duplicate | (np.bincount(codes) > 1)[codes],
                **values,
            }
            packed = {
                name: [
                    a.tobytes()
                    for a in np.split(
                        columns[name].astype(dtype)[order], bucket_starts[1:]
                    )
                ]
                for name, dtype in packed_dtypes.items()
            }
            yield pa.record_batch(
                {"bucket": buckets[order[bucket_starts]].astype(np.int32), **packed}
            )

    def select_candidates(batches: Batches) -> Batches:
        buffers = {name: bytearray() for name in packed_dtypes}
        for batch in batches:
            for name, buffer in buffers.items():
                buffer += b"".join(batch[name].to_pylist())
        columns = {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in packed_dtypes.items()
        }
        is_candidate = columns["known"] | pd.Index(columns["tag"]).duplicated(
            keep=False
        )
        for start in range(0, len(is_candidate), ENTRIES_PER_BATCH):
            candidate_idx = start + np.flatnonzero(
                is_candidate[start : start + ENTRIES_PER_BATCH]
            )
            yield pa.record_batch(
                {name: columns[name][candidate_idx] for name in value_dtypes}
            )

    packed_schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in packed_dtypes)]
    )
    # Salts depend on row order, so sort each partition to keep task retries deterministic.
    return (
        docs.select(*row_key(), text_bytes())
        .sortWithinPartitions(*ROW_KEY)
        .transform(map_batches, pack_by_bucket, packed_schema)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            select_candidates,
            ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items()),
        )
    )


def _batch_entries(chunks: Iterator[HashEntries]) -> Iterator[HashEntries]:
    def concat_entries(buffer: list[HashEntries]) -> HashEntries:
        keys, values, is_known_duplicate = zip(*buffer)
        merged_values = {
            name: np.concatenate([chunk[name] for chunk in values])
            for name in values[0]
        }
        return HashEntries(
            np.concatenate(keys), merged_values, np.concatenate(is_known_duplicate)
        )

    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk.keys)
        if n_buffered >= ENTRIES_PER_BATCH:
            yield concat_entries(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_entries(buffer)
