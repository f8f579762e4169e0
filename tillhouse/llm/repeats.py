"""Exact substring deduplication of a corpus using distributed suffix sorting.

Only suffixes that begin with the same ``window`` bytes have to be sorted together. Each suffix is
therefore assigned an anchor (a minimizer: the smallest hash of any half-length substring in its
window), which serves as the shuffle key. Consecutive suffixes usually share an anchor and are
shuffled together as one text segment.

1. Segments whose anchor occurs only once in the corpus can't repeat and are filtered out.
2. Segments are deduplicated before any text is shuffled, so a million copies are sorted once. The
   deduplication key is the anchor hash and the content hash, 64 bits each.
3. Each task sorts its anchors' suffixes with ``build_suffix_array`` and compares adjacent prefixes.
4. An anchor with too many distinct segments for one sort is exploded into individual windows, which
   are deduplicated as in step 2.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    hash_ranges,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.recurrence import HashEntries, find_duplicate_candidates
from tillhouse.llm.shuffles import ROW_KEY, row_key, materialize
from tillhouse.llm.suffix_array import find_repeated_starts
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    text_bytes,
    iter_text_slices,
    rebatch_by_key,
)
from tillhouse.llm.words import find_true_runs
from tillhouse.operators.skew import join_salted

MAX_WINDOW = 1 << 16
MAX_ANCHOR_BYTES = 1 << 20

# The anchor never changes in periodic text, so cap the number of suffixes per segment.
_MAX_SEGMENT_LENGTH = 4096

_LOCATION_FIELDS = {
    "row_id": "long",
    "row_check": "int",
    "start": "int",
    "length": "int",
}
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    carry: Sequence[str] = ("doc_id",),
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones. Matches never cross documents. Each
    output row has the ``carry`` columns in the struct ``row``, the original size ``n_bytes``, the
    maximal removed ``spans`` as byte offsets, the remaining bytes ``kept``, and those bytes decoded
    as ``text``, omitting partially removed characters.

    Null text is treated as empty, and long texts are not truncated. Every row counts as a document,
    even with a null or duplicate id, so duplicate rows match each other. Empty input gives an empty
    result. ``max_anchor_bytes`` limits the memory used per sort and doesn't affect the result.
    """
    if not 0 < window <= MAX_WINDOW or max_anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"A window has 1 to {MAX_WINDOW} bytes, an anchor {MAX_ANCHOR_BYTES} at most"
        )
    repeated_ranges = _find_repeated_ranges(docs, window, max_anchor_bytes)
    ranges_by_row = repeated_ranges.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "length"))
    )
    ranges_by_row = materialize(ranges_by_row.toDF(*ROW_KEY, "places"))
    texts = docs.select(*row_key(), struct(*carry).alias("row"), text_bytes())
    return map_batches(
        texts.join(ranges_by_row, ROW_KEY, "left"),
        _remove_spans,
        f"{texts.select('row').schema.toDDL()}, n_bytes long,"
        " spans array<struct<start: int, end: int>>, kept binary, text string",
    )


def _find_repeated_ranges(
    docs: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return byte ranges, possibly overlapping, that together cover all repeated windows."""
    fields = {"anchor": "long", "content": "long", **_LOCATION_FIELDS}
    segments = materialize(
        find_duplicate_candidates(
            docs, partial(_extract_segments, window=window), fields
        )
    )
    distinct_segments = materialize(_deduplicate_segments(segments))
    unresolved_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(
            F.min("copies").alias("fewest"),
            (F.sum("length") > max_anchor_bytes).alias("crowded"),
        )
        .where("fewest = 1")
    )
    candidates = materialize(
        _with_segment_bytes(
            docs,
            join_salted(distinct_segments, unresolved_anchors, ["anchor"], "content"),
        )
    )

    suffix_array_ranges = (
        candidates.where("NOT crowded")
        .repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "anchor"
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_by_anchor, window=window),
            segments.select(*_LOCATION_FIELDS).schema,
        )
    )
    windows = (
        candidates.where("crowded")
        .withColumn("shift", explode(sequence(lit(0), col("length") - window)))
        .select(
            "anchor",
            xxhash64(substring("bytes", col("shift") + 1, window)).alias("content"),
            *ROW_KEY,
            (col("start") + col("shift")).alias("start"),
            lit(window).alias("length"),
        )
    )
    duplicate_ranges = _locate_duplicate_segments(segments, distinct_segments).union(
        _locate_duplicate_segments(windows, _deduplicate_segments(windows))
    )
    return suffix_array_ranges.union(duplicate_ranges)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its number of ``copies`` and the location of one copy."""
    location_columns = (first(name).alias(name) for name in _LOCATION_FIELDS)
    return segments.groupBy("anchor", "content").agg(
        count("*").alias("copies"), *location_columns
    )


def _locate_duplicate_segments(
    segments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    duplicate_keys = distinct_segments.where("copies > 1").select("anchor", "content")
    return join_salted(
        segments, duplicate_keys, ["anchor", "content"], "row_id"
    ).select(*_LOCATION_FIELDS)


def _with_segment_bytes(docs: DataFrame, segments: DataFrame) -> DataFrame:
    segment_list = collect_list(struct("anchor", "crowded", "start", "length")).alias(
        "wanted"
    )
    segments_by_row = materialize(segments.groupBy(*ROW_KEY).agg(segment_list))
    segments_with_bytes = transform(
        "wanted",
        lambda s: s.withField("bytes", substring("text", s["start"] + 1, s["length"])),
    )
    texts = docs.select(*row_key(), text_bytes())
    return texts.join(segments_by_row, ROW_KEY).select(
        *ROW_KEY, inline(segments_with_bytes)
    )


def _extract_segments(
    rows: pa.RecordBatch, texts: list[bytes], window: int
) -> HashEntries:
    """Group consecutive suffixes of at least ``window`` bytes into segments by anchor."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    data = b"".join(texts) + bytes(2 * window)
    half_window = (window + 1) // 2
    hashes_per_window = window - half_window + 1
    hashes = _rolling_hashes(data, half_window)
    anchors = _sliding_extreme(np.minimum, hashes, hashes_per_window)

    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.unique(
        np.concatenate((anchor_changes[anchor_changes < offsets[-1]], offsets, ends))
    )
    n_parts = -(-np.diff(boundaries) // _MAX_SEGMENT_LENGTH)
    starts = np.repeat(boundaries[:-1], n_parts) + _MAX_SEGMENT_LENGTH * concat_ranges(
        0, n_parts
    )
    lengths = np.diff(starts, append=offsets[-1]) + window - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    has_full_window = starts < ends[row_indices]
    starts, lengths, row_indices = (
        starts[has_full_window],
        lengths[has_full_window],
        row_indices[has_full_window],
    )

    # A segment can contain internal repeats, but only if its anchor substring occurs twice.
    max_nearby_anchor = _sliding_extreme(
        np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
    )
    minimizers = pd.Index(hashes[max_nearby_anchor == hashes])
    values = {
        "anchor": anchors[starts].view(np.int64),
        "content": hash_ranges(data, starts, lengths).view(np.int64),
        **{name: rows[name].to_numpy()[row_indices] for name in ROW_KEY},
        "start": starts - offsets[row_indices],
        "length": lengths,
    }
    return HashEntries(
        anchors[starts],
        values,
        np.isin(anchors[starts], minimizers[minimizers.duplicated()]),
    )


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by combining hashes of doubling length."""
    covered = min(length, 8)
    hashes = mix64(uint64_windows(data) << np.uint64(64 - 8 * covered))
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return hashes


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = ufunc(values[:-step], values[step:])
        covered += step
    return values


def _find_repeats_by_anchor(batches: Batches, window: int) -> Batches:
    def get_lengths(batch: pa.RecordBatch) -> np.ndarray:
        return batch["length"].to_numpy()

    for rows in rebatch_by_key(batches, "anchor", get_lengths, SLICE_BYTES):
        offsets = lengths_to_offsets(get_lengths(rows))
        eligible = np.zeros(offsets[-1], bool)
        eligible[concat_ranges(offsets[:-1], get_lengths(rows) - window + 1)] = True
        run_starts, run_ends = find_true_runs(
            find_repeated_starts(b"".join(rows["bytes"].tolist()), eligible, window)
        )
        # Split runs at segment boundaries. A run can only cross one when the window is one byte.
        split_points = offsets[
            np.searchsorted(run_starts, offsets)
            > np.searchsorted(run_ends, offsets, "right")
        ]
        run_starts = np.union1d(run_starts, split_points)
        run_ends = np.union1d(run_ends, split_points)
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        start = (
            rows["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
        )
        yield (
            rows.select(ROW_KEY)
            .take(row_indices)
            .append_column("start", pa.array(start, pa.int32()))
            .append_column(
                "length", pa.array(run_ends - run_starts + window - 1, pa.int32())
            )
        )


def _remove_spans(batches: Batches) -> Batches:
    for rows, texts in iter_text_slices(batches):
        spans = [
            _merge_spans(ranges.values) if ranges.is_valid else []
            for ranges in rows["places"]
        ]
        remaining_parts = [
            _text_outside_spans(text, ranges) for text, ranges in zip(texts, spans)
        ]
        decoded_texts = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remaining_parts
        ]
        yield pa.record_batch(
            {
                "row": rows["row"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(map(b"".join, remaining_parts), pa.binary()),
                "text": pa.array(decoded_texts, pa.string()),
            }
        )


def _merge_spans(ranges: pa.StructArray) -> list[tuple[int, int]]:
    starts, lengths = (column.to_numpy() for column in ranges.flatten())
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def _text_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
