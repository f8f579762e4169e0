"""Vectorised NumPy helpers for processing batches of texts.

Ragged data is stored as one flat array plus ``offsets``: segment ``i`` is the slice from
``offsets[i]`` up to ``offsets[i + 1]``.
"""

from collections.abc import Sequence

import numpy as np

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive rows."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def reduce_segments(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with a ufunc such as ``np.add``. Empty segments yield 0."""
    non_empty = np.diff(offsets) > 0
    reduced = reducer.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in ``data``, based only on the range's content."""
    n_lanes = (lengths + 7) >> 3
    lane_offsets = concat_ranges(0, n_lanes) << 3
    remaining = np.repeat(lengths, n_lanes) - lane_offsets
    excess_bits = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
    values = (
        uint64_windows(data)[np.repeat(starts, n_lanes) + lane_offsets] << excess_bits
    )
    lane_hashes = mix64(mix64(values) + remaining.view(np.uint64) * HASH_MULTIPLIER)
    return reduce_segments(np.add, lane_hashes, lengths_to_offsets(n_lanes))
