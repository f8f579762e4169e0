"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from tillhouse.llm.arrays import uint64_windows

# Three ranks must fit in one 63-bit sort key.
MAX_LENGTH = (1 << 21) - 1


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic suffix order."""
    if len(data) > MAX_LENGTH:
        raise ValueError(f"One task sorts at most {MAX_LENGTH} bytes at a time")
    return _sort_suffixes(np.frombuffer(data, np.uint8).astype(np.int64) + 1)


def find_repeated_starts(data: bytes, eligible: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``eligible`` positions that share a ``length``-byte prefix with another one.

    Suffixes with a common prefix are adjacent in the suffix array, so only neighbours are compared.
    """
    order = build_suffix_array(data)
    order = order[eligible[order]]
    left, right = order[:-1], order[1:]
    windows = uint64_windows(data)
    # Compare back to front, as adjacent suffixes most likely differ at the end of the prefix.
    for offset in reversed(range(0, length, 8)):
        difference = windows[left + offset] ^ windows[right + offset]
        is_match = difference << np.uint64(8 * max(offset + 8 - length, 0)) == 0
        left, right = left[is_match], right[is_match]
    repeated = np.zeros(len(data), bool)
    repeated[left] = repeated[right] = True
    return repeated


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.append(symbols, [0, 0, 0])

    # Sort and rank the triples at positions 1 and 2 modulo 3. If there are ties, order these
    # suffixes by recursively sorting the suffixes of the rank sequence.
    sample = np.concatenate((np.arange(1, n + 1, 3), np.arange(2, n, 3)))
    triples = _pack_sort_key(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = _sort_suffixes(triple_ranks)
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # To compare a non-sample suffix with a sample suffix, advance both by one or two symbols so
    # that both land on ranked positions.
    def mod1_sort_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(0, text[starts], rank[starts + 1])

    def mod2_sort_key(starts: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[starts], text[starts + 1], rank[starts + 2])

    non_sample = np.arange(0, n, 3)
    non_sample = non_sample[np.argsort(mod1_sort_key(non_sample))]
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        mod1_sort_key(sample[is_mod1]), mod1_sort_key(non_sample)
    )
    insert_positions += np.searchsorted(
        mod2_sort_key(sample[~is_mod1]), mod2_sort_key(non_sample)
    )
    return np.insert(sample, insert_positions, non_sample)


def _pack_sort_key(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return first << 42 | second << 21 | third
