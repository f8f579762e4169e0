"""Shingling and prefix filtering with token combinations (Wang, Xiao, Qin et al., SIGMOD 2016).

Tokens (shingles) are sorted by ascending frequency. Two similar sets must share a token early in
that order, but a single frequent token is not selective. Frequent tokens are therefore indexed only
in combinations of ``k``, drawn from small cells keyed by frequency band and hash range. A set that
shares no combination with a cell of ``c`` tokens must be missing at least ``c - k + 1`` of them.
The prefix is extended until these guaranteed misses exceed what the similarity threshold allows.
"""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from tillhouse.llm.words import hash_words

# Tokens with a document frequency above the first limit are indexed in pairs, and above the second
# in triples.
FREQUENCY_CLASS_LIMITS = (16, 4096)

# A set averages one to two times this many tokens per hash range.
_CELL_LOAD_FACTOR = 2.5


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text and the per-text offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no
    words yields no shingles.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for pos in range(width):
        hashes = hashes * HASH_MULTIPLIER + padded[pos : pos - width]

    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = mix64(
        hashes[concat_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)]
    )
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_idx = run_starts(parent_indices(offsets), shingles)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    min_percent: int,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed prefix combinations of each sorted, non-empty set and the per-set offsets.

    A signature's lowest bit flags whether it is in the short prefix, which is sufficient for
    matching larger sets. Any two sets with a Jaccard similarity of at least ``min_percent`` share a
    signature, ignoring that bit, and at least one of them has the bit set.
    """
    sizes = np.diff(offsets)
    set_ids = parent_indices(offsets)
    arities = np.searchsorted(class_limits, frequencies) + 1
    bands = np.where(arities > 1, np.frexp(frequencies)[1], frequencies)
    order = np.lexsort((bands, arities, set_ids))
    tokens, arities, bands, is_shared = (
        a[order] for a in (tokens, arities, bands, frequencies > 1)
    )
    max_misses = sizes * (100 - min_percent) // 100
    max_misses_vs_larger = sizes * (100 - min_percent) // (100 + min_percent)
    positions = np.arange(len(tokens))
    signature_chunks = []

    def index_prefixes(
        active: np.ndarray, arity: np.ndarray, cell_start: np.ndarray
    ) -> np.ndarray:
        """Index the ``active`` sets and return a mask of those with too few guaranteed misses."""
        adds_miss = positions - cell_start >= arity - 1
        cumulative_misses = lengths_to_offsets(adds_miss)
        prior_misses = cumulative_misses[:-1] - cumulative_misses[offsets[:-1]][set_ids]
        last_pos = np.flatnonzero(
            active[set_ids]
            & is_shared
            & adds_miss
            & (prior_misses <= max_misses[set_ids])
        )
        last_pos, hashes = _combinations(tokens, last_pos, arity, cell_start)
        in_short_prefix = (
            prior_misses[last_pos] <= max_misses_vs_larger[set_ids[last_pos]]
        )
        signature_chunks.append(
            (set_ids[last_pos], mix64(hashes) << 1 | in_short_prefix)
        )
        return active & (np.diff(cumulative_misses[offsets]) <= max_misses)

    # A pair is matched on the larger set's hash ranges, so also index each set with the ranges of
    # any larger set it could match.
    bits = _range_bits(sizes)
    max_bits = _range_bits(sizes * 100 // min_percent)
    needs_fallback = np.zeros(len(sizes), bool)
    while (active := bits <= max_bits).any():
        hash_range = tokens >> 1 >> (63 - bits[set_ids]).astype(np.uint64)
        cell_starts = run_starts(set_ids, arities, bands, hash_range)
        needs_fallback |= index_prefixes(
            active,
            arities,
            np.repeat(cell_starts, np.diff(cell_starts, append=len(tokens))),
        )
        bits = bits + 1
    # Combinations can overlook a pair only if both sets have too few guaranteed misses. Fall back
    # to single tokens for those sets.
    index_prefixes(needs_fallback, np.ones_like(arities), positions)

    signature_set_ids, signatures = map(np.concatenate, zip(*signature_chunks))
    order = np.lexsort((signatures, signature_set_ids))
    distinct_idx = order[run_starts(signature_set_ids[order], signatures[order])]
    return signatures[distinct_idx], np.searchsorted(
        signature_set_ids[distinct_idx], np.arange(len(offsets))
    )


def _range_bits(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes / _CELL_LOAD_FACTOR)[1] - 1, 0)


def _combinations(
    tokens: np.ndarray, last_pos: np.ndarray, arity: np.ndarray, cell_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last position and token sum of each in-cell combination ending in ``last_pos``."""
    first_pos, sums = last_pos, tokens[last_pos]
    for size in range(1, arity.max()):
        needs_token = arity[last_pos] > size
        n_choices = np.where(needs_token, first_pos - cell_start[last_pos], 1)
        first_pos = concat_ranges(cell_start[last_pos], n_choices)
        last_pos, sums, needs_token = (
            np.repeat(column, n_choices) for column in (last_pos, sums, needs_token)
        )
        sums = sums + tokens[first_pos] * needs_token
    return last_pos, sums
