"""Tokenisation of text batches into hashed words or case-folded characters."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import hash_ranges, lengths_to_offsets


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words and each text's offsets into them.

    Words are split on ASCII whitespace (space and bytes 9 to 13). Only A to Z are lower-cased.
    """
    data = b" ".join(texts).lower()
    codes = np.frombuffer(data, np.uint8)
    starts, ends = find_true_runs((codes != 32) & ((codes < 9) | (codes > 13)))
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return hash_ranges(data, starts, ends - starts), np.searchsorted(
        starts, text_starts
    )


def lowercase_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point per character and each text's offsets into them.

    Letters of any script map to their lower-case code point, and all other characters to 0. Each
    text is terminated by an extra 0.
    """
    decoded = [text.decode(errors="replace") + " " for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if chr(code_point).isalpha():
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_lookup[code_points], lengths_to_offsets(
        [len(text) for text in decoded]
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
