"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed one level at a time.

Each byte is encoded as eight bit events. A node predicts one bit in one context and has the id
``context << 8 | path``: the path is a 1 followed by the byte's earlier bits, and the context holds
the preceding bytes with the oldest in the lowest bits. Dropping that oldest byte gives the parent.

Each node assigns half its prior weight to its own Krichevsky-Trofimov (KT) estimate and half to the
product of its children. Given the counts, its prediction is therefore a mixture of the two.
"""

from typing import NamedTuple

import numpy as np


class Nodes(NamedTuple):
    """The nodes at one depth, sorted by id, with bit counts and their children's log probability."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    @classmethod
    def leaves(cls, ids: np.ndarray, bits: np.ndarray, counts: np.ndarray) -> "Nodes":
        """Build the leaf nodes from bit event counts. Leaves use only their own KT estimate."""
        ids, zeros, ones = _sum_by(ids, counts * ~bits, counts * bits)
        return cls(ids, zeros, ones, _kt_log_probability(zeros, ones))

    def parents(self) -> "Nodes":
        """Aggregate these nodes into the parent level, whose contexts are one byte shorter."""
        log_weighted = np.logaddexp(
            _kt_log_probability(self.zeros, self.ones), self.log_children
        )
        return Nodes(
            *_sum_by(
                parent_node_ids(self.ids),
                self.zeros,
                self.ones,
                log_weighted - np.log(2),
            )
        )

    def predict(
        self, ids: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability at its node, mixed with ``child_probs`` if given.

        Unseen nodes predict 0.5.
        """
        if not len(self.ids):
            return np.full(len(ids), 0.5)
        indices = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        if child_probs is not None:
            log_kt = _kt_log_probability(self.zeros, self.ones)
            kt_weight = np.exp(log_kt - np.logaddexp(log_kt, self.log_children))[
                indices
            ]
            probs = kt_weight * probs + (1 - kt_weight) * child_probs
        return np.where(self.ids[indices] == ids, probs, 0.5)


def encode_bit_events(
    contexts: np.ndarray, next_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each of ``next_bytes`` as eight bit events, returning flat node id and bit arrays."""
    paths = (next_bytes[:, None] | 256) >> np.arange(7, -1, -1)
    return (contexts[:, None] << 8 | paths >> 1).ravel(), (paths & 1).astype(
        bool
    ).ravel()


def parent_node_ids(ids: np.ndarray) -> np.ndarray:
    """Return each node's parent id by dropping the oldest context byte."""
    return ids >> 16 << 8 | ids & 255


def log10_probabilities(
    levels: list[Nodes], ids: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each byte encoded by ``encode_bit_events``.

    ``levels`` must be ordered from leaves to root.
    """
    probabilities = None
    for level in levels:
        probabilities = level.predict(ids, bits, probabilities)
        ids = parent_node_ids(ids)
    return np.log10(probabilities).reshape(-1, 8).sum(axis=1)


def _sum_by(ids: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    return [
        unique_ids,
        *(np.bincount(inverse, column, len(unique_ids)) for column in columns),
    ]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma by Stirling's series, shifted to ``x + 6`` for nine-digit accuracy."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * np.log(z)
        - z
        + 0.5 * np.log(2 * np.pi)
        + series
        - np.log(rising_factorial)
    )
