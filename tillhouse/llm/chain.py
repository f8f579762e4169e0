"""Exact, batched forward-backward inference for two-state linear-chain models.

A label sequence's score is the sum of the emission scores of its state-1 tokens, plus a transition
score for each 1 -> 1 transition. With two states, this is as expressive as a transition matrix.
"""

from typing import NamedTuple

import numpy as np

# Clip log-odds: beyond e^30 the probability is effectively 1 as a double, and odds could overflow.
_MAX_EVIDENCE = 30.0


class Posterior(NamedTuple):
    """Per-token state-1 marginals, expected 1 -> 1 transition count and log partition function."""

    marginals: np.ndarray
    bonds: float
    log_partition: float


def forward_backward(
    emission_scores: np.ndarray, transition_score: float, has_next: np.ndarray
) -> Posterior:
    """Compute the posterior of concatenated chains. ``has_next`` marks tokens with a successor."""
    odds = np.exp(np.clip(emission_scores, -_MAX_EVIDENCE, _MAX_EVIDENCE))
    transitions = np.where(
        has_next, np.exp(np.clip(transition_score, -_MAX_EVIDENCE, _MAX_EVIDENCE)), 1.0
    )[:-1]
    forward_messages = _compute_messages(odds[:-1], transitions)
    backward_messages = _compute_messages(odds[:0:-1], transitions[::-1])[::-1]

    forward = odds * forward_messages
    backward = odds * backward_messages
    posterior_odds = forward * backward_messages
    pair_weights = forward[:-1] * transitions * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    clip_correction = np.maximum(emission_scores - _MAX_EVIDENCE, 0).sum()
    return Posterior(
        posterior_odds / (1 + posterior_odds),
        pair_marginals[has_next[:-1]].sum(),
        np.log1p(forward).sum() + clip_correction,
    )


def _compute_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each token's incoming message: the odds multiplier from all preceding tokens."""
    return _scan_mobius_maps(odds * transitions, np.ones_like(odds), odds)


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence ``x -> (a x + b) / (c x + 1)``, starting from 1.

    These maps are closed under composition, so a recursive prefix scan replaces the per-token loop
    with O(log n) array operations.
    """
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
            x[1::2] for x in (a, b, c)
        )
        scale = 1 / (c2 * b1 + 1)
        composed = (
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        )
        values[::2] = _scan_mobius_maps(*composed)
    previous = values[:-1:2]
    values[1::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values
