"""Toxic span tagging with a linear-chain conditional random field (CRF).

Tokens are runs of letters. Their features are the lower-cased word and its prefixes, so the model
recognises forms of an insult that were not in the training data. The CRF is trained on token
labels. When only document labels are available, ``infer_spans`` first derives token labels from
them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_segments,
)
from tillhouse.llm.chain import forward_backward
from tillhouse.llm.fitting import sample_labelled_texts, minimise
from tillhouse.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    text_bytes,
    iter_text_slices,
)
from tillhouse.llm.words import lowercase_code_points, find_true_runs

# Half-open (start, end) code point ranges within one text.
Spans = list[tuple[int, int]]

PREFIX_LENGTHS = (4, 5, 6)
FEATURE_BITS = 22


class Tokens(NamedTuple):
    """Tokenised texts: one row of hashes per feature, token positions and per-text offsets."""

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Tokens":
        """Tokenise texts without truncation. The first feature is the full word."""
        code_points, text_starts = lowercase_code_points(texts)
        starts, ends = find_true_runs(code_points > 0)
        lengths = ends - starts
        terms = code_points[code_points > 0] + (
            concat_ranges(0, lengths).view(np.uint64) << 32
        )
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(terms))))
        term_starts = lengths_to_offsets(lengths)[:-1]
        feature_lengths = [
            lengths,
            *(np.minimum(lengths, length) for length in PREFIX_LENGTHS),
        ]
        start_sums = prefix_sums[term_starts]
        features = np.array(
            [
                (prefix_sums[term_starts + n_chars] - start_sums + n) * HASH_MULTIPLIER
                for n, n_chars in enumerate(feature_lengths)
            ]
        )
        offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        return cls(features, starts - base_offsets, ends - base_offsets, offsets)

    @property
    def buckets(self) -> np.ndarray:
        """The features' hash buckets, used as indices into the weight vector."""
        return (self.features >> (64 - FEATURE_BITS)).view(np.int64)

    @property
    def continues(self) -> np.ndarray:
        """A mask of tokens that are followed by another token in the same text."""
        return np.diff(parent_indices(self.offsets), append=-1) == 0

    def runs(self, tagged: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of runs of ``tagged`` tokens, and each text's offsets."""
        joins_next = tagged & self.continues & np.roll(tagged, -1)
        first = np.flatnonzero(tagged & ~np.roll(joins_next, 1))
        last = np.flatnonzero(tagged & ~joins_next)
        return self.starts[first], self.ends[last], np.searchsorted(first, self.offsets)


@dataclass(frozen=True)
class SpanTagger:
    """A CRF with hashed feature weights, a bias and a toxic-to-toxic transition weight ``bond``."""

    weights: np.ndarray
    bias: float
    bond: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 6 << 20,
    ) -> "SpanTagger":
        """Train on document ``labels`` with the columns ``doc_id`` and ``toxic`` (0 or 1).

        Uses a class-balanced sample of at most ``max_rows`` documents and ``max_bytes`` bytes. Null
        labels are ignored. Without toxic examples, the tagger never predicts toxicity.
        """
        labels = labels.select("doc_id", (col("toxic").cast("int") > 0).alias("label"))
        texts, toxic = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        return cls.fit_spans(*infer_spans(texts, toxic))

    @classmethod
    def fit_spans(
        cls,
        texts: Sequence[bytes],
        spans: Sequence[Spans],
        l2_penalty: float = 0.1,
        steps: int = 40,
    ) -> "SpanTagger":
        """Train by maximum likelihood, labelling only tokens that start in ``spans`` as toxic."""
        tokens = Tokens.of(texts)
        tagged = np.zeros(len(tokens.starts), bool)
        for start, end, text_spans in zip(tokens.offsets, tokens.offsets[1:], spans):
            for span in text_spans:
                tagged[
                    slice(*start + np.searchsorted(tokens.starts[start:end], span))
                ] = True
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        if not tagged.any():
            return cls(weights, -np.inf, 0.0)

        word_ids = pd.factorize(tokens.features[0])[0]
        word_buckets = tokens.buckets[:, np.unique(word_ids, return_index=True)[1]]
        used_buckets, param_indices = np.unique(word_buckets, return_inverse=True)
        has_next = tokens.continues
        n_transitions = np.count_nonzero(tagged[:-1] & tagged[1:] & has_next[:-1])
        prior = np.append(np.zeros(len(used_buckets)), [np.log(tagged.mean()), 0.0])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias, transition_weight = params[-2:]
            emissions = (params[param_indices].sum(axis=0) + bias)[word_ids]
            posterior = forward_backward(emissions, transition_weight, has_next)
            residuals = np.bincount(word_ids, posterior.marginals - tagged)
            weight_gradient = np.bincount(
                param_indices.ravel(), np.tile(residuals, len(param_indices))
            )
            gradient = np.append(
                weight_gradient, [residuals.sum(), posterior.bonds - n_transitions]
            )
            loss = (
                posterior.log_partition
                - emissions[tagged].sum()
                - transition_weight * n_transitions
            )
            delta = params - prior
            return (
                loss + l2_penalty / 2 * (delta @ delta),
                gradient + l2_penalty * delta,
            )

        fitted_params = minimise(objective, prior, steps)
        weights[used_buckets] = fitted_params[:-2]
        return cls(weights, *fitted_params[-2:].tolist())

    def tag(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and toxic ``spans`` per row, with no shuffle.

        The score is the maximum token marginal, which avoids bias for or against long texts. A span
        is a run of tokens with marginals of at least 0.5, given as code point offsets. Null or
        empty text scores 0, and long texts are not truncated. Rows with null or duplicate ids are
        tagged like any other, and empty input gives an empty result.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias, transition_weight = self.bias, self.bond

        def tag_batches(batches: Batches) -> Batches:
            for rows, texts in iter_text_slices(batches):
                tokens = Tokens.of(texts)
                emissions = (
                    weights.value[tokens.buckets].sum(axis=0, dtype=np.float64) + bias
                )
                marginals = forward_backward(
                    emissions, transition_weight, tokens.continues
                ).marginals
                starts, ends, offsets = tokens.runs(marginals >= 0.5)
                spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
                scores = reduce_segments(np.maximum, marginals, tokens.offsets).round(
                    12
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "score": scores,
                        "spans": to_list_array(spans, offsets),
                    }
                )

        schema = (
            "doc_id long, score double, spans array<struct<start: long, end: long>>"
        )
        tagged = map_batches(
            docs.select(col("doc_id").cast("long"), text_bytes()), tag_batches, schema
        )
        return tagged.selectExpr(
            "doc_id", "score", "int(score >= 0.5) AS predicted", "spans"
        )


def infer_spans(
    texts: Sequence[bytes], toxic: Sequence[bool], min_precision: float = 0.95
) -> tuple[list[bytes], list[Spans]]:
    """Infer token labels from document labels, and return the usable texts and their spans.

    A cue is a feature that predicts toxic documents with at least ``min_precision`` and is
    significant after correcting for the number of features. The search is repeated on toxic
    documents without a cue to find rarer ones. Toxic documents that never match a cue are dropped,
    as are near-duplicates of earlier texts, which would inflate the counts of harmless words.
    """
    tokens = Tokens.of(texts)
    doc_indices = parent_indices(tokens.offsets)
    toxic = np.array(toxic, bool)
    words = tokens.features[0]
    trigrams = (
        np.roll(words, 2) * HASH_MULTIPLIER + np.roll(words, 1)
    ) * HASH_MULTIPLIER + words
    codes = pd.factorize(trigrams)[0]
    seen_before = (
        doc_indices[np.unique(codes, return_index=True)[1]][codes] < doc_indices
    )
    is_near_duplicate = 2 * reduce_segments(
        np.add, seen_before * 1, tokens.offsets
    ) > np.diff(tokens.offsets)

    features = [pd.factorize(hashes)[0] for hashes in tokens.features]
    first_occurrence_masks = [
        ~pd.Index(codes * len(texts) + doc_indices).duplicated() for codes in features
    ]
    tagged = np.zeros(len(words), bool)
    unmatched = ~is_near_duplicate
    while (toxic & unmatched)[doc_indices].any():
        cues = np.zeros_like(tagged)
        for codes, is_first in zip(features, first_occurrence_masks):
            count_mask = is_first & unmatched[doc_indices]
            cues |= _cue_feature_mask(
                codes, count_mask, toxic[doc_indices], min_precision
            )[codes]
        if not (cues & toxic[doc_indices] & ~tagged).any():
            break
        tagged |= cues & toxic[doc_indices]
        unmatched &= ~reduce_segments(np.logical_or, tagged, tokens.offsets)

    starts, ends, offsets = tokens.runs(tagged)
    spans = list(zip(starts.tolist(), ends.tolist()))
    usable_indices = np.flatnonzero(~is_near_duplicate & ~(toxic & unmatched))
    return [texts[n] for n in usable_indices], [
        spans[offsets[n] : offsets[n + 1]] for n in usable_indices
    ]


def _cue_feature_mask(
    codes: np.ndarray, count_mask: np.ndarray, toxic: np.ndarray, min_precision: float
) -> np.ndarray:
    """Flag features that reach ``min_precision`` and pass a likelihood-ratio test vs. base rate."""
    n_features = codes.max() + 1
    toxic_counts = np.bincount(codes[count_mask & toxic], minlength=n_features)
    non_toxic_counts = np.bincount(codes[count_mask & ~toxic], minlength=n_features)
    total = np.maximum(toxic_counts + non_toxic_counts, 1)
    frequency = total / count_mask.sum()
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (frequency * max(n.sum(), 1)))
        for n in (toxic_counts, non_toxic_counts)
    )
    return (toxic_counts >= min_precision * total) & (
        log_likelihood_ratio > np.log(n_features)
    )
