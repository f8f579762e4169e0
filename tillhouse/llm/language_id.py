"""Language identification using error-correcting output codes.

Each language gets a codeword, and each bit gets a logistic classifier over hashed character
n-grams. A text is assigned the codeword with the lowest loss, which tolerates a few misclassified
bits. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): for each language, a bit is
weighted by its classifier's accuracy on that language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import parent_indices, concat_ranges, reduce_segments
from tillhouse.llm.fitting import sample_labelled_texts, minimise
from tillhouse.llm.tasks import Batches, map_batches, text_bytes, iter_text_slices
from tillhouse.llm.words import lowercase_code_points

UNDETERMINED = "und"

# These limits cap the broadcast weight matrix at 64 MB.
MAX_LANGUAGES = 256
N_BUCKETS = 1 << 16

MAX_NGRAM_LENGTH = 4

# Train on snippets of this many characters so that the classifiers also work on short texts.
SNIPPET_LENGTH = 48

# Rare languages are upweighted. Cap the class weight so that one mislabelled row can't count as
# much as an entire language.
_MAX_IMPORTANCE = 10

_NGRAMS_PER_BATCH = 1 << 16


def build_codewords(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language. Any two differ in over half of their bits.

    Uses an exhaustive code for up to five languages, and rows of a Hadamard matrix otherwise.
    """
    if n_languages <= 5:
        rows = (1 << np.arange(n_languages)) >> 1
        n_columns = 1 << max(n_languages - 1, 0)
    else:
        rows = np.arange(n_languages)
        n_columns = 1 << (n_languages - 1).bit_length()
    parity = np.bitwise_count(rows[:, None] & np.arange(1, n_columns)) & 1
    return 1 - 2 * parity.astype(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over ``languages``, with one column of ``weights`` per code bit.

    ``trust`` holds the decoding weight of each bit for each language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_rows: int = 2000, max_bytes: int = 2 << 20
    ) -> "LanguageIdentifier":
        """Train on ``text`` and non-null ``lang``, fitting each bit's classifier in its own task.

        The sample is balanced across languages and capped at ``max_rows`` documents and
        ``max_bytes``. Increase both for more than a few dozen languages.
        """
        spark = docs.sparkSession
        labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
        texts, text_labels = sample_labelled_texts(docs, labels, max_rows, max_bytes)
        ngrams, offsets = _hash_char_ngrams(texts)
        snippet_starts = np.flatnonzero(
            concat_ranges(0, np.diff(offsets)) % (SNIPPET_LENGTH * MAX_NGRAM_LENGTH)
            == 0
        )
        snippet_labels = np.array(text_labels, object)[
            parent_indices(offsets)[snippet_starts]
        ]
        languages, classes = np.unique(snippet_labels, return_inverse=True)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"There are {len(languages)} languages; {MAX_LANGUAGES} are supported"
            )

        codebook = build_codewords(len(languages))
        weights = np.zeros((N_BUCKETS, codebook.shape[1]), np.float32)
        accuracies = np.zeros(codebook.shape)
        sample = spark.sparkContext.broadcast(
            (ngrams, np.append(snippet_starts, len(ngrams)), classes)
        )

        def fit_bits(batches: Batches) -> Batches:
            for bit in (bit for batch in batches for bit in batch["id"].tolist()):
                bit_weights, accuracy = _fit_bit_classifier(
                    *sample.value, codebook[:, bit]
                )
                yield pa.record_batch(
                    {"bit": [bit], "weights": [bit_weights], "accuracy": [accuracy]}
                )

        bits = spark.range(0, codebook.shape[1], 1, max(codebook.shape[1], 1))
        models = bits.mapInArrow(
            fit_bits, "bit long, weights array<float>, accuracy array<double>"
        )
        for bit, bit_weights, accuracy in zip(*models.toArrow().columns):
            weights[:, bit.as_py()], accuracies[:, bit.as_py()] = (
                bit_weights.values,
                accuracy.values,
            )
        sample.destroy()
        return cls(
            tuple(languages),
            weights,
            accuracies / accuracies.sum(axis=1, keepdims=True),
        )

    def identify(self, docs: DataFrame, min_lead: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous`` per row.

        A prediction is ambiguous if the top two scores differ by less than ``min_lead``. Ties go
        to the language that sorts first. A null text or one without letters gets ``und`` with a
        score of 0, as does every text if the model has no languages. Long texts are not truncated.
        Rows with a null or duplicate id are treated like any other, and empty input produces an
        empty result.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        labels = np.array([UNDETERMINED, *self.languages], object)
        decoding_weights = self.trust

        def predict_batches(batches: Batches) -> Batches:
            for rows, texts in iter_text_slices(batches):
                ngrams, offsets = _hash_char_ngrams(texts)
                scores = np.zeros((len(texts), len(labels) + 1))
                if len(decoding_weights):
                    scores[:, 1:-1] = decode(
                        _margins(ngrams, offsets, weights.value), decoding_weights
                    )
                    scores[np.diff(offsets) == 0] = 0
                second_best, best = np.sort(scores)[:, -2:].T
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "lang_pred": pa.array(
                            labels[scores.argmax(axis=1)], pa.string()
                        ),
                        "score": best,
                        "ambiguous": best - second_best < min_lead,
                    }
                )

        texts = docs.select(col("doc_id").cast("long"), text_bytes())
        schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
        return map_batches(texts, predict_batches, schema)


def decode(margins: np.ndarray, decoding_weights: np.ndarray) -> np.ndarray:
    """Convert each row of ``margins`` to loss-weighted language scores that sum to 1."""
    codebook = build_codewords(len(decoding_weights))
    loss = sum(
        np.logaddexp(0, -sign * margins) @ (decoding_weights * (codebook == sign)).T
        for sign in (1, -1)
    )
    # Two codewords differ in about half their bits, so doubling the loss puts it on the scale of a
    # single margin.
    likelihood = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
    return likelihood / likelihood.sum(axis=1, keepdims=True)


def _hash_char_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the n-grams ending at each letter or word end, and per-text offsets.

    An n-gram never extends back past the start of its word.
    """
    letters, offsets = lowercase_code_points(texts)
    end_positions = np.flatnonzero(letters | np.roll(letters, 1))
    letters = letters[end_positions]
    in_word = (letters > 0).astype(np.uint32)
    ngrams = np.empty((len(letters), MAX_NGRAM_LENGTH), np.uint16)
    hashes = np.zeros_like(letters)
    for order in range(MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes * in_word, 1) + letters + (order << 24)) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
        ngrams[:, order] = hashes >> 16
    return ngrams.ravel(), MAX_NGRAM_LENGTH * np.searchsorted(end_positions, offsets)


def _length_scale_factors(offsets: np.ndarray) -> np.ndarray:
    """Return scale factors that let margins grow with text length, up to one snippet's length."""
    ngram_counts = np.maximum(np.diff(offsets), 1)
    return (
        np.sqrt(np.minimum(ngram_counts, SNIPPET_LENGTH * MAX_NGRAM_LENGTH))
        / ngram_counts
    )


def _margins(
    ngrams: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    ones = np.ones(_NGRAMS_PER_BATCH, np.float32)
    for total, text_ngrams in zip(sums, np.split(ngrams, offsets[1:-1])):
        for start in range(0, len(text_ngrams), _NGRAMS_PER_BATCH):
            rows = weights.take(text_ngrams[start : start + _NGRAMS_PER_BATCH], axis=0)
            total += ones[: len(rows)] @ rows
    return sums * _length_scale_factors(offsets)[:, None]


def _fit_bit_classifier(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    code_column: np.ndarray,
    l2_penalty: float = 1.0,
    steps: int = 15,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one bit's logistic regression. Return its weights and smoothed per-language accuracy."""
    signs, lengths, ngrams = (
        code_column[classes] * _length_scale_factors(offsets),
        np.diff(offsets),
        ngrams.astype(int),
    )
    class_sizes = np.bincount(classes)
    sample_weights = np.minimum(class_sizes.mean() / class_sizes, _MAX_IMPORTANCE)[
        classes
    ]

    def signed_margins(weights: np.ndarray) -> np.ndarray:
        return signs * reduce_segments(np.add, weights[ngrams], offsets)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -signed_margins(weights))
        ngram_gradients = np.repeat(sample_weights * signs * np.expm1(-losses), lengths)
        total_loss = sample_weights @ losses + l2_penalty / 2 * (weights @ weights)
        return (
            total_loss,
            np.bincount(ngrams, ngram_gradients, N_BUCKETS) + l2_penalty * weights,
        )

    weights = minimise(objective, np.zeros(N_BUCKETS), steps)
    accuracy = (np.bincount(classes, signed_margins(weights) > 0) + 1) / (
        class_sizes + 2
    )
    return weights.astype(np.float32), accuracy
