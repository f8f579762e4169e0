"""Language models for scoring text likelihood: context-tree weighting and a unigram baseline.

Both models aggregate counts over all training texts into a distributed table. They lower-case A to
Z and score the full text, followed by an end symbol. A null text is treated as empty, so only its
end symbol is scored. Every row is counted and scored, even with a null or duplicate id. Empty input
produces no scores, and a model fitted on an empty corpus predicts a uniform distribution.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log10, shiftright, zeroifnull

from tillhouse.llm.arrays import uint64_windows, lengths_to_offsets, concat_ranges
from tillhouse.llm.context_tree import Nodes, encode_bit_events, log10_probabilities
from tillhouse.llm.lookups import MAX_BROADCAST_KEYS, count_keys, sum_lookup_values
from tillhouse.llm.shuffles import ROW_KEY
from tillhouse.llm.tasks import Batches, rebatch_by_key
from tillhouse.llm.words import hash_words

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text symbol.
_BOUNDARY = b"\xff"

_END_TOKEN = 0
_NGRAMS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class ContextTreeModel:
    """Predicts each byte from a weighted mixture of all its contexts of up to ``depth`` bytes.

    ``counts`` holds the count of each (context, next byte) pair. The tree is partitioned by
    two-byte context, so that its up to 65,536 branches can be weighted in parallel. ``crown`` holds
    the nodes of the one-byte contexts above them, of which there are at most 65,280.
    """

    depth: int
    counts: DataFrame
    crown: Nodes

    @classmethod
    def fit(cls, docs: DataFrame, depth: int = 4) -> "ContextTreeModel":
        """Count byte n-grams in all texts. A branch never exceeds ``256 ** (depth - 1)`` counts."""
        if not 2 <= depth <= 6:
            raise ValueError("depth must be between 2 and 6")

        def build_top_nodes(rows: pa.RecordBatch) -> Batches:
            parent_nodes = _build_branch_levels(rows, depth)[-1].parents()
            yield pa.record_batch(parent_nodes._asdict())

        counts = count_keys(docs, partial(_byte_ngrams, depth=depth))
        sum_columns = Nodes._fields[1:]
        schema = ", ".join(["ids long", *(f"{name} double" for name in sum_columns)])
        partial_nodes = _map_branches(counts, depth, build_top_nodes, schema)
        top_nodes = (
            partial_nodes.groupBy("ids").sum(*sum_columns).toArrow().sort_by("ids")
        )
        return cls(
            depth, counts, Nodes(*(column.to_numpy() for column in top_nodes.columns))
        )

    def score(
        self, docs: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Return ``doc_id``, the log10 ``score``, ``bits_per_byte`` and the row key per row."""
        extract = partial(_byte_ngrams, depth=self.depth)
        return sum_lookup_values(
            docs, extract, self.counts, self._evaluate, max_broadcast_keys
        ).select(
            "doc_id",
            col("total").alias("score"),
            expr("-total * log2(10) / n_keys").alias("bits_per_byte"),
            *ROW_KEY,
        )

    def _evaluate(self, ngrams: DataFrame) -> DataFrame:
        depth = self.depth
        top_levels = [self.crown, self.crown.parents()]

        def score_batch(rows: pa.RecordBatch) -> Batches:
            is_query = rows["asked"].to_numpy(zero_copy_only=False)
            if is_query.any():
                queries = rows.filter(is_query).drop_columns("asked")
                levels = (
                    _build_branch_levels(rows.filter(~is_query), depth) + top_levels
                )
                log_probs = log10_probabilities(
                    levels, *_ngram_bit_events(queries, depth)
                )
                yield queries.append_column("value", pa.array(log_probs))

        rows = self.counts.withColumn("asked", lit(False))
        rows = rows.unionByName(ngrams.withColumn("asked", lit(True)))
        return _map_branches(rows, depth, score_batch, "key long, n long, value double")


@dataclass(frozen=True)
class WordModel:
    """Unigram model with add-one smoothing, a baseline that any context model should beat.

    Words are identified by a 64-bit hash.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordModel":
        """Count the words in all texts, plus one end token per text."""
        counts = count_keys(docs, _word_tokens)
        return cls(counts, *counts.agg(zeroifnull(F.sum("n")), count("*")).first())

    def score(
        self, docs: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, log10 ``score`` and row key."""
        log_prob = log10((col("n") + 1) / (self.n_tokens + self.n_distinct + 1))

        def score_words(words: DataFrame) -> DataFrame:
            return words.withColumn("value", log_prob)

        sums = sum_lookup_values(
            docs, _word_tokens, self.counts, score_words, max_broadcast_keys
        )
        return sums.withColumnsRenamed({"n_keys": "n_tokens", "total": "score"})


def _word_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = hash_words(texts)
    tokens = np.insert(words.view(np.int64), offsets[1:], _END_TOKEN)
    return tokens, offsets + np.arange(len(offsets))


def _byte_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its context into a little-endian integer of ``depth + 1`` bytes."""
    data = (_BOUNDARY * depth).join([b"", *texts, b""]).lower()
    lengths = np.array([len(text) for text in texts])
    starts = concat_ranges(lengths_to_offsets(lengths + depth)[:-1], lengths + 1)
    ngrams = uint64_windows(data) & np.uint64(256 ** (depth + 1) - 1)
    return ngrams.view(np.int64)[starts], lengths_to_offsets(lengths + 1)


def _map_branches(
    ngrams: DataFrame,
    depth: int,
    func: Callable[[pa.RecordBatch], Iterator],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete branches (all n-grams sharing a two-byte context)."""

    def process_partition(batches: Batches) -> Batches:
        for rows in rebatch_by_key(
            batches, "branch", lambda b: np.ones(len(b)), _NGRAMS_PER_BATCH
        ):
            yield from func(rows.drop_columns("branch"))

    branch = shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    branches = ngrams.withColumn("branch", branch).repartition("branch")
    return branches.sortWithinPartitions("branch").mapInArrow(process_partition, schema)


def _ngram_bit_events(
    ngrams: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    next_bytes, contexts = np.divmod(ngrams["key"].to_numpy(), 256**depth)
    return encode_bit_events(contexts, next_bytes)


def _build_branch_levels(ngrams: pa.RecordBatch, depth: int) -> list[Nodes]:
    """Build the tree levels of complete branches, from the leaves up to the two-byte contexts."""
    levels = [
        Nodes.leaves(
            *_ngram_bit_events(ngrams, depth), np.repeat(ngrams["n"].to_numpy(), 8)
        )
    ]
    while len(levels) < depth - 1:
        levels.append(levels[-1].parents())
    return levels
