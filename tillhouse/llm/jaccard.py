"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. A prefilter drops documents with too many unique shingles to match any other document.
2. Identical sets are deduplicated, so a group of exact duplicates costs as much as one document.
3. Each set gets prefix signatures (see ``prefixes``) based on exact shingle frequencies.
4. The sets are hash-partitioned into shards and indexed by signature. Each set probes the shards
   that share one of its signatures and is verified against the candidates found there. Candidate
   pairs are never materialized as rows.

Clustering doesn't need every edge. A first pass probes with one pivot per signature, which merges a
large cluster of near-duplicates in linear time. A second pass compares all candidate pairs that are
still in different groups. Shingles are compared by their 64-bit hashes.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_segments,
)
from tillhouse.llm.prefixes import (
    FREQUENCY_CLASS_LIMITS,
    prefix_signatures,
    shingle_sets,
)
from tillhouse.llm.recurrence import HashEntries, find_duplicate_candidates
from tillhouse.llm.shuffles import (
    ROW_KEY,
    broadcast_if_small,
    wrap_rows_with_key,
    row_key,
    materialize,
)
from tillhouse.llm.tasks import (
    Batches,
    flatten_lists,
    to_list_array,
    shard_count,
    slice_batch,
    streaming_cogroup,
    text_bytes,
    iter_text_slices,
)
from tillhouse.llm.unions import connected_components
from tillhouse.operators.skew import join_lookup

# Estimated shard memory per shingle: the shingle itself and about one indexed signature.
_BYTES_PER_SHINGLE = 32

_MAX_GROUP_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ShingleJoin:
    """An index of a corpus's shingle sets, used to find clusters or pairs of similar documents.

    A null or empty text has no shingles and matches nothing. Texts are not truncated, and the
    similarity threshold is inclusive. Every row counts as a document, even with a null or duplicate
    id, so repeated rows are duplicates of each other. Empty input produces empty results.
    """

    members: DataFrame
    sets: DataFrame
    n_shards: int
    min_percent: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        width: int = 5,
        min_percent: int = 75,
        class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
    ) -> "ShingleJoin":
        """Index ``docs`` by ``width``-word shingles for a similarity threshold of ``min_percent``.

        ``class_limits`` only affects how many candidates are compared, never the result.
        """
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "width must be positive, and min_percent between 1 and 100"
            )
        shingled = materialize(
            _build_shingle_sets(docs, _find_candidates(docs, width, min_percent), width)
        )
        candidates = shingled.where("fingerprint IS NOT NULL")
        n_bytes = candidates.agg(_BYTES_PER_SHINGLE * F.sum("n_shingles")).first()[0]
        n_shards = shard_count(docs.sparkSession, n_bytes)
        representative = F.min(
            struct(isnull("doc_id").alias("unnumbered"), "doc_id", *ROW_KEY)
        )
        sets = materialize(
            candidates.groupBy("fingerprint")
            .agg(representative.alias("first"), first("shingles").alias("shingles"))
            .withColumn("set_id", monotonically_increasing_id())
            .withColumn("shard", pmod(F.hash("fingerprint"), n_shards))
        )
        sets_with_signatures = materialize(
            _add_signatures(sets, min_percent, class_limits)
        )
        return cls(
            shingled.drop("shingles"), sets_with_signatures, n_shards, min_percent
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the row key per row.

        ``component_id`` is the smallest id in the row's connected component. ``kept`` flags the
        document with that id.
        """
        groups = self.sets.select("set_id", col("set_id").alias("group"))
        groups = _merge_groups(groups, self._compare(groups, self._pivot_visits()))
        groups = _merge_groups(groups, self._compare(groups, self._open_visits(groups)))
        grouped = materialize(
            self.sets.select("set_id", "fingerprint", "first").join(groups, "set_id")
        )
        representatives = grouped.groupBy("group").agg(F.min("first").alias("first"))
        by_set = join_lookup(
            grouped.drop("first"), representatives, ["group"], "set_id"
        )
        is_representative = struct(*ROW_KEY) == struct(
            *(f"first.{name}" for name in ROW_KEY)
        )
        return self._members_with(by_set).select(
            "doc_id",
            "n_shingles",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            (isnull("first") | is_representative).alias("kept"),
            *ROW_KEY,
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id with the same shingles."""
        class_id = coalesce("first.doc_id", "doc_id").alias("class_id")
        return self._members_with(self.sets).select("doc_id", class_id)

    def pairs(self) -> DataFrame:
        """Return each matching pair of ``membership`` classes once, with its ``similarity``.

        The number of pairs is quadratic in cluster size; ``components`` avoids that cost.
        """
        groups = self.sets.select("set_id", col("set_id").alias("group"))
        class_ids = self.sets.select("set_id", "first.doc_id")
        return (
            self._compare(groups, self._open_visits(groups))
            .join(class_ids.toDF("visitor", "a"), "visitor")
            .join(class_ids.toDF("resident", "b"), "resident")
            .selectExpr(
                "least(a, b) AS class_a", "greatest(a, b) AS class_b", "similarity"
            )
        )

    def _members_with(self, sets: DataFrame) -> DataFrame:
        representatives = sets.select("fingerprint", "first")
        return join_lookup(
            self.members, representatives, ["fingerprint"], "row_id", "left"
        )

    def _pivot_visits(self) -> DataFrame:
        """Build probes from one pivot per signature: the set with the highest centrality."""
        bucket_window = Window.partitionBy("bucket")
        pivot = max_by("set_id", "centrality")
        return (
            _build_postings(self.sets)
            .groupBy("bucket", "shard")
            .agg(
                pivot.alias("set_id"),
                F.max("centrality").alias("centrality"),
                count("*"),
            )
            .toDF("bucket", "shard", "set_id", "centrality", "n")
            .withColumns(
                {
                    "set_id": pivot.over(bucket_window),
                    "n": F.sum("n").over(bucket_window),
                }
            )
            .where("n > 1")
            .groupBy("set_id", "shard")
            .agg(collect_list(expr("shiftleft(bucket, 1) | 1")).alias("signatures"))
            .withColumns({"group": col("set_id"), "below": lit(_MAX_GROUP_SENTINEL)})
        )

    def _open_visits(self, groups: DataFrame) -> DataFrame:
        """Build each set's probes for the shards where a lower group id shares a signature."""
        postings = _build_postings(self.sets.join(groups, "set_id"))
        bucket_window = Window.partitionBy("bucket")
        shards = collect_list(struct("shard", "lowest", "lowest_early")).over(
            bucket_window
        )
        unresolved_buckets = (
            postings.groupBy("bucket", "shard")
            .agg(
                F.min("group"), expr("min(group) FILTER (WHERE early)"), F.max("group")
            )
            .toDF("bucket", "shard", "lowest", "lowest_early", "highest")
            .withColumns(
                {
                    "lead": F.min("lowest").over(bucket_window),
                    "last": F.max("highest").over(bucket_window),
                }
            )
            .where("lead < last")
            .select("bucket", "shard", "lead", shards.alias("shards"))
        )
        targets = expr(
            "filter(shards, s -> if(early, s.lowest, s.lowest_early) < group).shard"
        )
        return (
            postings.join(unresolved_buckets, ["bucket", "shard"])
            .where("group > lead")
            .groupBy("set_id", "group")
            .agg(
                collect_list("signature").alias("signatures"),
                collect_set(targets).alias("to"),
            )
            .withColumn("shard", explode(array_distinct(flatten("to"))))
            .select(
                "set_id", "group", "shard", "signatures", col("group").alias("below")
            )
        )

    def _compare(self, groups: DataFrame, probes: DataFrame) -> DataFrame:
        """Return one verified edge per probe to each other matching group with id < ``below``."""
        indexed_sets = self.sets.select("set_id", "shard", "shingles", "signatures")
        return materialize(
            streaming_cogroup(
                indexed_sets.join(groups, "set_id"),
                probes.join(self.sets.select("set_id", "shingles"), "set_id"),
                self.n_shards,
                partial(_verify, min_percent=self.min_percent),
                "visitor long, resident long, similarity double",
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster of ``ShingleJoin.build(docs, **options)``, with columns unchanged.

    The row with the smallest id is kept. Null ids sort last.
    """
    representatives = ShingleJoin.build(docs, **options).components().where("kept")
    representatives = materialize(representatives.select(struct(*ROW_KEY).alias("key")))
    return (
        wrap_rows_with_key(docs)
        .join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _find_candidates(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return the ``row_id`` of each document that shares enough shingles with other documents."""

    def extract(rows: pa.RecordBatch, texts: list[bytes]) -> HashEntries:
        shingles, offsets = shingle_sets(texts, width)
        sizes = np.diff(offsets)
        values = {
            "row_id": rows["row_id"].to_numpy().repeat(sizes),
            "size": sizes.repeat(sizes),
        }
        return HashEntries(shingles, values, np.zeros(len(shingles), bool))

    shared = find_duplicate_candidates(docs, extract, {"row_id": "long", "size": "int"})
    meets_threshold = 100 * col("count") >= min_percent * col("size").cast("long")
    return (
        shared.groupBy("row_id", "size")
        .count()
        .where(meets_threshold)
        .select("row_id")
        .distinct()
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return every row's shingle count, plus the shingles and fingerprint for candidate rows."""

    def shingle_batches(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            shingles, offsets = shingle_sets(texts, width)
            per_doc = np.split(shingles.view(np.int64), offsets[1:-1])
            sets = [
                hashes if is_candidate else None
                for hashes, is_candidate in zip(per_doc, rows["wanted"].tolist())
            ]
            fingerprints = [
                None if hashes is None else hashlib.sha256(hashes).digest()[:16]
                for hashes in sets
            ]
            yield (
                rows.select(["doc_id", *ROW_KEY])
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
                .append_column("shingles", pa.array(sets, pa.list_(pa.int64())))
            )

    candidate_flags = broadcast_if_small(
        candidates.withColumn("wanted", lit(True)), row_bytes=32
    )
    texts = docs.select(col("doc_id").cast("long"), *row_key(), text_bytes())
    return texts.join(candidate_flags, "row_id", "left").mapInArrow(
        shingle_batches,
        "doc_id long, row_id long, row_check int,"
        " n_shingles long, fingerprint binary, shingles array<long>",
    )


def _add_signatures(
    sets: DataFrame, min_percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Add ``signatures`` and ``centrality``, the mean log frequency of a set's shingles.

    A shingle's frequency is sent to each shard once, however many of its sets contain the shingle.
    """

    def add_batch_signatures(
        rows: pa.RecordBatch, index: pd.Index, counts: np.ndarray
    ) -> pa.RecordBatch:
        shingles, offsets = flatten_lists(rows["shingles"])
        frequencies = counts[index.get_indexer(shingles)]
        signatures, signature_offsets = prefix_signatures(
            shingles.view(np.uint64), frequencies, offsets, min_percent, class_limits
        )
        centrality = reduce_segments(np.add, np.log(frequencies), offsets) / np.diff(
            offsets
        )
        rows = rows.append_column("centrality", pa.array(centrality))
        return rows.append_column(
            "signatures", to_list_array(signatures.view(np.int64), signature_offsets)
        )

    def add_shard_signatures(shard: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        index = pd.Index(shingle_counts["shingle"].to_numpy())
        counts = np.append(shingle_counts["frequency"], 1)
        parts = (
            slice_batch(batch, np.diff(batch["shingles"].offsets))
            for batch in shard.to_batches()
        )
        return pa.Table.from_batches(
            add_batch_signatures(rows, index, counts) for part in parts for rows in part
        )

    frequency = F.sum("count").over(Window.partitionBy("shingle")).alias("frequency")
    shingle_counts = (
        sets.select("shard", explode("shingles").alias("shingle"))
        .groupBy("shingle", "shard")
        .count()
        .select("shingle", "shard", frequency)
        .where("frequency > 1")
    )
    schema = f"{sets.schema.toDDL()}, centrality double, signatures array<long>"
    return (
        sets.groupBy("shard")
        .cogroup(shingle_counts.groupBy("shard"))
        .applyInArrow(add_shard_signatures, schema)
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.withColumn("signature", explode("signatures")).withColumns(
        {"bucket": shiftright("signature", 1), "early": expr("signature & 1 = 1")}
    )


def _verify(home: pa.RecordBatch, batches: Batches, min_percent: int) -> Batches:
    groups = home["group"].to_numpy()
    shingles, offsets = flatten_lists(home["shingles"])
    sizes = np.diff(offsets)
    signatures, signature_offsets = flatten_lists(home["signatures"])
    order = np.argsort(signatures)
    index = signatures[order]
    set_indices = parent_indices(signature_offsets)[order]

    def find_edges(
        group: int,
        group_limit: int,
        probe_shingles: np.ndarray,
        probe_signatures: np.ndarray,
    ) -> tuple:
        # The low bit is the `early` flag. Signatures match only if at least one side has it set.
        low = np.searchsorted(index, probe_signatures ^ 1)
        high = np.searchsorted(index, probe_signatures | 1, "right")
        candidates = pd.unique(set_indices[concat_ranges(low, high - low)])
        min_size = np.minimum(sizes[candidates], len(probe_shingles))
        max_size = np.maximum(sizes[candidates], len(probe_shingles))
        length_filter = 100 * min_size >= min_percent * max_size
        candidates = candidates[
            length_filter
            & (groups[candidates] < group_limit)
            & (groups[candidates] != group)
        ]

        probe_shingles = probe_shingles.view(np.uint64)
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ].view(np.uint64)
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection = reduce_segments(
            np.add, is_shared.astype(np.int64), lengths_to_offsets(sizes[candidates])
        )
        union = len(probe_shingles) + sizes[candidates] - intersection
        matches = np.flatnonzero(100 * intersection >= min_percent * union)
        matches = matches[np.unique(groups[candidates[matches]], return_index=True)[1]]
        return (
            np.full(len(matches), group),
            groups[candidates[matches]],
            intersection[matches] / union[matches],
        )

    for batch in batches:
        probes = zip(
            *(batch[name] for name in ("group", "below", "shingles", "signatures"))
        )
        edges = [
            find_edges(
                group.as_py(),
                group_limit.as_py(),
                probe_shingles.values.to_numpy(),
                probe_signatures.values.to_numpy(),
            )
            for group, group_limit, probe_shingles, probe_signatures in probes
        ]
        columns = [np.concatenate(column) for column in zip(*edges)]
        yield pa.record_batch(columns, names=["visitor", "resident", "similarity"])


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by ``edges``. A group's id is its smallest ``set_id``."""
    if edges.isEmpty():
        return groups
    components = connected_components(edges.select("visitor", "resident")).toDF(
        "group", "name"
    )
    joined = join_lookup(groups, components, ["group"], "set_id", "left")
    return materialize(
        joined.select("set_id", coalesce("name", "group").alias("group"))
    )
