"""Near-duplicate vector detection using sorted random-projection signatures (Charikar, 2002).

Each pass builds a bit signature per vector from the signs of random projections and sorts each
label's vectors by it. Similar vectors tend to share a long prefix, so each is compared only with
its next ``window`` neighbours. Verified pairs from all passes are merged into connected components.

In dense clusters, a bucket (the vectors sharing a prefix) can exceed the window. Every pass detects
oversized buckets and compares them exhaustively in tiles, so recall doesn't depend on data skew.

Identical vectors are deduplicated first. A window can't cover a cluster larger than itself, so each
component's links are counted afterwards, exactly and in tiles. No step materializes a row per pair.
"""

import itertools
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.shuffles import materialize
from tillhouse.llm.tasks import Batches, flatten_lists, to_list_array
from tillhouse.llm.unions import connected_components, find_component_roots
from tillhouse.operators.running import with_running_aggregates
from tillhouse.operators.skew import join_lookup

SIGNATURE_BITS = 62

# Each pass shuffles all vectors, so peak disk usage is this multiple of their size.
PASSES_AT_ONCE = 3

TILE_ROWS = 1024

# Tiles are shuffled in batches as large as a batch of passes, or of this many rows if that is more.
MIN_WAVE_ROWS = 1 << 19

_WINDOWS_PER_BLOCK = 4
_SPACE = ["label", "dimensions"]
_RUN = ["pass", *_SPACE, "prefix"]


def group_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    window: int = 128,
    recall: float = 0.999,
    count_links: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label`` by cosine similarity >= ``threshold``.

    Only vectors with the same label and dimensionality are compared, in double precision. Returns
    each row's ``vec_id``, its ``n_links`` to other rows, the smallest id in its component as
    ``component_id``, and whether that id is its own (``kept``). Enough passes are run to find a pair
    at the threshold with probability ``recall``. Counting links is quadratic in the number of
    distinct vectors per component; if ``count_links`` is false it is skipped and ``n_links`` is
    null. A dense cluster of similar but unconnected vectors takes quadratic time either way.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a
    null or non-finite element. Rows with null or duplicate ids are included, so duplicate rows link
    to each other. Empty input returns an empty result.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    fingerprint = struct(xxhash64("label", "embedding"), F.hash("label", "embedding"))
    rows = vectors.select(
        "vec_id", "label", "embedding", when(is_valid, fingerprint).alias("fingerprint")
    )
    nodes = materialize(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "label", size("embedding").alias("dimensions"))
        .agg(first("embedding"), count("*"), F.min("vec_id"))
        .toDF("fingerprint", *_SPACE, "embedding", "copies", "first_id")
        .withColumn("node", monotonically_increasing_id())
    )

    max_group_size = nodes.groupBy(*_SPACE).count().agg(F.max("count")).first()[0] or 0
    n_passes = passes_needed(max_group_size, threshold, window, recall)
    ranks = _rank(
        nodes, n_passes, math.floor(_prefix_bits(max_group_size, window)), seed
    )
    components = connected_components(
        _sorted_neighbourhood_edges(nodes, ranks, n_passes, window, threshold)
    )
    if extra_edges := _oversized_bucket_edges(
        nodes, ranks, components, window, threshold
    ):
        components = connected_components(
            reduce(DataFrame.union, extra_edges, components.toDF("a", "b"))
        )
    assignments = materialize(
        nodes.drop("embedding")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_stats = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    members = materialize(
        join_lookup(assignments, component_stats, ["component"], "node")
    )

    n_links = lit(None).cast("long")
    if count_links:
        members = members.join(_count_links(members, nodes, threshold), "node", "left")
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked")
    joined = join_lookup(rows, members.drop("label"), ["fingerprint"], "vec_id", "left")
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def passes_needed(n_vectors: int, threshold: float, window: int, recall: float) -> int:
    """Return how many passes are needed to find a pair at the threshold with probability ``recall``.

    A pair is compared if it shares a signature prefix, whose length is chosen so that uniform
    buckets would hold a quarter of a window. Buckets larger than a window are compared in tiles.
    """
    if n_vectors <= window + 1:
        return 1
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = min(bit_match_prob ** _prefix_bits(n_vectors, window), recall)
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _prefix_bits(n_vectors: int, window: int) -> float:
    return math.log2(max(4 * n_vectors / window, 1))


def _rank(nodes: DataFrame, n_passes: int, prefix_bits: int, seed: int) -> DataFrame:
    """Compute the signature ``rank`` and ``prefix`` for each ``node`` and ``pass``."""
    vectors = nodes.select("node", "fingerprint", *_SPACE, "embedding")
    schema = f"{vectors.drop('embedding').schema.toDDL()}, signatures array<long>"
    signatures = vectors.mapInArrow(
        partial(_compute_signatures, n_passes=n_passes, seed=seed), schema
    ).select(
        "node",
        "fingerprint",
        *_SPACE,
        posexplode("signatures").alias("pass", "signature"),
    )
    sort_keys = ["signature", "fingerprint"]
    ranks = with_running_aggregates(
        signatures, sort_keys, within=["pass", *_SPACE], sums={"rank": lit(1)}
    )
    prefix = shiftright("signature", SIGNATURE_BITS - prefix_bits)
    return materialize(ranks.withColumn("prefix", prefix).select("node", *_RUN, "rank"))


def _sorted_neighbourhood_edges(
    nodes: DataFrame, ranks: DataFrame, n_passes: int, window: int, threshold: float
) -> DataFrame:
    """Return edges with the same connected components as the verified pairs from all passes."""
    # Overlap blocks by replicating each block's first window to the previous block.
    block_size = _WINDOWS_PER_BLOCK * window
    blocks = expr(
        f"sequence(greatest(rank - {window}, 0) div {block_size}, rank div {block_size})"
    )

    def find_edges(rows: pa.Table) -> pa.Table:
        return _connect_neighbours(rows, window, threshold)

    def run_passes(passes: tuple[int, ...]) -> DataFrame:
        pass_ranks = collect_list(struct("pass", "rank")).alias("places")
        ranks_by_node = (
            ranks.filter(col("pass").isin(*passes)).groupBy("node").agg(pass_ranks)
        )
        return materialize(
            nodes.join(ranks_by_node, "node")
            .select("node", *_SPACE, "embedding", inline("places"))
            .withColumn("block", explode(blocks))
            .groupBy("pass", *_SPACE, "block")
            .applyInArrow(find_edges, "a long, b long")
        )

    edge_batches = map(run_passes, itertools.batched(range(n_passes), PASSES_AT_ONCE))
    return reduce(DataFrame.union, edge_batches)


def _oversized_bucket_edges(
    nodes: DataFrame,
    ranks: DataFrame,
    components: DataFrame,
    window: int,
    threshold: float,
) -> list[DataFrame]:
    """Return batches of edges between ``components`` from prefix buckets larger than the window.

    A bucket's largest component gets its own tiles, which are compared only with the other tiles.
    This avoids comparing a cluster with itself when the windowed passes already connected it.
    """
    assignments = ranks.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    n_main = F.max("count")
    n_rest = F.sum("count") - F.max("count")
    main_tiles = ceil(n_main / TILE_ROWS)
    rest_tiles = ceil(n_rest / TILE_ROWS)
    oversized_buckets = materialize(
        assignments.groupBy(*_RUN, "component")
        .count()
        .groupBy(*_RUN)
        .agg(
            F.sum("count").alias("n_nodes"),
            max_by("component", "count").alias("main"),
            main_tiles.alias("main_tiles"),
            rest_tiles.alias("rest_tiles"),
            (n_main * rest_tiles + n_rest * (rest_tiles + main_tiles)).alias("n_sent"),
        )
        .filter(f"n_nodes > {window + 1} AND rest_tiles > 0")
        .withColumn("run", monotonically_increasing_id())
    )
    n_shuffle_rows = oversized_buckets.agg(F.sum("n_sent")).first()[0]
    if not n_shuffle_rows:
        return []
    n_batches = math.ceil(
        n_shuffle_rows / max(PASSES_AT_ONCE * nodes.count(), MIN_WAVE_ROWS)
    )

    def assign_tile(tile_expr: str, n_others_expr: str) -> Column:
        return struct(
            "run", expr(tile_expr).alias("tile"), expr(n_others_expr).alias("n_others")
        )

    main_assignment = assign_tile(
        "rest_tiles + pmod(xxhash64(node), main_tiles)", "rest_tiles"
    )
    rest_assignment = assign_tile(
        "pmod(xxhash64(node), rest_tiles)", "rest_tiles + main_tiles"
    )
    tile_assignments = collect_list(
        when(expr("component = main"), main_assignment).otherwise(rest_assignment)
    )
    tiled_nodes = materialize(
        join_lookup(assignments, oversized_buckets, _RUN, "node")
        .groupBy("node", "component")
        .agg(tile_assignments.alias("places"))
        .join(nodes.select("node", "embedding"), "node")
    )

    def find_edges(rows: pa.Table) -> pa.Table:
        return _connect_tiles(rows, threshold)

    def compare_tiles(batch_index: int) -> DataFrame:
        # A pair's batch depends on the sum of its tile indices, so both tiles can derive it
        # without enumerating the other pairs.
        first_partner = expr(f"pmod({batch_index} - tile - hash(run), {n_batches})")
        partner_tiles = sequence(first_partner, col("n_others") - 1, lit(n_batches))
        return materialize(
            tiled_nodes.select("component", "embedding", inline("places"))
            .filter(first_partner < col("n_others"))
            .withColumn("other", explode(partner_tiles))
            .withColumns(
                {"low": least("tile", "other"), "high": greatest("tile", "other")}
            )
            .groupBy("run", "low", "high")
            .applyInArrow(find_edges, "a long, b long")
        )

    return [compare_tiles(batch_index) for batch_index in range(n_batches)]


def _count_links(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Count the rows ``linked`` to each ``node``, excluding its exact duplicates."""

    def count_tile_links(rows: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
        copies = rows["copies"].to_numpy()
        low, high = (
            np.flatnonzero(np.equal(rows["tile"], rows[side]))
            for side in ("low", "high")
        )
        adjacency = (_cosine_similarities(vectors[low], vectors[high]) >= threshold) & (
            low[:, None] != high
        )
        link_counts = np.zeros(len(rows), np.int64)
        link_counts[low], link_counts[high] = (
            adjacency @ copies[high],
            copies[low] @ adjacency,
        )
        return pa.table({"node": rows["node"], "linked": link_counts})

    n_tiles = ceil(col("n_nodes") / TILE_ROWS)
    return (
        members.filter("n_nodes > 1")
        .join(nodes.select("node", "embedding"), "node")
        .select(
            "node",
            "component",
            "copies",
            "embedding",
            pmod(xxhash64("node"), n_tiles).alias("tile"),
            explode(sequence(lit(0), n_tiles - 1)).alias("other"),
        )
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .groupBy("component", "low", "high")
        .applyInArrow(count_tile_links, "node long, linked long")
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )


def _compute_signatures(batches: Batches, n_passes: int, seed: int) -> Batches:
    for batch in batches:
        dimensions = batch["dimensions"].to_numpy()
        for dim in np.unique(dimensions):
            rows = batch.filter(dimensions == dim)
            hyperplanes = np.random.default_rng(seed).normal(
                size=(n_passes * SIGNATURE_BITS, dim)
            )
            bits = (_to_scaled_matrix(rows["embedding"]) @ hyperplanes.T > 0).reshape(
                -1, SIGNATURE_BITS
            )
            signatures = bits @ (1 << np.arange(SIGNATURE_BITS))
            signature_lists = to_list_array(
                signatures, n_passes * np.arange(len(rows) + 1)
            )
            yield rows.drop_columns("embedding").append_column(
                "signatures", signature_lists
            )


def _connect_neighbours(rows: pa.Table, window: int, threshold: float) -> pa.Table:
    """Verify all pairs within the window and link each node to its block-local component root."""
    rows = rows.sort_by("rank")
    vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
    nodes = rows["node"].to_numpy()
    left, right = np.nonzero(
        np.tril(np.triu(_cosine_similarities(vectors, vectors) >= threshold, 1), window)
    )
    roots = find_component_roots(len(nodes), left, right)
    non_root = nodes[roots] != nodes
    return pa.table({"a": nodes[roots][non_root], "b": nodes[non_root]})


def _connect_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify all pairs across two tiles and link each component to its root after merging."""
    vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
    components, component_indices = np.unique(
        rows["component"].to_numpy(), return_inverse=True
    )
    low, high = (
        np.flatnonzero(np.equal(rows["tile"], rows[side])) for side in ("low", "high")
    )
    left, right = np.nonzero(
        _cosine_similarities(vectors[low], vectors[high]) >= threshold
    )
    roots = components[
        find_component_roots(
            len(components),
            component_indices[low[left]],
            component_indices[high[right]],
        )
    ]
    non_root = roots != components
    return pa.table({"a": roots[non_root], "b": components[non_root]})


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two so squaring can't overflow."""
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )
