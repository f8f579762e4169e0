import math
from itertools import pairwise

import numpy as np

from tests.comparison import assert_same_rows
from tests.llm.corpus import table
from tillhouse.llm import embeddings
from tillhouse.llm.unions import connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicate_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    for _ in rows[:30]:
        component_ids = np.where(adjacency, component_ids, ids.max()).min(axis=1)
    return zip(
        *(
            a.tolist()
            for a in (
                ids,
                adjacency.sum(axis=1) - 1,
                component_ids,
                ids == component_ids,
            )
        )
    )


def test_finds_pairs_chains_and_clusters_larger_than_window(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 32))
    near_duplicates = base_vectors[:150] + rng.normal(size=(150, 32)) * 0.2
    cluster = base_vectors[200] + rng.normal(size=(160, 32)) * 0.11
    chain = np.array(
        [base_vectors[300] + step * 0.12 * base_vectors[301] for step in range(1, 12)]
    )
    vectors = np.concatenate(
        [
            base_vectors,
            near_duplicates,
            cluster,
            chain,
            cluster[:5],
            [base_vectors[400]] * 200,
        ]
    )
    rows = [
        (n, vector, 0)
        for n, vector in zip(rng.permutation(5_000).tolist(), vectors.tolist())
    ]
    rows += [(5_000 + n, vector, 1) for n, vector in enumerate(cluster[:3].tolist())]
    result_df = embeddings.group_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), window=32
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(rows))


def test_finds_near_duplicates_in_dense_group_of_distinct_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 100)
    monkeypatch.setattr(embeddings, "MIN_WAVE_ROWS", 30_000)
    rng = np.random.default_rng(0)
    # Cosine similarities are about 0.95, so these vectors sort together but rarely meet the threshold.
    dense_group = 1 + rng.normal(size=(900, 64)) * 0.22
    cluster = dense_group[0] + rng.normal(size=(250, 64)) * 0.03
    near_duplicates = (
        np.concatenate([dense_group[:200], cluster[:50]])
        + rng.normal(size=(250, 64)) * 0.2
    )
    rows = [
        (n, v, 0)
        for n, v in enumerate(
            np.concatenate([dense_group, cluster, near_duplicates]).tolist()
        )
    ]
    rows += [
        (5_000 + n, vector, 1) for n, vector in enumerate(near_duplicates.tolist())
    ]
    result_df = embeddings.group_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), window=4
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(rows))


def test_invalid_or_incomparable_vectors_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    expected_singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [(30, [1.0, 1.0], 0), (30, [1.0, 1.0], 0), (None, [1e300, 1e300], 0)]
    # This pair's cosine similarity is 49 / 50, exactly the threshold.
    rows += [(40, [7.0, 1.0, 0.0], 4), (41, [7.0, 0.0, 1.0], 4)]
    expected_duplicates = [(30, 2, 30, True)] * 2 + [
        (None, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_same_rows(
        embeddings.group_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA)),
        expected_singletons + expected_duplicates,
    )


def test_pass_count_grows_with_rows_per_label():
    passes = [
        embeddings.passes_needed(n, 0.98, 128, 0.999) for n in (0, 129, 10**4, 10**9)
    ]
    assert passes[:2] == [1, 1] and 1 < passes[2] < passes[3] < 40


def test_empty_input_returns_no_rows(spark):
    assert embeddings.group_near_duplicate_vectors(
        table(spark, [], VECTORS_SCHEMA), count_links=False
    ).isEmpty()


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    leaves = range(101, 150)
    edges_df = table(
        spark, [*pairwise(chain), *((999, leaf) for leaf in leaves)], "a long, b long"
    )
    result_df = connected_components(edges_df.select("a", "b"), edges_per_task=10)
    assert_same_rows(
        result_df, [*((n, 0) for n in chain), *((n, 101) for n in (999, *leaves))]
    )
