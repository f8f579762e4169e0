import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tillhouse.operators import similarity as look_alikes
from tillhouse.operators.baskets import frequent_itemsets
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import BasketIndex
from tillhouse.operators.similarity import similar_customers

CODES = ["", " ", "a", "A", "é", "🎁", *map(str, range(24))]


def make_sales_from_baskets(spark, baskets):
    rows = [
        (str(invoice_no), code)
        for invoice_no, basket in enumerate(baskets)
        for code in basket
    ]
    edge_case_rows = [
        *rows[:20],
        (None, "a"),
        (None, "A"),
        ("0", None),
        ("no products", None),
    ]
    return make_df(
        spark, rows + edge_case_rows, {"invoice_no": "string", "stock_code": "string"}
    )


def make_sales_from_ranges(spark, product_sets):
    rows = [
        (customer_id, code)
        for customer_id, codes in product_sets.items()
        for code in [*codes, None]
    ]
    anonymous_rows = [(None, code) for _, code in rows[:30]]
    return make_df(
        spark, rows + anonymous_rows, {"customer_id": "bigint", "stock_code": "string"}
    )


def test_pair_counts_are_exact_with_large_baskets_chunking_and_salting(spark):
    rng = random.Random(0)
    baskets = [rng.sample(CODES, size) for size in (30, 25, 20, 16, 12, 9)]
    baskets += [{"a", *rng.sample(CODES, rng.randint(1, 4))} for _ in range(60)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    basket_index = BasketIndex(
        make_sales_from_baskets(spark, baskets), min_orders=4, piece_length=5
    )
    pairs = basket_index.frequent_pairs(baskets_per_task=8).collect()
    assert basket_index.count == len(baskets)
    assert_same_rows(
        [
            (*sorted([first.stock_code, second.stock_code]), count)
            for first, second, count in pairs
        ],
        [(*pair, count) for pair, count in counts.items() if count >= 4],
    )


@pytest.mark.parametrize("salted", [False, True])
def test_frequent_itemsets_match_brute_force(spark, setting, monkeypatch, salted):
    if salted:
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr("tillhouse.operators.baskets.SUFFIXES_PER_TASK", 2)
    rng = random.Random(1)
    baskets = [sorted(rng.sample(CODES[:9], rng.randint(1, 7))) for _ in range(80)]
    counts = Counter(
        subset
        for basket in baskets
        for n in range(2, 8)
        for subset in combinations(basket, n)
    )
    expected = [
        (list(subset), len(subset), n) for subset, n in counts.items() if n >= 10
    ]
    assert max(size for _, size, _ in expected) >= 4
    sales_df = make_sales_from_baskets(spark, baskets)
    assert_same_rows(
        frequent_itemsets(sales_df, min_orders=2, min_share=Fraction(1, 8)), expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = [
        *pairwise(range(150)),
        *((1_000, leaf) for leaf in range(1_001, 1_100)),
        (-1, -2),
    ]
    labels = connected_components(
        make_df(spark, edges, {"a": "int", "b": "int"})
    ).collect()
    assert len({row.node for row in labels}) == len(labels)
    assert sorted(Counter(row.component for row in labels).values()) == [2, 100, 150]


def test_neighbours_are_exact_with_duplicate_sets_tiling_and_chunking(spark):
    def make_codes(start, count):
        return {str(code) for code in range(start, start + count)}

    product_sets = {customer_id: make_codes(0, 12) for customer_id in range(100, 400)}
    product_sets |= {
        1: make_codes(0, 14),
        2: make_codes(0, 9),
        3: make_codes(500, 40),
        4: make_codes(505, 20),
    }
    product_sets |= {
        5: make_codes(900, 10),
        6: make_codes(1, 14),
        7: make_codes(500, 41),
    }

    def find_nearest_neighbour(customer_id):
        products = product_sets[customer_id]
        candidates = [
            (
                len(products & other_products) / len(products | other_products),
                -other_id,
                len(products & other_products),
            )
            for other_id, other_products in product_sets.items()
            if other_id != customer_id and len(other_products) >= 10
        ]
        similarity, negated_id, n_shared = max(candidates)
        return customer_id, -negated_id, n_shared, similarity

    expected = [
        find_nearest_neighbour(customer_id)
        for customer_id in product_sets
        if customer_id not in (2, 5)
    ]
    sales_df = make_sales_from_ranges(spark, product_sets)
    assert_same_rows(similar_customers(sales_df, tile_size=2, chunk_size=8), expected)


def test_neighbours_stay_within_error_bound_on_dense_clusters(spark):
    rng = np.random.default_rng(0)
    cluster_products = rng.random((8, 400)) < 0.05
    purchases = cluster_products[np.arange(2_000) % 8] & (
        rng.random((2_000, 400)) < 0.7
    )
    purchases = (purchases | (rng.random((2_000, 400)) < 0.02)).astype(float)
    sizes = purchases.sum(axis=1)
    shared_counts = purchases @ purchases.T
    similarity = shared_counts / (sizes[:, None] + sizes - shared_counts) - np.eye(
        2_000
    )

    product_sets = {
        n: list(map(str, np.flatnonzero(row))) for n, row in enumerate(purchases)
    }
    rows = similar_customers(
        make_sales_from_ranges(spark, product_sets), tile_size=32
    ).collect()
    assert all(row.similarity == similarity[row[:2]] for row in rows)
    assert (
        sum(row.neighbour_id == similarity[row.customer_id].argmax() for row in rows)
        >= 1_800
    )


def test_sharing_a_few_popular_products_yields_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_count_shared = look_alikes._count_shared

    def count_shared_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, *args)

    monkeypatch.setattr(look_alikes, "_count_shared", count_shared_spy)
    product_sets = {n: [*"abcd", *(f"{n}/{i}" for i in range(8))] for n in range(300)}
    assert similar_customers(make_sales_from_ranges(spark, product_sets)).isEmpty()
    assert candidate_counts == [0]


def test_finds_all_neighbours_across_small_and_large_product_sets(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(2)
    codes = list(map(str, range(3_000)))
    weights = [1 / rank**1.2 for rank in range(1, 3_001)]
    product_sets = {}
    for n in range(0, 400, 2):
        product_sets[n] = set(
            rng.choices(codes, weights, k=rng.choice([16, 24, 90, 900]))
        )
        shared_codes = rng.sample(
            sorted(product_sets[n]), round(len(product_sets[n]) * 0.46)
        )
        product_sets[n + 1] = {
            *shared_codes,
            *rng.sample(codes, len(product_sets[n]) - len(shared_codes)),
        }

    eligible = {
        n: products for n, products in product_sets.items() if len(products) >= 10
    }
    expected = []
    for n, products in eligible.items():
        candidates = (
            (m, len(products & eligible[m]), len(products | eligible[m]))
            for m in eligible
            if m != n
        )
        similarity, negated_id, n_shared = max(
            (Fraction(overlap, union), -m, overlap) for m, overlap, union in candidates
        )
        if similarity >= Fraction(3, 10):
            expected.append((n, -negated_id, n_shared, float(similarity)))
    assert len(expected) > 200
    assert_same_rows(
        similar_customers(make_sales_from_ranges(spark, product_sets), tile_size=16),
        expected,
    )
