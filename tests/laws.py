"""Invariant checks for results with no exact SQL equivalent: estimates, clusters and forecasts.

Each check takes a query's rows and data directory, and computes the ground truth by brute force.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from tests.comparison import assert_same_rows, run_sql
from tillhouse.models.segments import SEGMENT_NAMES, STANDARD_CENTRES
from tillhouse.queries._facts import DATED_SALES_SQL, LINE_KEY_SQL, SALES_SQL
from tillhouse.queries.incremental import (
    CUSTOMER_SUMMARY_REFRESH_SQL,
    NIGHTLY_SALES_MERGE_SQL,
)
from tillhouse.queries.segments import RFM_FEATURES_SQL

CENTRE = ("centre_r", "centre_f", "centre_m")
Z = ("z_r", "z_f", "z_m")

# With fewer customers or products than this, holdout accuracy is dominated by noise.
ENOUGH_TO_SCORE = 400


def to_matrix(rows: Sequence[Row], columns: Sequence[str]) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def nearest_centroid_indices(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def customers(data_dir: str) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the keys, RFM values and z-scores of customers with a non-null recency."""
    rows = run_sql(f"FROM ({RFM_FEATURES_SQL}) WHERE r IS NOT NULL", data_dir)
    features = np.array([row[2:] for row in rows], dtype=float)
    return [row[:2] for row in rows], features[:, :3], features[:, 3:]


def z_scores(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (values - reference.mean(axis=0)) / reference.std(axis=0, ddof=1)


def assert_valid_segments(
    points: np.ndarray, spend: np.ndarray, names: np.ndarray
) -> None:
    assert set(names) == set(SEGMENT_NAMES)
    labels = np.array([SEGMENT_NAMES.index(name) for name in names])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (nearest_centroid_indices(points, centroids) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.7 * points.var(
        axis=0
    ).sum() * len(points)
    mean_spend = [spend[labels == label].mean() for label in range(4)]
    assert mean_spend == sorted(mean_spend, reverse=True)


def rfm_segments(rows: list[Row], data_dir: str) -> None:
    expected = run_sql(
        f"SELECT customer_id, r, f, m FROM ({RFM_FEATURES_SQL})", data_dir
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        (row.r is None) == (row.cluster is None) == (not row.user_segment)
        for row in rows
    )
    rows = [row for row in rows if row.r is not None]
    assert sorted(cluster for cluster, _ in {row[4:] for row in rows}) == [0, 1, 2, 3]
    rfm = to_matrix(rows, "rfm")
    names = np.array([row.user_segment for row in rows])
    assert_valid_segments(z_scores(rfm, rfm), rfm[:, 2], names)


def rfm_log_segments(rows: list[Row], data_dir: str) -> None:
    keys, rfm, _ = customers(data_dir)
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows) == len(keys)
    rows = [rows_by_key[key] for key in keys]
    points = z_scores(np.log1p(rfm), np.log1p(rfm))
    assert to_matrix(rows, Z) == pytest.approx(points, abs=1e-9)
    assert_valid_segments(
        points, rfm[:, 2], np.array([row.user_segment for row in rows])
    )


def rfm_cluster_profile(rows: list[Row], data_dir: str) -> None:
    _, rfm, points = customers(data_dir)
    centroids = to_matrix(rows, CENTRE)
    labels = nearest_centroid_indices(points, centroids)
    for label, row in enumerate(rows):
        assert row.user_count == (labels == label).sum()
        assert (row.avg_r, row.avg_f, row.avg_m) == pytest.approx(
            rfm[labels == label].mean(0)
        )
        assert centroids[label] == pytest.approx(
            points[labels == label].mean(axis=0), abs=0.05
        )
    names = np.array([row.user_segment for row in rows])
    assert_valid_segments(points, rfm[:, 2], names[labels])


def rfm_refine_centres(rows: list[Row], data_dir: str) -> None:
    _, _, points = customers(data_dir)
    centroids = np.array(STANDARD_CENTRES)
    for _ in range(100):
        labels = nearest_centroid_indices(points, centroids)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    sizes = np.bincount(labels, minlength=4)
    assert_same_rows(
        rows, [(label, *centroids[label], sizes[label]) for label in range(4)]
    )


def rfm_choose_k(rows: list[Row], data_dir: str) -> None:
    _, _, points = customers(data_dir)
    pairwise_dists = squared_distances(points, points)
    assert Counter(row.k for row in rows) == {k: k for k in range(2, 9)}
    for k in range(2, 9):
        clusters = [row for row in rows if row.k == k]
        centroids = to_matrix(clusters, CENTRE)
        labels = nearest_centroid_indices(points, centroids)
        for label, row in enumerate(clusters):
            mask = labels == label
            assert row.user_count == mask.sum()
            assert row.cost == pytest.approx(
                ((points[mask] - centroids[label]) ** 2).sum(), abs=1e-9
            )
            assert centroids[label] == pytest.approx(
                points[mask].mean(axis=0), abs=0.05
            )
            mean_dists = [
                pairwise_dists[mask][:, labels == other].mean(axis=1)
                for other in range(k)
            ]
            intra_dist = mean_dists.pop(label) * mask.sum() / max(mask.sum() - 1, 1)
            inter_dist = np.min(mean_dists, axis=0)
            silhouette = (
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
            ).mean()
            assert row.silhouette == pytest.approx(silhouette if mask.sum() > 1 else 0)


def rfm_model_scoring(rows: list[Row], data_dir: str) -> None:
    _, rfm, points = customers(data_dir)
    current_customers = run_sql(
        f"""SELECT customer_id, country, recency_days, total_orders, total_amount::DOUBLE
        FROM ({CUSTOMER_SUMMARY_REFRESH_SQL})""",
        data_dir,
    )
    expected = [
        (
            *row[:2],
            *([None] * 3 if row[2] is None else z_scores(np.array(row[2:]), rfm)),
        )
        for row in current_customers
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(row[2:] == (None,) * 7 for row in rows if row.z_r is None)

    rows = [row for row in rows if row.z_r is not None]
    model = sorted({row[5:] for row in rows})
    centroids = np.array([row[:3] for row in model])
    names = np.array([row[3] for row in model])
    assert len(model) == 4
    assert list(names[nearest_centroid_indices(to_matrix(rows, Z), centroids)]) == [
        row.user_segment for row in rows
    ]
    assert_valid_segments(
        points, rfm[:, 2], names[nearest_centroid_indices(points, centroids)]
    )


def stream_segment_learning(rows: list[Row], data_dir: str) -> None:
    _, rfm, _ = customers(data_dir)
    current_rfm = run_sql(
        f"""SELECT recency_days, total_orders, total_amount
        FROM ({CUSTOMER_SUMMARY_REFRESH_SQL}) WHERE recency_days IS NOT NULL""",
        data_dir,
    )
    points = z_scores(np.array(current_rfm, dtype=float), rfm)
    steps = [[row for row in sorted(rows) if row.step == step] for step in range(4)]
    assert all(
        {row.user_segment for row in step} == set(SEGMENT_NAMES) for step in steps
    )
    assert len({(row.cluster, row.user_segment) for row in rows}) == 4
    assert sum(row.user_count for row in steps[-1]) == len(points)
    labels = nearest_centroid_indices(points, to_matrix(steps[-2], CENTRE))
    for label in set(labels):
        assert to_matrix(steps[-1], CENTRE)[label] == pytest.approx(
            points[labels == label].mean(0)
        )
    costs = [
        squared_distances(points, to_matrix(step, CENTRE)).min(axis=1).sum()
        for step in steps
    ]
    assert costs[-1] < costs[0]


def check_similar_customers(rows: list[Row], data_dir: str) -> None:
    neighbours = run_sql(
        f"""
        WITH ranges AS (
            SELECT customer_id, stock_code, count(*) OVER (PARTITION BY customer_id) AS size
            FROM ({SALES_SQL}) WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
            GROUP BY 1, 2 QUALIFY size >= 10)
        SELECT a.customer_id, b.customer_id, count(*),
            count(*) / (a.size + b.size - count(*)) AS similarity
        FROM ranges a JOIN ranges b USING (stock_code) WHERE a.customer_id != b.customer_id
        GROUP BY 1, 2, a.size, b.size HAVING similarity >= 0.3 ORDER BY similarity, 2 DESC
        """,
        data_dir,
    )
    nearest_neighbours = {row[0]: row for row in neighbours}
    actual = set(map(tuple, rows))
    assert len({row.customer_id for row in rows}) == len(rows)
    assert actual <= set(neighbours)
    assert len(set(nearest_neighbours.values()) - actual) <= math.ceil(
        len(nearest_neighbours) / 10
    )


def check_approx_distinct_customers(rows: list[Row], data_dir: str) -> None:
    periods = run_sql(
        f"""
        SELECT grain, date_trunc(nullif(grain, 'all'), order_date)::DATE, sum(amount),
            count(DISTINCT customer_id), count(DISTINCT invoice_no)
        FROM (
            SELECT *, unnest(['day', 'month', 'quarter', 'year', 'all']) AS grain
            FROM ({DATED_SALES_SQL}))
        GROUP BY 1, 2
        """,
        data_dir,
    )
    exact_counts = {row[:3]: row[3:] for row in periods}
    assert_same_rows([row[:3] for row in rows], exact_counts)
    for row in rows:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def check_approx_order_value_quantiles(rows: list[Row], data_dir: str) -> None:
    order_values = defaultdict(list)
    orders_sql = (
        f"FROM ({SALES_SQL}) WHERE invoice_no IS NOT NULL GROUP BY invoice_no, country"
    )
    for country, value in run_sql(
        f"SELECT country, sum(amount) {orders_sql} ORDER BY 2", data_dir
    ):
        order_values[country].append(value)
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, len(values)) for key, values in order_values.items()],
    )
    for country, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(order_values[country], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def check_approx_frequent_products(rows: list[Row], data_dir: str) -> None:
    sql = "SELECT stock_code, count(stock_code) FROM invoice_lines GROUP BY 1"
    counts = dict(run_sql(sql, data_dir))
    total = sum(counts.values())
    frequent_codes = {code for code, count in counts.items() if count >= 0.002 * total}
    assert frequent_codes <= {row.stock_code for row in rows}
    for code, estimate, total_lines in rows:
        assert counts[code] >= 0.001 * total
        assert abs(estimate - counts[code]) <= 0.0005 * total
        assert total_lines == total


def sales_with_age_sql(holdout: int) -> str:
    max_date_sql = "max(order_date) OVER ()"
    return f"(SELECT *, {max_date_sql} - {holdout} - order_date AS age FROM ({DATED_SALES_SQL}))"


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    n_positives = labels.sum()
    rank_sum = (pd.Series(scores).rank() * labels).sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def check_churn_prediction(rows: list[Row], data_dir: str) -> None:
    expected_sql = f"""
        SELECT customer_id, min(age) FILTER (WHERE age >= 0),
            count(DISTINCT invoice_no) FILTER (WHERE age >= 0),
            sum(amount) FILTER (WHERE age >= 0), min(age) >= 0
        FROM {sales_with_age_sql(90)} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(age) >= 0
    """
    assert_same_rows([row[:5] for row in rows], run_sql(expected_sql, data_dir))
    recency, churned, probability = to_matrix(
        rows, ("r", "churned", "churn_probability")
    ).T
    assert ((0 <= probability) & (probability <= 1)).all()
    if len(rows) >= ENOUGH_TO_SCORE:
        assert (
            area_under_roc(probability, churned)
            >= area_under_roc(recency, churned) - 0.03
        )
        assert ((probability - churned) ** 2).mean() < churned.var()


def assert_error_within_baseline(
    rows: list[Row], columns: Sequence[str], tolerance: float
) -> None:
    predicted, baseline, actual = to_matrix(rows, columns).T
    assert (np.isfinite(predicted) & (predicted >= 0)).all()
    assert baseline.sum() / 2 <= predicted.sum() <= baseline.sum() * 2
    if len({row[0] for row in rows}) >= ENOUGH_TO_SCORE:
        assert abs(predicted - actual).sum() <= tolerance * abs(baseline - actual).sum()


def check_customer_spend_forecast(rows: list[Row], data_dir: str) -> None:
    expected_sql = f"""
        SELECT customer_id, sum(if(age BETWEEN 0 AND 89, amount, 0)), sum(if(age < 0, amount, 0))
        FROM {sales_with_age_sql(90)} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(age) >= 0
    """
    assert_same_rows([row[:3] for row in rows], run_sql(expected_sql, data_dir))
    assert_error_within_baseline(
        rows, ("predicted_amount", "recent_amount", "actual_amount"), 1.25
    )


def check_product_demand_forecast(rows: list[Row], data_dir: str) -> None:
    expected_sql = f"""
        SELECT stock_code, week_no, sum(if(ceil(-age / 7) = week_no, quantity, 0)),
            sum(if(age BETWEEN 0 AND 55, quantity, 0)) / 8
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS week_no FROM {sales_with_age_sql(28)})
        WHERE stock_code IS NOT NULL GROUP BY 1, 2 HAVING max(age) >= 0
    """
    assert_same_rows([row[:4] for row in rows], run_sql(expected_sql, data_dir))
    columns = ("predicted_quantity", "baseline_quantity", "actual_quantity")
    assert_error_within_baseline(rows, columns, 1.1)


def check_product_recommendations(rows: list[Row], data_dir: str) -> None:
    purchases = run_sql(
        f"""SELECT DISTINCT customer_id, stock_code, age < 0 FROM {sales_with_age_sql(90)}
        WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL""",
        data_dir,
    )
    train_pairs = {
        (customer, code) for customer, code, is_holdout in purchases if not is_holdout
    }
    holdout_pairs = {
        (customer, code) for customer, code, is_holdout in purchases if is_holdout
    }
    buyer_counts = Counter(code for _, code in train_pairs)
    codes_by_popularity = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )

    recs_by_customer = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.score, row.stock_code)):
        recs_by_customer[row.customer_id].append(row)
    baseline_hits = 0
    for customer in {customer for customer, _ in train_pairs}:
        candidates = [
            code for code in codes_by_popularity if (customer, code) not in train_pairs
        ]
        recs = recs_by_customer.pop(customer, [])
        assert [row.rank for row in recs] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({row.stock_code for row in recs}.intersection(candidates)) == len(
            recs
        )
        baseline_hits += sum(
            (customer, code) in holdout_pairs for code in candidates[:10]
        )
    assert not recs_by_customer
    if len({row.customer_id for row in rows}) >= ENOUGH_TO_SCORE:
        assert (
            sum((row.customer_id, row.stock_code) in holdout_pairs for row in rows)
            > baseline_hits
        )


def check_product_categories(rows: list[Row], data_dir: str) -> None:
    revenue = run_sql(
        f"SELECT stock_code, sum(amount) FROM ({SALES_SQL}) GROUP BY 1", data_dir
    )
    assert_same_rows([(row.stock_code, row.total_amount) for row in rows], revenue)
    categories = {
        (row.category, row.category_products, row.category_amount) for row in rows
    }
    assert sum(size for _, size, _ in categories) == len(rows)
    assert sum(amount for _, _, amount in categories) == sum(
        amount for _, amount in revenue
    )
    assert 5 <= len(categories) <= len(rows) / 5
    assert "RANGE" not in {row.category for row in rows}

    # Stock codes are not model features, but variants of a product should still share a category.
    categories_by_base_code = defaultdict(set)
    for row in rows:
        categories_by_base_code["".join(filter(str.isdigit, row.stock_code or ""))].add(
            row.category
        )
    assert (
        np.mean([len(labels) == 1 for labels in categories_by_base_code.values()])
        >= 0.9
    )


def raw_compaction(rows: list[Row], data_dir: str) -> None:
    expected_sql = f"""
        SELECT year(invoice_date), month(invoice_date), count(*), count(DISTINCT ({LINE_KEY_SQL})),
            coalesce(sum(quantity), 0), count(DISTINCT [sent_at::DATE]) AS files, 1, files > 1
        FROM (FROM invoice_lines UNION ALL BY NAME FROM invoice_feed) GROUP BY 1, 2
    """
    assert_same_rows(rows, run_sql(expected_sql, data_dir))


def check_star_schema_build(rows: list[Row], data_dir: str) -> None:
    columns = f"{LINE_KEY_SQL}, customer_id, country, order_date, quantity, amount"
    merged_sales = run_sql(
        f"SELECT {columns} FROM ({NIGHTLY_SALES_MERGE_SQL})", data_dir
    )
    assert_same_rows([row[:3] + row[6:] for row in rows], merged_sales)
    assert all(
        row.date_key == int(str(row.order_date or 0).replace("-", "")) for row in rows
    )

    for surrogate_col, natural_cols in {
        "product_key": "stock_code",
        "customer_key": "customer_id, country",
    }.items():
        initial_members = set(
            run_sql(f"SELECT {natural_cols} FROM ({SALES_SQL})", data_dir)
        )
        key_pairs = {
            (tuple(row[name] for name in natural_cols.split(", ")), row[surrogate_col])
            for row in rows
        }
        key_map = dict(key_pairs)
        assert len(key_pairs) == len(key_map) == len(set(key_map.values()))
        assert all(
            1 <= key_map[member] <= len(initial_members)
            for member in key_map.keys() & initial_members
        )
        new_key_offsets = sorted(
            key_map[member] - len(initial_members)
            for member in key_map.keys() - initial_members
        )
        assert new_key_offsets == list(range(1, len(new_key_offsets) + 1))
