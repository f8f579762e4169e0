import random
from decimal import Decimal

import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tillhouse import schemas
from tillhouse.models import clustering
from tillhouse.models.rfm import Z_SCORES, standardise
from tillhouse.models.segments import SEGMENT_NAMES, SegmentModel

# Recency, frequency and monetary value of four synthetic clusters, in SEGMENT_NAMES order.
GROUPS = [(2, 80, 100_000), (15, 40, 40_000), (60, 4, 1_500), (300, 1, 200)]


def make_rfm_df(spark, points):
    rows = [
        (customer_id, r, f, Decimal(m)) for customer_id, (r, f, m) in enumerate(points)
    ]
    schema = {"customer_id": "bigint", "r": "int", "f": "bigint", "m": schemas.TOTAL}
    return make_df(spark, rows, schema)


def fit_and_assign_segments(rfm_df, **options):
    return (
        SegmentModel.fit(rfm_df, **options)
        .score(rfm_df)
        .select("customer_id", "user_segment")
    )


def test_model_labels_synthetic_clusters_and_round_trips_through_storage(
    spark, tmp_path
):
    rfm_df = make_rfm_df(
        spark, [(r + j, f + j % 2, m + 10 * j) for r, f, m in GROUPS for j in range(10)]
    )
    model = SegmentModel.fit(rfm_df)
    model.save(spark, str(tmp_path / "model.json"))
    assert SegmentModel.load(spark, str(tmp_path / "model.json")) == model
    assert_same_rows(
        model.score(rfm_df).select("customer_id", "user_segment"),
        [(customer_id, SEGMENT_NAMES[customer_id // 10]) for customer_id in range(40)],
    )


def test_segments_are_independent_of_partitioning_and_row_order(spark):
    rng = random.Random(0)
    rfm_df = make_rfm_df(spark, [rng.choices(range(100), k=3) for _ in range(120)])
    shuffled_df = rfm_df.repartition(7).sortWithinPartitions("m")
    assert_same_rows(
        fit_and_assign_segments(rfm_df.coalesce(1)),
        fit_and_assign_segments(shuffled_df),
    )


@pytest.mark.parametrize(
    ("points", "used"),
    [
        ([(1, 1, 1)] * 200 + [(1, 1, 2), (1, 1, 10**5), (1, 1, 10**10)], 4),
        ([(1, 1, 5), (1, 1, 5), (9, 1, 5)], 2),
        ([(1, 1, 5)], 1),
        ([(1, 1, 5), (9, 2, 50)], 2),
        ([(1, 1, 5), (9, 2, 50), (4, 7, 20)], 3),
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, points, used):
    rows = fit_and_assign_segments(
        make_rfm_df(spark, [*points, (None, 1, 1)]), names="abcd"
    ).collect()
    assert {row.user_segment for row in rows} == {None, *"abcd"[:used]}


def test_z_scores_are_zero_for_constant_features_and_single_row(spark):
    constant_df = make_rfm_df(
        spark, [(1, 3, "0.10"), (2, 3, "0.10"), (3, 3, "0.10"), (None, 9, 9)]
    )
    assert_same_rows(
        standardise(constant_df).select(*Z_SCORES),
        [(-1.0, 0.0, 0.0), (0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (None, None, None)],
    )
    assert standardise(make_rfm_df(spark, [(1, 2, 3)])).select(*Z_SCORES).collect() == [
        (0, 0, 0)
    ]


def test_refine_centres_breaks_ties_by_lowest_index_and_preserves_empty_clusters(spark):
    rows = [(0.0, 0.0, 0.0), (-2.0, 0.0, 0.0), (None, None, None)]
    points_df = make_df(spark, rows, dict.fromkeys(Z_SCORES, "double"))
    centres = [(-1.0, 0.0, 0.0), (1.0, 0.0, 0.0)]
    assert clustering.refine_centres(points_df, centres) == (centres, [2, 0])


def test_skips_cluster_counts_exceeding_distinct_points(spark):
    features_df = standardise(make_rfm_df(spark, [(1, 1, 1), (1, 1, 1), (9, 9, 9)]))
    metrics_df = clustering.compare_cluster_counts(features_df, [2, 3])
    assert_same_rows(
        metrics_df.select("k", "user_count", "cost", "silhouette"),
        [(2, 1, 0.0, 0.0), (2, 2, 0.0, 1.0)],
    )
