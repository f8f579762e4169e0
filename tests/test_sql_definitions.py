"""Check built-in queries against their SQL definitions on edge-case, single-sale and empty data."""

import pytest

from tests.background import start_cases
from tests.comparison import assert_matches_sql
from tillhouse.queries.catalog import QUERIES, sql_definition

CASES = [(name, "odd") for name in QUERIES if sql_definition(name)]
CASES += [(name, "empty") for name in QUERIES]

# The only query without a SQL definition that returns rows on empty input: its four centroids.
ROW_COUNTS = {("rfm_refine_centres", "empty"): 4}

# Queries that fit centroids, for which a single data point is the degenerate case.
SINGLE_SALE_ROW_COUNTS = {
    "rfm_segments": 1,
    "rfm_log_segments": 1,
    "rfm_choose_k": 0,
    "rfm_cluster_profile": 1,
    "rfm_model_scoring": 2,
    "stream_segment_learning": 4,
}
BUILD_QUERIES = [
    "ads_metrics",
    "warehouse_build",
    "warehouse_restart",
    "gated_nightly_build",
]
CASES += [
    (name, "one sale")
    for name in [*SINGLE_SALE_ROW_COUNTS, *BUILD_QUERIES, "warehouse_sql_views"]
]
ROW_COUNTS |= {
    (name, "one sale"): count for name, count in SINGLE_SALE_ROW_COUNTS.items()
}


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir, one_sale_dir):
    def check_query(name, tables):
        data_dir = {"odd": odd_dir, "empty": empty_dir, "one sale": one_sale_dir}[
            tables
        ]
        result_df = QUERIES[name](spark.newSession(), data_dir)
        if sql := sql_definition(name):
            assert_matches_sql(result_df, sql, data_dir)
        else:
            assert len(result_df.collect()) == ROW_COUNTS.get((name, tables), 0)

    with start_cases(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql_definition(request, outcomes, name, tables):
    outcomes[request.node.nodeid].result()
