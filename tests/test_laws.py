"""Validate each query that has no SQL definition against brute-force results or held-out sales."""

import pytest

from tests import laws
from tests.background import start_cases
from tillhouse.queries.catalog import QUERIES, sql_definition


@pytest.fixture(scope="module")
def outcomes(request, spark, medium_dir, odd_dir):
    def check_invariants(name, tables):
        data_dir = medium_dir if tables == "medium" else odd_dir
        getattr(laws, name)(
            QUERIES[name](spark.newSession(), data_dir).collect(), data_dir
        )

    with start_cases(request, check_invariants) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["medium", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not sql_definition(name)])
def test_query_satisfies_invariants(request, outcomes, name, tables):
    outcomes[request.node.nodeid].result()
