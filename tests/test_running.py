import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tillhouse.operators.running import with_running_aggregates
from tillhouse.queries.catalog import QUERIES, sql_definition


@pytest.fixture(autouse=True)
def many_slices(setting):
    """Disable AQE coalescing, which would leave one partition and no carry-over to test."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("within", [[], ["team"]])
def test_partitioned_running_aggregates_match_window_functions(spark, within):
    rng = random.Random(0)
    teams = [None, "a", "b", "z", *["hot"] * 6]
    rows = [(rng.choice(teams), n, rng.choice([None, None, -3, n])) for n in range(300)]
    df = make_df(spark, rows, {"team": "string", "n": "int", "value": "int"})

    value = col("value")
    actual_df = with_running_aggregates(
        df, [desc("n")], within, {"sum": value}, {"max": value}
    )
    window = Window.partitionBy(*within).orderBy(desc("n")).rowsBetween(-300, -1)
    expected_df = df.select(
        "*", zeroifnull(F.sum(value).over(window)), F.max(value).over(window)
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "name", ["invoice_summary", "return_matching", "revenue_concentration"]
)
def test_reports_match_sql_across_multiple_partitions(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), sql_definition(name), odd_dir)
