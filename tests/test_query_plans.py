"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.builders import line, make_lines_df
from tillhouse.operators.cleaning import deduplicate
from tillhouse.queries import (
    baskets,
    cleaning,
    customers,
    products,
    returns,
    summaries,
    trends,
)
from tillhouse.queries.catalog import QUERIES

QUERY_MODULES = {
    module.__name__
    for module in (baskets, cleaning, customers, products, returns, summaries, trends)
}


@pytest.fixture
def plan_of(spark, small_dir, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if QUERIES[name].__module__ in QUERY_MODULES]
)
def test_plan_has_no_cartesian_product_nested_loop_or_python_udf(
    plan_of, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_of(name))


def test_deduplication_uses_one_shuffle_and_one_sort(plan_of):
    assert re.findall(r"Sort|Exchange", plan_of("dedup_lines")) == ["Sort", "Exchange"]


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, capsys):
    duplicates_df = make_lines_df(spark, [line()]).withColumn(
        "copy", expr("explode(sequence(1, 50000))")
    )
    deduplicate(duplicates_df, keep_together="invoice_no").explain()
    *_, after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_returns_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(invoice_no,C\)", plan_of("return_lines")
    )


def test_monthly_trend_prunes_unused_columns_and_product_count(plan_of):
    plan = plan_of("monthly_trend")
    assert not re.search("description|country|src_|distinct stock_code", plan)


def test_product_reports_reuse_deduplication_shuffle(plan_of):
    assert plan_of("product_price_history").count("Exchange") == 1


def test_top_products_applies_limit_before_ranking(plan_of):
    assert "TakeOrderedAndProject(limit=20" in plan_of("top_products")


def test_summary_kpis_scan_input_once(plan_of):
    assert plan_of("summary_kpis").count("FileScan") == 1
