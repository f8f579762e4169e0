"""Test shuffle counts and partition sizes on synthetic invoice lines."""

import random
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_shop
from tests.builders import to_datetime, make_df, line, make_lines_df, make_sales_df
from tests.comparison import assert_same_rows, stored_files
from tillhouse import schemas
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators.skew import is_hot_key
from tillhouse.operators.slices import Slices
from tillhouse.operators.summaries import summarise_customers, summarise_products
from tillhouse.plans import build
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.incremental import build_incremental_warehouse
from tillhouse.sources.headed_exports import HeaderedExportReader
from tillhouse.sources.tables import Table
from tillhouse.streaming.segments import LiveSegments

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

CUSTOMER_PRODUCT_KEY_PATTERN = r"customer_id#\w+, country#\w+, stock_code"

LINES = [
    line(str(n // 4), f"P{n % 7}", f"2024-0{1 + n // 20}-10", customer=n // 8)
    for n in range(40)
]


@pytest.fixture
def writes(monkeypatch):
    """Record Parquet writes and return a function that looks up their plans by path substring."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        plans.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: [plan for path, plan in plans if substring in path]


@pytest.fixture
def busy_dir(tmp_path_factory, monkeypatch):
    """Write a dataset with enough invoice lines for about 20 tasks."""
    monkeypatch.setattr("tillhouse.operators.skew.ROWS_PER_TASK", 1_000, raising=False)
    lines = [line(str(n // 2), f"P{n % 10}", customer=n // 40) for n in range(20_000)]
    return odd_shop.write_tables(
        tmp_path_factory.mktemp("busy"), {"invoice_lines": lines}
    )


@pytest.fixture
def large_months(spark, monkeypatch):
    """Return a warehouse that treats all months as large, and the row counts of later shuffles."""
    monkeypatch.setattr(
        "tillhouse.plans.incremental.MIN_COPIED_SALES", 1, raising=False
    )
    warehouse = build_incremental_warehouse(
        make_lines_df(spark, [*LINES, line(None, None, None)])
    )
    shuffled_row_counts = []
    original_dealt = Slices.dealt

    def record_shuffle(slices):
        shuffled_row_counts.append(slices.rows.count())
        return original_dealt(slices)

    monkeypatch.setattr(Slices, "dealt", record_shuffle)
    return warehouse, shuffled_row_counts


@pytest.fixture
def split_sizes(monkeypatch):
    """Record the ``maxPartitionBytes`` value in effect when each warehouse table is written."""
    sizes, original_store = {}, Warehouse.store

    def record_split_size(warehouse, name, df):
        sizes[name] = warehouse.spark.conf.get(MAX_PARTITION_BYTES_SETTING, None)
        original_store(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "store", record_split_size)
    return sizes


def fixed_partition_count(plan, key):
    """Return the minimum fixed partition count of shuffles on ``key``, or 0 if AQE may coalesce."""
    counts = re.findall(
        rf"hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    return min(map(int, counts), default=0)


def min_implicit_shuffle_partitions(plan):
    """Return the minimum partition count among shuffles inserted by the Spark planner."""
    return min(map(int, re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", plan)))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan):
    return re.findall(r"\bExchange (.*)", plan)


def test_large_dimension_joins_preserve_fact_partitioning(
    spark, setting, monkeypatch, writes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("tillhouse.operators.skew.ROWS_PER_TASK", 8, raising=False)
    null_key_line = line(None, None, None, customer=None)
    star = StarSchema(
        build_incremental_warehouse(make_lines_df(spark, [*LINES, null_key_line]))
    )
    star.load()
    assert not find_shuffles(writes("ods/ods_retail")[0])
    # Each dimension is joined to the distinct keys per fact partition, then shuffled to match.
    assert len(find_shuffles(writes("star/fact_sales")[0])) == 1 + 2 * 4
    columns = (
        "invoice_no",
        "stock_code",
        "customer_id",
        "country",
        "order_date",
        "amount",
    )
    sales_df = star.warehouse.read("dwd_retail_detail")
    assert_same_rows(star.sales().select(*columns), sales_df.select(*columns))


def test_duplicate_conflicts_bounds_partition_size(spark, busy_dir):
    plan = get_physical_plan(QUERIES["duplicate_conflicts"](spark, busy_dir))
    assert 15 <= fixed_partition_count(plan, "invoice_no") <= 25


def test_refresh_compacts_customer_aggregates_only_after_append_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tillhouse.plans.tallies.MAX_APPENDED_CHANGES", 1, raising=False
    )
    warehouse = build_incremental_warehouse(make_lines_df(spark, LINES))
    warehouse.rebuild("dws_user")
    bucket_path = warehouse.tallies.table.folder((0,))
    initial_files = stored_files(bucket_path).items()
    for quantity, files_preserved in ((2, True), (3, False)):
        reassigned_df = make_lines_df(
            spark, [LINES[0]._replace(quantity=quantity, customer_id=quantity)]
        )
        warehouse.merge(reassigned_df, f"night-{quantity}", warehouse.refresh_customers)
        assert (initial_files <= stored_files(bucket_path).items()) == files_preserved
        expected = summarise_customers(warehouse.read("dwd_retail_detail")).collect()
        assert_same_rows(warehouse.read("dws_user"), expected)
    assert_same_rows(warehouse.tallies.full_summary(), expected)


def test_erasure_copies_other_customers_rows_without_shuffle(spark, writes):
    conflicting_rows = [
        line(customer=0),
        line(customer=9, country="FR", description="UNE TASSE"),
    ]
    warehouse = build_incremental_warehouse(
        make_lines_df(spark, [*LINES, *conflicting_rows])
    )
    build.run_layer(warehouse, "dws")
    erase_customers(
        spark, warehouse.root, make_df(spark, [(0,)], {"customer_id": "bigint"})
    )
    assert not find_shuffles(
        writes("ods/ods_retail")[-1] + writes("dwd/dwd_retail_detail")[-1]
    )
    assert warehouse.read("dwd_retail_detail").filter("customer_id = 9").count() == 1
    for name in ("dwd_retail_detail", "dws_product", "dws_daily", "dws_country"):
        stored_df = warehouse.read(name)
        assert_same_rows(stored_df, warehouse.derive(name).select(*stored_df.columns))


def test_live_segments_shuffle_only_history_matching_batch_keys(
    spark, tmp_path, writes
):
    job = LiveSegments(spark, str(tmp_path))
    null_key_line = line(None, None, None)
    job.initialise(make_lines_df(spark, [*LINES, null_key_line]))
    changes = job.winners.take_in(
        make_lines_df(spark, [LINES[0], null_key_line._replace(quantity=2)]), 0
    )
    assert not find_shuffles(writes("history.parquet")[0])
    assert re.search(
        r"BroadcastHashJoin \[pmod\(xxhash64.*LeftSemi", writes("contest.parquet")[0]
    )
    assert_same_rows(changes.signed_sales.select("quantity", "sign"), [(1, -1), (2, 1)])


def test_recommendations_are_scored_within_customer_partitions(
    spark, setting, monkeypatch, writes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("tillhouse.models.recommendations.PIECE_LENGTH", 8)
    rng = random.Random(0)
    codes = [f"P{n}" for n in range(30)]
    baskets = [
        {*rng.choices(codes, [1 / n for n in range(1, 31)], k=4)} for _ in range(120)
    ]
    rows = [
        line(str(n), code, customer=n % 40)
        for n, basket in enumerate(baskets)
        for code in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in product(basket, basket)
    )
    buyer_counts = Counter(
        code for _, code in {(row.customer_id, row.stock_code) for row in rows}
    )

    def score(purchases, candidate):
        related = (code for code in purchases if pair_counts[code, candidate] >= 5)
        weighted_probs = (
            purchases[c]
            / purchases.total()
            * (pair_counts[c, candidate] / pair_counts[c, c])
            for c in related
        )
        return (
            sum(int(prob * 10**9) for prob in weighted_probs) / 10**9
            + buyer_counts[candidate] / 40 * 0.1
        )

    expected = []
    for customer in range(40):
        purchases = Counter(
            row.stock_code for row in rows if row.customer_id == customer
        )
        top_products = sorted(
            (-score(purchases, code), code)
            for code in buyer_counts
            if code not in purchases
        )[:10]
        expected += [
            (customer, rank, code, -neg_score)
            for rank, (neg_score, code) in enumerate(top_products, start=1)
        ]
    assert_same_rows(
        recommend_products(make_sales_df(spark, rows), holdout=0), expected
    )
    local_agg_pattern = r"HashAggregate.*\n.*HashAggregate.*partial_sum.*all_lines"
    assert any(re.search(local_agg_pattern, plan) for plan in writes("rows.parquet"))


def test_sales_cube_bounds_partition_size(spark, busy_dir):
    plan = get_physical_plan(QUERIES["sales_cube"](spark, busy_dir))
    assert 15 <= fixed_partition_count(plan, "invoice_no") <= 25
    assert fixed_partition_count(plan, r"invoice_no#\w+, customer_id") == 8


def test_frequent_itemsets_bounds_partition_size(spark, busy_dir, writes):
    assert QUERIES["frequent_itemsets"](spark, busy_dir).count() == 5
    plans = "".join(writes("rows.parquet"))
    assert 15 <= fixed_partition_count(plans, "invoice_no") <= 25
    assert fixed_partition_count(plans, r"item#\w+, salt") == 2


def test_summaries_read_small_splits_unless_overridden_in_session(
    spark, setting, split_sizes
):
    warehouse = build_incremental_warehouse(make_lines_df(spark, LINES))
    warehouse.rebuild("dws_daily")
    assert spark.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None
    setting(MAX_PARTITION_BYTES_SETTING, "1g")
    warehouse.rebuild("dws_country")
    assert (split_sizes["dws_daily"], split_sizes["dws_country"]) == ("24m", "1g")


def test_restarted_build_bounds_partition_size(spark, busy_dir, writes, split_sizes):
    QUERIES["warehouse_restart"](spark, busy_dir)
    assert (
        15
        <= fixed_partition_count(writes("dwd/dwd_retail_detail")[0], "invoice_no")
        <= 25
    )
    assert split_sizes["dws_product"] == "24m"


def test_customer_summary_bounds_partition_size(spark, busy_dir):
    plan = get_physical_plan(QUERIES["customer_summary"](spark, busy_dir))
    assert 15 <= fixed_partition_count(plan, "invoice_no") <= 25


def test_header_detection_does_not_sort_exports(spark, tmp_path, writes):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    (tmp_path / "a.csv").write_text(
        f"\n{header}\n1,MUG,A MUG,1,2024-01-02 09:00:00,1.0,1,UK\n"
    )
    assert HeaderedExportReader(spark, str(tmp_path)).parsed().count() == 1
    assert "Sort" not in writes("rows.parquet")[0]


def test_merge_shuffles_once_and_writes_one_file_per_small_month(spark, writes):
    warehouse = build_incremental_warehouse(make_lines_df(spark, LINES))
    warehouse.merge(make_lines_df(spark, [line("late", time="2024-02-11")]), "night")
    assert [len(find_shuffles(plan)) for plan in writes("dwd/dwd_retail_detail")] == [
        1,
        1,
    ]
    assert len(warehouse.read("dwd_retail_detail").inputFiles()) == 2


def test_customer_history_bounds_partition_size(spark, busy_dir, writes):
    QUERIES["customer_history"](spark, busy_dir)
    assert (
        15
        <= fixed_partition_count(writes("customer_history.parquet")[0], "invoice_no")
        <= 25
    )


def test_daily_refresh_is_exact_when_month_spans_multiple_files(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.skew.ROWS_PER_TASK", 8, raising=False)
    warehouse = build_incremental_warehouse(make_lines_df(spark, LINES))
    warehouse.rebuild("dws_daily")
    late_df = make_lines_df(spark, [line("late", "P0", "2024-02-10", customer=4)])
    warehouse.merge(late_df, "night", warehouse.refresh_days)
    assert len(warehouse.table("dwd_retail_detail").read([(2024, 2)]).inputFiles()) > 1
    daily_df = warehouse.read("dws_daily").select(
        "month", "order_count", "customer_count"
    )
    assert_same_rows(daily_df, [(1, 5, 3), (2, 6, 3)])


def test_raw_compaction_key_count_bounds_partition_size(spark, busy_dir):
    plan = get_physical_plan(QUERIES["raw_compaction"](spark, busy_dir))
    assert 15 <= fixed_partition_count(plan, "invoice_no") <= 25


def test_daily_summary_bounds_partition_size(spark, busy_dir):
    plan = get_physical_plan(QUERIES["daily_summary"](spark, busy_dir))
    assert 15 <= fixed_partition_count(plan, "invoice_no") <= 25


def test_published_table_build_bounds_partition_size(
    spark, busy_dir, writes, split_sizes
):
    assert QUERIES["warehouse_sql_views"](spark, busy_dir).count() == 10
    assert (
        15
        <= fixed_partition_count(writes("dwd/dwd_retail_detail")[0], "invoice_no")
        <= 25
    )
    assert set(split_sizes.values()) == {"24m"}


def test_restarted_build_scales_shuffle_partitions_with_input_size(
    spark, busy_dir, writes
):
    QUERIES["warehouse_restart"](spark, busy_dir)
    for name in ("dws_user", "dws_product", "dws_daily", "dws_country"):
        assert min_implicit_shuffle_partitions(writes(f"dws/{name}")[-1]) == 20
    assert spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None


def test_customer_product_count_bounds_partition_size(spark, busy_dir):
    summary_df = QUERIES["customer_summary"](spark, busy_dir)
    assert (
        15
        <= fixed_partition_count(
            get_physical_plan(summary_df), CUSTOMER_PRODUCT_KEY_PATTERN
        )
        <= 25
    )
    assert not fixed_partition_count(
        get_physical_plan(summary_df.drop("product_count")),
        CUSTOMER_PRODUCT_KEY_PATTERN,
    )
    assert_same_rows(
        summary_df.select("total_orders", "product_count"), [(20, 10)] * 500
    )


def test_product_counts_handle_hot_keys_null_products_and_null_countries(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.skew.SAMPLED_SHARE", 1.0)
    monkeypatch.setattr("tillhouse.operators.skew.MIN_HOT_ROWS", 10)
    hot_key_rows = [
        line(str(n), "HOT", customer=n % 2, country=None) for n in range(40)
    ]
    other_rows = [
        line("a", "RARE", country=None),
        line("b", None),
        line("c", "HOT", country="FR"),
    ]
    sales_df = make_sales_df(spark, [*hot_key_rows, *other_rows])
    assert_same_rows(
        summarise_customers(sales_df).select("customer_id", "country", "product_count"),
        [(0, None, 1), (1, None, 2), (1, "UK", 0), (1, "FR", 1)],
    )
    overall_df = summarise_customers(sales_df, by_country=False)
    assert_same_rows(
        overall_df.select("total_orders", "product_count"), [(20, 1), (23, 2)]
    )


def test_merge_shuffles_only_incoming_and_conflicting_rows(spark, large_months):
    warehouse, shuffled_row_counts = large_months
    conflicting_rows = [
        LINES[0]._replace(quantity=5),
        LINES[1]._replace(quantity=5, unit_price=0.0),
        LINES[20],
        line(None, None, None, quantity=3, price=None),
    ]
    new_rows = [line("late", time="2024-02-11"), line("next", time="2024-03-01")]
    warehouse.merge(make_lines_df(spark, [*conflicting_rows, *new_rows]), "monday")
    warehouse.merge(make_lines_df(spark, [LINES[1]._replace(quantity=2)]), "tuesday")
    void_correction = (1, to_datetime("2024-04-01"), *LINES[2]._replace(quantity=0))
    warehouse.correct(make_df(spark, [void_correction], schemas.CORRECTION), "office")
    assert shuffled_row_counts == [10, 3, 2]
    sales_df = warehouse.read("dwd_retail_detail")
    assert sales_df.count() == 40
    assert_same_rows(
        sales_df, warehouse.derive("dwd_retail_detail").select(*sales_df.columns)
    )


def test_merge_retry_rebuilds_partially_written_partitions(spark, large_months):
    warehouse, shuffled_row_counts = large_months
    sales_table = warehouse.table("dwd_retail_detail")
    late_rows = [line("late", time="2024-02-11")]

    def truncate_partitions_and_fail(change):
        sales_table.overwrite_partitions(sales_table.read([]), change.months)
        raise OSError("the cluster is gone")

    with pytest.raises(OSError):
        warehouse.merge(
            make_lines_df(spark, late_rows), "night", truncate_partitions_and_fail
        )
    warehouse.merge(make_lines_df(spark, late_rows), "night")
    assert shuffled_row_counts == [1, 21]
    assert sales_table.read([(2024, 2)]).count() == 21


def test_first_purchase_detection_bounds_partition_size(spark, busy_dir, writes):
    history_df = QUERIES["customer_history"](spark, busy_dir)
    assert (
        15
        <= fixed_partition_count(
            writes("customer_history.parquet")[0], CUSTOMER_PRODUCT_KEY_PATTERN
        )
        <= 25
    )
    assert_same_rows(
        history_df.select("total_orders", "product_count"), [(20, 10)] * 500
    )


def test_daily_refresh_does_not_shuffle_entire_months(spark, large_months):
    warehouse, shuffled_row_counts = large_months
    warehouse.rebuild("dws_daily")
    late_rows = [
        line("late", "NEW", "2024-02-10", customer=9),
        line(None, None, None, 2, price=0.0),
    ]
    warehouse.merge(
        make_lines_df(spark, late_rows), "night", warehouse.refresh_days_and_trend
    )
    assert shuffled_row_counts == [3]
    daily_df = warehouse.read("dws_daily").select(
        "month", "order_count", "product_count"
    )
    assert_same_rows(daily_df, [(1, 5, 7), (2, 6, 8)])


def test_daily_product_count_bounds_partition_size(spark, busy_dir):
    daily_df, key = (
        QUERIES["daily_summary"](spark, busy_dir),
        r"order_date#\w+, stock_code",
    )
    assert 15 <= fixed_partition_count(get_physical_plan(daily_df), key) <= 25
    assert not fixed_partition_count(
        get_physical_plan(QUERIES["monthly_trend"](spark, busy_dir)), key
    )
    counts_df = daily_df.select("order_count", "product_count", "customer_count")
    assert_same_rows(counts_df, [(10_000, 10, 500)])


def test_published_tables_scale_shuffle_partitions_unless_overridden_in_session(
    spark, busy_dir, setting, writes
):
    assert QUERIES["warehouse_sql_views"](spark, busy_dir).count() == 10
    setting(INITIAL_PARTITIONS_SETTING, "12")
    QUERIES["dws_aggregate"](spark, busy_dir)
    assert [
        min_implicit_shuffle_partitions(plan) for plan in writes("dws/dws_product")
    ] == [20, 12]


def test_partitioned_build_shuffles_only_conflicting_rows_and_small_months(
    spark, large_months, monkeypatch
):
    warehouse, shuffled_row_counts = large_months
    monkeypatch.setattr("tillhouse.plans.incremental.MIN_COPIED_SALES", 2)
    conflicting_rows = [
        LINES[0]._replace(quantity=5),
        LINES[1]._replace(quantity=5, unit_price=0.0),
        LINES[20],
        line(None, None, None),
        line(None, None, None, quantity=3),
    ]
    unique_rows = [
        line("C1"),
        line("free", price=0.0),
        line("small", time="2024-03-01"),
    ]
    corrections = [
        (1, to_datetime("2024-04-01"), *LINES[2]._replace(quantity=0)),
        (2, to_datetime("2024-04-01"), *line("new", time="2024-02-11")),
        (3, to_datetime("2024-04-01"), *line("newer", time="2024-04-01")),
    ]
    warehouse.correct(make_df(spark, corrections, schemas.CORRECTION), "office")
    build.load_lines(
        warehouse, make_lines_df(spark, [*LINES, *conflicting_rows, *unique_rows])
    )
    build.run_layer(warehouse, "dwd")
    assert shuffled_row_counts[1:] == [5 * 2 + 2]
    sales_df = warehouse.read("dwd_retail_detail")
    assert (sales_df.count(), sales_df.filter("corrected").count()) == (42, 2)
    assert_same_rows(
        sales_df, warehouse.derive("dwd_retail_detail").select(*sales_df.columns)
    )


def test_high_cardinality_descriptions_are_dictionary_encoded(spark, tmp_path):
    descriptions_df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "sha2(string(pmod(hash(id), 30000)), 256) AS description"
    )
    table = Table(spark, str(tmp_path / "texts"), {"description": "string"})
    table.overwrite(descriptions_df)
    assert table.read().count() == 300_000
    assert (
        sum(file.stat().st_size for file in Path(table.path).glob("*.parquet"))
        < 2 * 30_000 * 64
    )


def test_product_order_and_customer_counts_bound_partition_size(
    spark, busy_dir, writes
):
    QUERIES["warehouse_sql_views"](spark, busy_dir)
    [write_plan], query_df = writes("dws/dws_product"), QUERIES["product_summary"](
        spark, busy_dir
    )
    assert 30 <= fixed_partition_count(write_plan, "stock_code") <= 50
    assert not [
        keys
        for keys in find_shuffles(write_plan + get_physical_plan(query_df))
        if "customer_id" in keys
    ]
    for products_df in (spark.table("dws_product"), query_df):
        assert_same_rows(
            products_df.select("order_count", "customer_count"), [(2_000, 500)] * 10
        )


def test_product_that_fills_a_partition_is_a_hot_key_regardless_of_share(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.skew.SAMPLED_SHARE", 1.0)
    monkeypatch.setattr("tillhouse.operators.skew.MIN_HOT_ROWS", 10)
    monkeypatch.setattr("tillhouse.operators.skew.ROWS_PER_TASK", 40)
    hot_key_rows = [
        line(str(n), "BEST", price=1.0 + n % 2, customer=n % 3) for n in range(22)
    ]
    same_invoice_line = line("0", "BEST", "2024-05-05", price=1.5, customer=7)
    null_key_rows = [
        line(None, code, price=1.5, customer=None) for code in ("BEST", None)
    ]
    sales_df = make_sales_df(
        spark,
        [
            *hot_key_rows,
            same_invoice_line,
            *null_key_rows,
            *(line("1", f"P{n}") for n in range(400)),
        ],
    )
    assert sales_df.filter(is_hot_key(sales_df, "stock_code")).count() == 24
    products_df = summarise_products(sales_df, stored=True).filter(
        "avg_unit_price = 1.5"
    )
    assert_same_rows(
        products_df.select(
            "stock_code", "total_quantity", "order_count", "customer_count"
        ),
        [("BEST", 24, 22, 4), (None, 1, 0, 0)],
    )
