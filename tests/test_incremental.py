from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, to_datetime, make_df, line, make_lines_df
from tests.comparison import assert_same_rows, stored_files
from tillhouse import cli, schemas
from tillhouse.operators.summaries import summarise_customers
from tillhouse.plans import build, progress
from tillhouse.plans.incremental import (
    DeliveryNameError,
    IncrementalWarehouse,
    open_warehouse,
)

HISTORY = [
    line("1", time="2024-01-10", quantity=2),
    line("2", time="2024-02-10", quantity=2, customer=2),
    line("C3", time="2024-02-11", quantity=-2),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"), incremental=True)
    build.load_lines(warehouse, make_lines_df(spark, HISTORY))
    build.run_layer(warehouse, "dwd")
    return warehouse


def test_merge_rewrites_only_affected_partitions_and_refreshes_summaries(
    warehouse, tmp_path
):
    warehouse.rebuild("dws_daily", "dws_user")
    january_path = f"{warehouse.path('dwd_retail_detail')}/year=2024/month=1"
    files_before = stored_files(january_path)

    delivery = [
        line("2", time="2024-02-10", quantity=3, customer=3),
        line("C4", time="2024-03-01"),
    ]
    path = str(tmp_path / "delivery.parquet")
    pq.write_table(make_arrow_table(delivery, schemas.LINE), path)
    assert (
        cli.main(
            ["merge", "--output", warehouse.root, "--name", "night", "--lines", path]
        )
        == 0
    )

    assert stored_files(january_path) == files_before
    assert_same_rows(
        warehouse.read("dwd_return_detail").select("invoice_no"), [("C3",), ("C4",)]
    )
    assert_same_rows(
        warehouse.read("dws_user").select(
            "customer_id", "total_quantity", "recency_days"
        ),
        [(1, 2, 31), (3, 3, 0)],
    )
    assert_same_rows(
        warehouse.read_report("ads_monthly_trend").select("month", "total_amount"),
        [(1, Decimal(2)), (2, Decimal(3))],
    )
    assert progress.pending_layers(warehouse) == ("dws", "ads")


def test_corrections_take_precedence_over_later_merge_after_retry(spark, warehouse):
    corrections = [
        (1, to_datetime("2024-03-01"), *line("2", time="2024-02-10", quantity=1)),
        (2, to_datetime("2024-03-01"), *line("C3", time="2024-02-11", quantity=-5)),
    ]
    warehouse.correct(make_df(spark, corrections, schemas.CORRECTION), "office")
    late_rows = [line("2", time="2024-02-10", quantity=9), line("5", time="2024-02-12")]

    def fail_refresh(change):
        raise OSError("the cluster is gone")

    with pytest.raises(OSError):
        warehouse.merge(make_lines_df(spark, late_rows), "monday", fail_refresh)
    with pytest.raises(progress.UnfinishedLayerError, match="monday"):
        warehouse.merge(make_lines_df(spark, HISTORY), "tuesday")
    warehouse.merge(make_lines_df(spark, late_rows), "monday")

    columns = ("invoice_no", "quantity", "corrected")
    assert_same_rows(
        warehouse.read("dwd_retail_detail").select(*columns),
        [("1", 2, False), ("2", 1, True), ("5", 1, False)],
    )
    assert_same_rows(
        warehouse.read("dwd_return_detail").select(*columns), [("C3", -5, True)]
    )
    assert warehouse.read("ods_retail").count() == 5


def test_open_warehouse_detects_layout_and_rejects_mismatch(spark, tmp_path):
    batch_path = str(tmp_path / "plain")
    incremental_path = str(tmp_path / "by_month")
    build.load_lines(open_warehouse(spark, batch_path), make_lines_df(spark, HISTORY))
    build.load_lines(
        open_warehouse(spark, incremental_path, incremental=True),
        make_lines_df(spark, []),
    )
    assert isinstance(open_warehouse(spark, incremental_path), IncrementalWarehouse)
    with pytest.raises(FileExistsError):
        open_warehouse(spark, batch_path, incremental=True)


def test_merge_is_idempotent_and_rejects_conflicting_or_invalid_delivery_names(
    spark, warehouse
):
    rows = [line("7", time="2024-01-11"), line("8", time="2024-01-12")]
    warehouse.merge(make_lines_df(spark, rows), "night")
    files_before = stored_files(warehouse.root)
    warehouse.merge(make_lines_df(spark, rows[::-1]), "night")
    for name in ("night", "history", "../up"):
        with pytest.raises(DeliveryNameError):
            warehouse.merge(make_lines_df(spark, rows[:1]), name)
    assert stored_files(warehouse.root) == files_before


def test_customer_summary_is_correct_after_retried_and_skipped_refreshes(
    spark, warehouse
):
    def merge_delivery(delivery_id, *refreshes):
        reassigned_line = line(
            "2", time="2024-02-10", quantity=delivery_id, customer=delivery_id
        )
        warehouse.merge(
            make_lines_df(spark, [reassigned_line]), f"night-{delivery_id}", *refreshes
        )

    def fail_refresh(change):
        raise OSError("the cluster is gone")

    def assert_summary_up_to_date():
        expected_df = summarise_customers(warehouse.read("dwd_retail_detail"))
        assert_same_rows(warehouse.read("dws_user"), expected_df)

    warehouse.rebuild("dws_user")
    with pytest.raises(OSError):
        merge_delivery(3, warehouse.refresh_customers, fail_refresh)
    merge_delivery(3, warehouse.refresh_customers)
    assert_summary_up_to_date()
    merge_delivery(4)
    merge_delivery(5, warehouse.refresh_customers)
    assert_summary_up_to_date()
