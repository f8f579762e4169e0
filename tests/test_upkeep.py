"""Test erasure, compaction, the star schema and mixed-layout exports on small synthetic data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, to_datetime, make_df, line, make_lines_df
from tests.comparison import assert_same_rows, stored_files
from tillhouse import cli, schemas
from tillhouse.functions import dates
from tillhouse.plans import build
from tillhouse.plans.compaction import RawArchive
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.incremental import IncrementalWarehouse
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import Warehouse

HISTORY = [
    line("1", "CUP", "2024-01-10", customer=1),
    line("2", "POT", "2024-02-10", customer=7777),
    line("2", "POT", "2024-02-10", customer=8888),
    line("3", "CUP", None, customer=7777),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "warehouse"))
    build.load_lines(warehouse, make_lines_df(spark, HISTORY))
    build.run_layer(warehouse, "dwd")
    return warehouse


def stop(*arguments):
    raise OSError("the cluster is gone")


def test_erasure_resumes_after_failure_and_purges_all_copies(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.rebuild("dws_user")
    late_df = make_lines_df(spark, [line("4", "LID", "2024-02-11", customer=7777)])
    warehouse.merge(
        late_df, "late", warehouse.refresh_customers, StarSchema(warehouse).refresh
    )
    january_dirs = [
        warehouse.table(name).folder((2024, 1))
        for name in ("ods_retail", "dwd_retail_detail")
    ]
    files_before = list(map(stored_files, january_dirs))
    requests_path = str(tmp_path / "listed.parquet")
    pq.write_table(
        make_arrow_table([(7777,), (7777,), (None,), (5,)], {"customer_id": "bigint"}),
        requests_path,
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(IncrementalWarehouse, "derive_months", stop)
        cli.main(["erase", "--output", warehouse.root, "--customers", requests_path])
    requests_df = spark.read.parquet(requests_path)
    assert erase_customers(spark, warehouse.root, requests_df) == {
        (2024, 2),
        (None, None),
    }
    assert erase_customers(spark, warehouse.root, requests_df) == set()

    assert list(map(stored_files, january_dirs)) == files_before
    assert_same_rows(
        warehouse.read("dwd_retail_detail").select("invoice_no", "customer_id"),
        [("1", 1), ("2", 8888), ("3", None), ("4", None)],
    )
    for path in Path(warehouse.root).rglob("part-*"):
        is_csv = path.suffix == ".csv"
        content = (
            path.read_text() if is_csv else pq.ParquetFile(path).read().to_pylist()
        )
        assert "7777" not in str(content), path


def test_compaction_recovers_from_partial_overwrite(spark, tmp_path, monkeypatch):
    archive = RawArchive(spark, str(tmp_path / "raw.parquet"))
    archive.table.overwrite(
        make_lines_df(spark, HISTORY).withColumns(dates.month_fields())
    )
    messages = [
        (1, to_datetime(f"2024-03-0{1 + n % 5}"), *HISTORY[1]) for n in range(118)
    ]
    archive.append_deliveries(make_df(spark, messages, schemas.FEED_MESSAGE))
    expected_rows = archive.table.read().collect()
    january_files = stored_files(archive.table.folder((2024, 1)))
    assert archive.file_counts() == {(2024, 1): 1, (2024, 2): 6, (None, None): 1}

    original_write = RawArchive._write

    def fail_during_overwrite(table, df, mode):
        if table == archive.table:
            stop(original_write(table, df.limit(1), mode))
        original_write(table, df, mode)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RawArchive, "_write", staticmethod(fail_during_overwrite))
        archive.compact(rows_per_file=50)
    assert (
        cli.main(["compact", "--table", archive.table.path, "--rows-per-file", "50"])
        == 0
    )

    assert_same_rows(archive.table.read(), expected_rows)
    assert archive.file_counts()[2024, 2] == 3
    assert stored_files(archive.table.folder((2024, 1))) == january_files
    assert archive.compact(rows_per_file=50) == []


def test_unreferenced_dimension_members_keep_surrogate_keys(spark, warehouse):
    assert cli.main(["star", "--output", warehouse.root]) == 0
    star = StarSchema(warehouse)
    late_lines = [
        line("2", "POT", "2024-02-10", quantity=2, customer=None),
        line("5", "BAG", "2024-03-03"),
    ]
    warehouse.merge(make_lines_df(spark, late_lines), "late", star.refresh)

    dimensions = {key: table.read() for key, table in star.dimensions.items()}
    assert_same_rows(dimensions["product_key"], [(1, "CUP"), (2, "POT"), (3, "BAG")])
    assert_same_rows(
        dimensions["customer_key"], [(1, 1, "UK"), (2, 7777, "UK"), (3, None, "UK")]
    )
    assert (20240303, date(2024, 3, 3), 2024, 3, 1, 1) in dimensions[
        "date_key"
    ].collect()
    assert_same_rows(
        star.fact.read().select("invoice_no", *star.dimensions),
        [
            ("1", 1, 1, 20240110),
            ("2", 2, 3, 20240210),
            ("3", 1, 2, 0),
            ("5", 3, 1, 20240303),
        ],
    )


def test_columns_are_matched_by_header_per_file(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    root = tmp_path / "warehouse"
    exports_dir.mkdir()
    header = "COUNTRY,nb,customerid,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo"
    record = 'UK,"a, b",7,2.5,10.03.2024 02:30,3,,MUG,1'
    (exports_dir / "a.csv").write_text(
        f"\N{BYTE ORDER MARK}{header}\n{record}\n{header}\nUK,cut off\n"
    )
    standard_header = ",".join(list(schemas.EXPORT_NAMES.values())[:8])
    (exports_dir / "b.csv").write_text(
        f"{standard_header},Hour\n2,CUP,A CUP,1,31.02.2024 09:00,1,,FR,9\n"
    )
    options = [
        "--data-path",
        str(exports_dir),
        "--output",
        str(root),
        "--match-headers",
        "--top",
        "1",
    ]
    assert cli.main(["load", *options, "--time-format", "dd.MM.yyyy HH:mm"]) == 0

    warehouse = Warehouse(spark, str(root))
    assert_same_rows(
        warehouse.read("ods_retail").select(*schemas.LINE, "src_hour"),
        [
            ("1", "MUG", None, 3, to_datetime("2024-03-10 02:30"), 2.5, 7, "UK", None),
            ("2", "CUP", "A CUP", 1, None, 1.0, None, "FR", 9),
        ],
    )
    assert warehouse.quarantine.read().collect() == [("a.csv", "UK,cut off", 2)]
    assert warehouse.top_count == 1

    files_before = stored_files(root)
    (exports_dir / "c.csv").write_text(standard_header.replace("Quantity", "Units"))
    assert cli.main(["load", *options]) == cli.EXIT_BAD_INPUT
    assert stored_files(root) == files_before
