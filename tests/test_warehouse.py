"""Test the persisted warehouse on sixteen synthetic lines whose metrics can be checked by hand."""

import codecs
import logging
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, to_datetime, make_df, line
from tests.comparison import assert_same_rows, stored_files
from tillhouse import cli, schemas
from tillhouse.models.segments import SEGMENT_NAMES
from tillhouse.operators import metrics, summaries
from tillhouse.plans import build, gate, progress, recipes
from tillhouse.plans.figures import log_metrics
from tillhouse.plans.warehouse import LAYERS, VIEWS, Warehouse

EXPORT = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,SKU1," MUG ",2,2011-01-02 09:00:00,2.50,1,"UK "
1001,SKU1," MUG ",2,2011-01-02 09:00:00,2.50,1,"UK "
1001,SKU2,"FRAME 7"", RED",3,2011-01-02 09:00:00,1.00,1,UK
1001,SKU2,"FRAME 7"", RED",1,2011-01-02 09:00:00,1.00,1,UK
1002,SKU1,BIG MUG,1,2011-01-03 10:00:00,2.01,1,UK
1003,SKU3,LAMP,1,2011-01-03 11:00:00,4.00,2,France
1004,SKU4,CLOCK,1,2011-02-01 00:00:00,4.00,2,Spain
1005,SKU1,MUG,4,2011-02-01 23:59:59,2.50,,UK
1006,SKU5,,1,2011-04-01 08:00:00,0.001,3,UK
1006,SKU6,PEN,1,2011-04-01 08:00:00,1.005,3,UK
1007,SKU1,MUG,0,2011-04-02 08:00:00,2.50,4,UK
1008,SKU1,MUG,1,2011-04-02 09:00:00,0,4,UK
1009,SKU1,MUG,-1,2011-04-02 10:00:00,2.50,4,UK
1010,SKU1,MUG,,2011-04-02 11:00:00,2.50,4,UK
C1011,SKU1," MUG ",-1,2011-04-09 12:00:00,2.50,1,UK
c1012,SKU7,CARD,1,2011-04-05 12:00:00,0.50,,UK
"""


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    path = tmp_path_factory.mktemp("exports") / "lines.csv"
    path.write_text(EXPORT)
    return str(path)


@pytest.fixture(scope="module")
def built(spark, export, tmp_path_factory):
    return build.build_warehouse(
        spark, export, str(tmp_path_factory.mktemp("warehouse"))
    )


@pytest.fixture
def copy(built, tmp_path):
    return Warehouse(built.spark, str(shutil.copytree(built.root, tmp_path / "copy")))


def test_tables_have_expected_row_counts_and_revenue(built):
    total_revenue = Decimal("29.52")
    identified_revenue = Decimal("19.02")
    assert_same_rows(
        built.inventory().select("table_name", "row_count", "total_amount"),
        [
            ("ods_retail", 16, None),
            ("dwd_retail_detail", 9, total_revenue),
            ("dwd_return_detail", 1, None),
            ("dws_user", 4, identified_revenue),
            ("dws_product", 7, total_revenue),
            ("dws_daily", 5, total_revenue),
            ("dws_country", 3, total_revenue),
            ("ads_rfm", 4, identified_revenue),
            ("ads_monthly_trend", 3, total_revenue),
            ("ads_top_products", 7, total_revenue),
            ("ads_repurchase_rate", 1, None),
        ],
    )


def test_recency_is_relative_to_latest_sale_including_anonymous(built):
    assert_same_rows(
        built.sql(
            "SELECT customer_id, country, avg_order_amount, recency_days FROM dws_user"
        ),
        [
            (1, "UK", Decimal("5.01"), 92),
            (2, "France", Decimal("4.00"), 92),
            (2, "Spain", Decimal("4.00"), 63),
            (3, "UK", Decimal("1.01"), 4),
        ],
    )


def test_cross_country_repurchase_counts_only_when_not_grouped_by_country(built):
    assert built.read("ads_repurchase_rate").collect() == [(4, 1, 25.0)]
    customers_df = summaries.summarise_customers(
        built.read("dwd_retail_detail"), by_country=False
    )
    assert metrics.repurchase_rate(customers_df).collect() == [(3, 2, 66.67)]


def test_small_reports_are_single_sorted_csv_files(built):
    def read_report_lines(name):
        [path] = Path(built.path(name, "csv")).glob("*.csv")
        assert path.read_bytes().startswith(codecs.BOM_UTF8)
        return path.read_text(encoding="utf-8-sig").splitlines()

    assert read_report_lines("ads_monthly_trend") == [
        ",".join(schemas.MONTHLY_TREND),
        "2011,1,3,14.01,7,3,2,7.01",
        "2011,2,2,14.00,5,1,1,14.00",
        "2011,4,2,1.51,3,1,2,0.76",
    ]
    ranking = [row[:4] for row in read_report_lines("ads_top_products")[1:]]
    assert ranking == ["SKU1", "SKU3", "SKU4", "SKU2", "SKU6", "SKU7", "SKU5"]


def test_tables_are_snappy_parquet_and_ten_are_published_as_views(spark, built):
    footers = [
        pq.read_metadata(path) for path in Path(built.root).glob("*/*/*.parquet")
    ]
    compressions = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert compressions == {"SNAPPY"}

    session = spark.newSession()
    Warehouse(session, built.root).publish()
    assert sorted(view.name for view in session.catalog.listTables()) == sorted(VIEWS)
    assert len(VIEWS) == 10


def test_each_layer_logs_metrics(built, caplog):
    with caplog.at_level(logging.INFO, "tillhouse"):
        for layer in LAYERS:
            log_metrics(built, layer)
    assert "row_count=16, column_count=14" in caplog.text
    assert (
        "sale_rows=9, return_rows=1, rejected_rows=4, return_rate_pct=10.0"
        in caplog.text
    )
    assert caplog.text.count("dwd sample") == 5
    assert "trading_days=5" in caplog.text
    assert caplog.text.count("ads segment profiles") == 4


def test_missing_input_fails_build_before_writing(spark, tmp_path):
    arguments = [
        "build",
        "--data-path",
        str(tmp_path / "absent.csv"),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(arguments) == cli.EXIT_BAD_INPUT
    assert not list(tmp_path.iterdir())


def test_resume_reruns_only_incomplete_layers(spark, built, copy, monkeypatch):
    def raise_disk_full(sales_df):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            recipes.TABLE_TRANSFORMS,
            "dws_daily",
            ("dwd_retail_detail", raise_disk_full),
        )
        build.run_layer(copy, "dws")
    # The stale dws_daily from the previous run must not make the layer count as complete.
    with pytest.raises(progress.UnfinishedLayerError):
        build.run_layer(copy, "ads")

    files_before = [stored_files(f"{copy.root}/{layer}") for layer in ("ods", "dwd")]
    assert build.resume(spark, copy.root) == ("dws", "ads")
    assert build.resume(spark, copy.root) == ()
    assert [
        stored_files(f"{copy.root}/{layer}") for layer in ("ods", "dwd")
    ] == files_before
    assert_same_rows(copy.inventory(), built.inventory())


def test_rerunning_layers_is_idempotent_but_invalidates_downstream_layers(
    built, copy, export
):
    assert cli.main(["load", "--data-path", export, "--output", copy.root]) == 0
    assert cli.main(["layer", "dwd", "--output", copy.root]) == 0
    assert_same_rows(copy.inventory(), built.inventory())
    assert progress.pending_layers(copy) == ("dws", "ads")


def test_failed_check_blocks_downstream_layers(spark, export, tmp_path):
    limits = [
        ("ods_retail", 16, 16),
        ("dwd_return_detail", 2, None),
        ("ads_rfm", None, 5),
    ]
    checks = gate.build_with_checks(
        Warehouse(spark, str(tmp_path)),
        lambda warehouse: build.load_exports(warehouse, export),
        make_df(spark, limits, schemas.ROW_LIMIT),
    )
    assert [check.status for check in checks] == ["passed", "passed", "failed"] + [
        "blocked"
    ] * 8
    assert ("ads", "ads_rfm", None, None, 5, "blocked") in checks
    assert sorted(path.name for path in tmp_path.iterdir()) == ["dwd", "ods"]

    output_args = ["--output", str(tmp_path)]
    build.run_layer(Warehouse(spark, str(tmp_path)), "dwd")
    for retry_command in (["resume"], ["layer", "dws"]):
        assert cli.main([*retry_command, *output_args]) == cli.EXIT_GATE_FAILED
    assert not (tmp_path / "dws").exists()
    assert cli.main(["layer", "dws", "--accept-failed-checks", *output_args]) == 0


def test_external_raw_table_cannot_be_overwritten(spark, built, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), raw_path=built.path("ods_retail"))
    with pytest.raises(ValueError):
        warehouse.store("ods_retail", warehouse.read("ods_retail"))


def test_failed_check_returns_dedicated_exit_code(spark, export, tmp_path):
    limits_path = str(tmp_path / "limits.parquet")
    pq.write_table(
        make_arrow_table([("ods_retail", 17, None)], schemas.ROW_LIMIT), limits_path
    )
    options = [
        "--data-path",
        export,
        "--output",
        str(tmp_path),
        "--limits",
        limits_path,
    ]
    assert cli.main(["build", *options]) == cli.EXIT_GATE_FAILED


def test_segment_streams_bootstrap_from_nightly_warehouse(spark, built, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    messages = [
        (
            message_id,
            to_datetime("2011-04-10"),
            *line(str(message_id), time="2011-04-10", customer=customer),
        )
        for message_id, customer in enumerate([1, 99, None])
    ]
    pq.write_table(
        make_arrow_table(messages, schemas.FEED_MESSAGE), inbox / "feed.parquet"
    )
    for job in ("segment-revenue", "segments", "segments"):
        options = [
            "--inbox",
            str(inbox),
            "--output",
            str(tmp_path / job),
            "--partitions",
            "1",
        ]
        assert cli.main(["stream", job, "--warehouse", built.root, *options]) == 0

    revenue_df = spark.read.parquet(
        f"{tmp_path}/segment-revenue/segment_revenue.parquet"
    )
    assert {row.user_segment for row in revenue_df.collect()} == {
        SEGMENT_NAMES[0],
        "unsegmented",
        "anonymous",
    }
    centroids_df = spark.read.parquet(f"{tmp_path}/segments/segment_centres.parquet")
    assert_same_rows(centroids_df.groupBy("step").sum("user_count"), [(0, 4), (1, 5)])


def test_cli_runs_sql_and_built_in_queries(built, small_dir, tmp_path, capsys):
    sql = "SELECT max(total_amount) FROM dws_country"
    assert cli.main(["sql", sql, "--warehouse", built.root]) == 0
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "21.52" in stdout and "monthly_trend: " in stdout

    options = ["--data-dir", small_dir, "--csv", str(tmp_path / "top")]
    assert cli.main(["query", "top_countries", *options]) == 0
    assert cli.main(["query", "return_lines", *options]) == cli.EXIT_BAD_INPUT
    [path] = tmp_path.glob("top/*.csv")
    assert len(path.read_bytes().splitlines()) == 11
