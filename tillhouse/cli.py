"""Command-line interface. Each command is a thin wrapper around the library."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.models.rfm import rfm_values
from tillhouse.models.segments import assign_segments
from tillhouse.operators import history, quality
from tillhouse.operators.metrics import TOP_PRODUCTS
from tillhouse.plans import build, gate, progress
from tillhouse.plans.compaction import ROWS_PER_FILE, RawArchive
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.figures import log_metrics
from tillhouse.plans.incremental import (
    DeliveryNameError,
    IncrementalWarehouse,
    open_warehouse,
)
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import LAYERS
from tillhouse.queries.catalog import QUERIES
from tillhouse.session import create_session
from tillhouse.sources import files
from tillhouse.sources.exports import stream_exports
from tillhouse.sources.feed import stream_feed
from tillhouse.sources.headed_exports import HeaderError
from tillhouse.sources.inputs import read_parquet
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.spreadsheets import write_spreadsheet
from tillhouse.streaming import live_tables, monitors
from tillhouse.streaming.alerts import QuickReturnAlerts
from tillhouse.streaming.ingest import ExportIngest
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.segments import LiveSegments
from tillhouse.streaming.visits import OrderSessions

Arguments = argparse.Namespace

EXIT_BAD_INPUT = 1
EXIT_GATE_FAILED = 3

_BAD_INPUT_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    DeliveryNameError,
    HeaderError,
    progress.UnfinishedLayerError,
)

_STREAMING_JOBS = {
    "exports": ExportIngest,
    "sales": live_tables.LiveSales,
    "daily-summary": live_tables.LiveDailySummary,
    "customers": live_tables.LiveCustomers,
    "segments": LiveSegments,
    "hourly-revenue": monitors.HourlyRevenue,
    "segment-revenue": monitors.SegmentRevenue,
    "trending-products": monitors.TrendingProducts,
    "visits": OrderSessions,
    "quick-returns": QuickReturnAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return arguments.run(arguments) or 0
    except (*_BAD_INPUT_ERRORS, progress.FailedCheckError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return (
            EXIT_BAD_INPUT if isinstance(error, _BAD_INPUT_ERRORS) else EXIT_GATE_FAILED
        )


def _build(arguments: Arguments) -> int:
    """Build all four layers from CSV exports."""
    spark = create_session()
    options = _load_options(arguments)
    if arguments.limits:
        checks = gate.build_with_checks(
            open_warehouse(spark, arguments.output, arguments.incremental),
            lambda warehouse: build.load_exports(
                warehouse, arguments.data_path, **options
            ),
            read_parquet(spark, arguments.limits, schemas.ROW_LIMIT),
        )
        return (
            0 if all(check.status == "passed" for check in checks) else EXIT_GATE_FAILED
        )
    warehouse = build.build_warehouse(
        spark, arguments.data_path, arguments.output, arguments.incremental, **options
    )
    for layer in LAYERS:
        log_metrics(warehouse, layer)
    return 0


def _load(arguments: Arguments) -> None:
    """Build only the raw layer from CSV exports."""
    warehouse = open_warehouse(
        create_session(), arguments.output, arguments.incremental
    )
    build.load_exports(warehouse, arguments.data_path, **_load_options(arguments))
    log_metrics(warehouse, "ods")


def _layer(arguments: Arguments) -> None:
    """Build one layer from its persisted upstream layer."""
    warehouse = open_warehouse(create_session(), arguments.output)
    if arguments.accept_failed_checks:
        progress.accept_failed_checks(warehouse)
    build.run_layer(warehouse, arguments.layer)
    log_metrics(warehouse, arguments.layer)


def _resume(arguments: Arguments) -> None:
    """Resume an interrupted build, skipping completed layers."""
    spark = create_session()
    if arguments.accept_failed_checks:
        progress.accept_failed_checks(open_warehouse(spark, arguments.output))
    layers = build.resume(spark, arguments.output)
    print(f"Built: {', '.join(layers)}" if layers else "Nothing to do")


def _merge(arguments: Arguments) -> None:
    """Merge a Parquet delivery of invoice lines or corrections into an incremental warehouse."""
    spark = create_session()
    warehouse = IncrementalWarehouse(spark, arguments.output)
    refresh_callbacks = [warehouse.refresh_days_and_trend, warehouse.refresh_customers]
    if (star := StarSchema(warehouse)).fact.exists():
        refresh_callbacks.append(star.refresh)
    if arguments.corrections:
        delivery_df = read_parquet(spark, arguments.corrections, schemas.CORRECTION)
        warehouse.correct(delivery_df, arguments.name, *refresh_callbacks)
    else:
        delivery_df = read_parquet(spark, arguments.lines, schemas.RAW_LINE)
        warehouse.merge(delivery_df, arguments.name, *refresh_callbacks)


def _erase(arguments: Arguments) -> None:
    """Erase listed customers from an incremental warehouse by anonymising their transactions."""
    spark = create_session()
    requests_df = read_parquet(spark, arguments.customers, schemas.ERASURE_REQUEST)
    print(
        f"Months rewritten: {len(erase_customers(spark, arguments.output, requests_df))}"
    )


def _star(arguments: Arguments) -> None:
    """Build a star schema from an incremental warehouse's sales. Later merges refresh it."""
    StarSchema(IncrementalWarehouse(create_session(), arguments.output)).load()


def _compact(arguments: Arguments) -> None:
    """Compact small files in a raw table partitioned by year and month."""
    months = RawArchive(create_session(), arguments.table).compact(
        arguments.rows_per_file
    )
    print(f"Months rewritten: {len(months)}")


def _history(arguments: Arguments) -> None:
    """Query a customer history table for a snapshot of metrics as of a given date."""
    history_df = read_parquet(
        create_session(), arguments.table, history.CUSTOMER_HISTORY_SCHEMA
    )
    _output_result(history.snapshot_as_of(history_df, arguments.day), arguments)


def _unusual_days(arguments: Arguments) -> None:
    """List daily volume anomalies in the raw layer that suggest a missing or duplicated export."""
    raw_df = open_warehouse(create_session(), arguments.warehouse).read("ods_retail")
    _output_result(quality.detect_volume_anomalies(raw_df, arguments.as_of), arguments)


def _stream(arguments: Arguments) -> None:
    """Run a streaming job over the files in a landing directory."""
    spark = create_session()
    if arguments.job == "exports":
        stream_df = stream_exports(spark, arguments.inbox)
    else:
        stream_df = stream_feed(spark, arguments.inbox)
    _streaming_job(spark, arguments).run(
        stream_df, arguments.every, arguments.partitions
    )


def _sql(arguments: Arguments) -> None:
    """Run SQL over a warehouse's tables."""
    _output_result(
        open_warehouse(create_session(), arguments.warehouse).sql(arguments.text),
        arguments,
    )


def _query(arguments: Arguments) -> None:
    """Run a built-in query over a directory of input tables."""
    _output_result(
        QUERIES[arguments.name](create_session(), arguments.data_dir), arguments
    )


def _list(arguments: Arguments) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query)}")


def _streaming_job(spark: SparkSession, arguments: Arguments) -> StreamingJob:
    job_class = _STREAMING_JOBS[arguments.job]
    if job_class not in (monitors.SegmentRevenue, LiveSegments):
        return job_class(spark, arguments.output)
    if not arguments.warehouse:
        raise FileNotFoundError(
            f"The {arguments.job} job needs the nightly --warehouse"
        )
    warehouse = open_warehouse(spark, arguments.warehouse)
    if job_class is monitors.SegmentRevenue:
        # Checkpoint a snapshot, because the next nightly build overwrites the table's files.
        rfm_df = checkpoint(rfm_values(warehouse.read("dws_user")))
        return job_class(spark, arguments.output, assign_segments(rfm_df))
    job = job_class(spark, arguments.output)
    job.initialise(warehouse.read("ods_retail").select(*schemas.LINE))
    return job


def _load_options(arguments: Arguments) -> dict:
    export_format = build.ExportFormat(
        arguments.match_headers, arguments.time_format or ()
    )
    return {"exports": export_format, "top_count": arguments.top}


def _output_result(df: DataFrame, arguments: Arguments) -> None:
    output_path = arguments.csv or arguments.parquet
    if output_path and files.exists(df.sparkSession, output_path):
        raise FileExistsError(f"{output_path} already exists")
    if arguments.csv:
        write_spreadsheet(df, arguments.csv)
    elif arguments.parquet:
        df.write.parquet(arguments.parquet)
    else:
        df.show(arguments.show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[Arguments], int | None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        return command

    def add_job(
        name: str, run: Callable[[Arguments], int | None]
    ) -> argparse.ArgumentParser:
        command = add_command(name, run)
        command.add_argument(
            "--output", required=True, help="the folder that holds the tables"
        )
        return command

    def add_report(
        name: str, run: Callable[[Arguments], None]
    ) -> argparse.ArgumentParser:
        command = add_command(name, run)
        group = command.add_mutually_exclusive_group()
        group.add_argument(
            "--csv", metavar="FOLDER", help="write the result to this new folder"
        )
        group.add_argument("--parquet", metavar="FOLDER", help="the same, as Parquet")
        group.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="print some rows"
        )
        return command

    def add_loader(
        name: str, run: Callable[[Arguments], int | None]
    ) -> argparse.ArgumentParser:
        command = add_job(name, run)
        command.add_argument(
            "--data-path", required=True, help="a CSV file, folder or glob"
        )
        command.add_argument(
            "--incremental", action="store_true", help="allow merges later on"
        )
        command.add_argument(
            "--match-headers", action="store_true", help="find columns by name"
        )
        command.add_argument(
            "--time-format", action="append", help="a Spark pattern; repeatable"
        )
        command.add_argument(
            "--top", type=int, default=TOP_PRODUCTS, help="best products to list"
        )
        return command

    add_loader("build", _build).add_argument(
        "--limits", help="row limits to check, as Parquet"
    )
    add_loader("load", _load)
    layer_command = add_job("layer", _layer)
    resume_command = add_job("resume", _resume)
    layer_command.add_argument("layer", choices=build.DERIVED_LAYERS)
    for command in (layer_command, resume_command):
        command.add_argument(
            "--accept-failed-checks", action="store_true", help="build on anyway"
        )

    add_job("erase", _erase).add_argument(
        "--customers", required=True, help="Parquet with customer_id"
    )
    add_job("star", _star)

    command = add_command("compact", _compact)
    command.add_argument(
        "--table", required=True, help="the folder that holds the years"
    )
    command.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    command = add_job("merge", _merge)
    command.add_argument(
        "--name", required=True, help="the delivery's name; reuse it to retry"
    )
    input_group = command.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--lines", metavar="PATH")
    input_group.add_argument("--corrections", metavar="PATH")

    command = add_job("stream", _stream)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument(
        "--inbox", required=True, help="the folder in which the input lands"
    )
    command.add_argument(
        "--every", help='keep running, with a batch every e.g. "5 minutes"'
    )
    command.add_argument(
        "--partitions", type=int, help="state partitions, set at the first start"
    )
    command.add_argument(
        "--warehouse", help="the nightly warehouse, for the two segment jobs"
    )

    command = add_report("sql", _sql)
    command.add_argument("text")
    command.add_argument(
        "--warehouse", required=True, help="the folder of a built warehouse"
    )

    command = add_report("history", _history)
    command.add_argument("day", type=date.fromisoformat)
    command.add_argument(
        "--table", required=True, help="the stored result of customer_history"
    )

    command = add_report("unusual-days", _unusual_days)
    command.add_argument(
        "--warehouse", required=True, help="the folder of a built warehouse"
    )
    command.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day that should be there"
    )

    command = add_report("query", _query)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("--data-dir", required=True, help="the folder of input tables")
    add_command("list", _list)
    return parser
