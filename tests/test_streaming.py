"""Test the streaming jobs with out-of-order messages, redelivery and a replayed micro-batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.background import start_cases
from tests.builders import make_arrow_table, to_datetime, line
from tests.comparison import assert_matches_sql, assert_same_rows, stored_files
from tillhouse import cli, schemas
from tillhouse.queries.catalog import sql_definition
from tillhouse.queries.segments import rfm_assign
from tillhouse.sources.exports import stream_exports
from tillhouse.sources.feed import stream_feed
from tillhouse.sources.inputs import input_path
from tillhouse.sources.tables import BUCKETS_SETTING
from tillhouse.streaming import live_tables, monitors
from tillhouse.streaming.alerts import QuickReturnAlerts
from tillhouse.streaming.ingest import ExportIngest
from tillhouse.streaming.visits import OrderSessions

JOBS = {
    "stream_clean_sales": live_tables.LiveSales,
    "stream_daily_summary": live_tables.LiveDailySummary,
    "stream_customer_rfm": live_tables.LiveCustomers,
    "stream_hourly_revenue": monitors.HourlyRevenue,
    "stream_segment_revenue": monitors.SegmentRevenue,
    "stream_trending_products": monitors.TrendingProducts,
    "stream_order_sessions": OrderSessions,
    "stream_quick_returns": QuickReturnAlerts,
}


def delete_last_commit(root: Path) -> None:
    """Simulate a crash after the sinks write the last batch but before its checkpoint commit."""
    for commits_dir in root.glob("_progress/*/commits"):
        batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            *commits_dir.glob(f"{batch_id}"),
            *commits_dir.glob(f".{batch_id}.crc"),
        ):
            path.unlink()


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    messages = pq.read_table(input_path(odd_dir, "invoice_feed"))
    shuffled_indices = random.Random(1).sample(range(len(messages)), len(messages))
    base_dir = tmp_path_factory.mktemp("streams")

    def check_job(name):
        session = spark.newSession()
        root = base_dir / name
        (root / "inbox").mkdir(parents=True)
        session.conf.set(BUCKETS_SETTING, "2")
        segments = (
            [rfm_assign(session, odd_dir)] if name == "stream_segment_revenue" else []
        )

        def land_and_run(file_name, indices):
            pq.write_table(messages.take(indices), root / "inbox" / file_name)
            job = JOBS[name](session, str(root), *segments)
            job.run(stream_feed(session, str(root / "inbox")), partitions=2)
            return job

        land_and_run(
            "first.parquet", shuffled_indices[: len(shuffled_indices) * 2 // 3]
        )
        delete_last_commit(root)
        job = land_and_run(
            "second.parquet", shuffled_indices[len(shuffled_indices) // 3 :]
        )

        assert_matches_sql(job.result(), sql_definition(name), odd_dir)
        if name == "stream_hourly_revenue":
            late_line_count = sum(row.late_lines for row in job.result().collect())
            assert job.late_lines.read().count() == late_line_count > 0
        assert session.conf.get("spark.sql.shuffle.partitions") == "8"

    with start_cases(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_arrival_order_and_crashes(request, outcomes, name):
    outcomes[request.node.nodeid].result()


def test_unseen_old_message_is_counted_exactly_once(spark, tmp_path):
    january = (1, to_datetime("2024-01-02 09:05"), *line(time="2024-01-02 09:00"))
    march = (2, to_datetime("2024-03-02 09:05"), *line(time="2024-03-02 09:00"))
    late_message = (3, to_datetime("2024-03-02 09:10"), *line(time="2024-01-02 09:30"))
    inbox = tmp_path / "inbox"
    root = str(tmp_path / "job")
    inbox.mkdir()
    options = ["--inbox", str(inbox), "--output", root, "--partitions", "1"]
    for name, messages in {
        "a": [march],
        "b": [january, january, march, late_message],
    }.items():
        pq.write_table(
            make_arrow_table(messages, schemas.FEED_MESSAGE), inbox / f"{name}.parquet"
        )
        assert cli.main(["stream", "hourly-revenue", *options]) == 0

    hourly_df = monitors.HourlyRevenue(spark, root).result()
    assert_same_rows(
        hourly_df.select("window_start", "line_count", "late_lines"),
        [
            (to_datetime("2024-01-02 09:00"), 1, 1),
            (to_datetime("2024-03-02 09:00"), 1, 0),
        ],
    )


def ingest_lines(job, first_id, lines):
    inbox = Path(job.root, "inbox")
    inbox.mkdir(exist_ok=True)
    messages = [
        (message_id, to_datetime("2024-06-01"), *row)
        for message_id, row in enumerate(lines, first_id)
    ]
    pq.write_table(
        make_arrow_table(messages, schemas.FEED_MESSAGE), inbox / f"{first_id}.parquet"
    )
    job.run(stream_feed(job.spark, str(inbox)), partitions=1)


def get_day_partition_files(job, day):
    return {
        path: mtime
        for path, mtime in stored_files(job.root).items()
        if f"day={day}" in path.parts
    }


def test_batch_rewrites_only_changed_day_partitions(spark, tmp_path):
    job = live_tables.LiveSales(spark, str(tmp_path))
    first = line("1", time="2024-01-02", quantity=2)
    second = line("2", time="2024-01-03")
    ingest_lines(job, 0, [first, second])
    files_before = get_day_partition_files(job, "2024-01-02")
    ignored_duplicate = first._replace(quantity=1)
    invalid_update = second._replace(quantity=5, unit_price=0.0)
    ingest_lines(
        job, 10, [ignored_duplicate, invalid_update, line("C3", time="2024-01-03")]
    )

    assert files_before and get_day_partition_files(job, "2024-01-02") == files_before
    assert_same_rows(job.result().select("invoice_no", "quantity"), [("1", 2)])
    assert_same_rows(job.returns.read().select("invoice_no"), [("C3",)])


def test_late_line_merges_sessions_across_midnight_without_rewriting_other_days(
    spark, tmp_path
):
    job = OrderSessions(spark, str(tmp_path))
    times = ["2024-01-02 23:10", "2024-01-03 00:10", "2024-01-03 00:41"]
    ingest_lines(job, 0, [line("1", time=time) for time in times])
    files_before = get_day_partition_files(job, "2024-01-03")
    ingest_lines(job, 10, [line("2", time="2024-01-02 23:40")])

    assert files_before and get_day_partition_files(job, "2024-01-03") == files_before
    assert_same_rows(
        job.result().select(
            "session_start", "session_end", "line_count", "order_count"
        ),
        [
            (to_datetime(times[0]), to_datetime(times[1]), 3, 2),
            (to_datetime(times[2]), to_datetime(times[2]), 1, 1),
        ],
    )


def test_ingest_loads_each_file_exactly_once_across_restart(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = ExportIngest(spark, str(tmp_path / "job"))

    def land_export(file_name):
        # One valid and one truncated record. Move the file in atomically, as producers must.
        (tmp_path / file_name).write_text(
            "1,MUG,,1,2024-01-02 09:00:00,2.5,1,UK\n2,MUG,CUT O\n"
        )
        (tmp_path / file_name).rename(inbox / file_name)

    land_export("first.csv")
    queries = job.start(stream_exports(spark, str(inbox)), every="100 milliseconds")
    try:
        for query in queries:
            query.processAllAvailable()
        assert job.result().count() == 1
    finally:
        for query in queries:
            query.stop()
    land_export("second.csv")
    job.run(stream_exports(spark, str(inbox)))

    for table in (job.raw, job.quarantine):
        assert_same_rows(
            table.read().select("file_name"), [("first.csv",), ("second.csv",)]
        )
