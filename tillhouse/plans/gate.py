"""Build the warehouse with row count checks after each layer, stopping at the first that fails."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from tillhouse.plans import progress
from tillhouse.plans.build import run_layer
from tillhouse.plans.warehouse import LAYERS, TABLES, Warehouse, tables_of
from tillhouse.session import run_concurrently

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """A table's row count check result: "passed", "failed", or "blocked" if it wasn't built."""

    layer: str
    table_name: str
    row_count: int | None
    min_rows: int | None
    max_rows: int | None
    status: str


def build_with_checks(
    warehouse: Warehouse, load_raw: Callable[[Warehouse], None], row_limits: DataFrame
) -> list[CheckResult]:
    """Build the layers in order, starting with ``load_raw``, until a table fails its check.

    ``row_limits`` has inclusive ``min_rows`` and ``max_rows`` per ``table_name``, where a null or
    a missing row means no limit. Failures are reported in the result, which covers every table.
    They are also persisted with the layer, so a retry can't accidentally build on a failed layer.
    """
    limit_rows = row_limits.filter(col("table_name").isin(*TABLES)).collect()
    limits = {row.table_name: (row.min_rows, row.max_rows) for row in limit_rows}

    checks: list[CheckResult] = []
    for layer in LAYERS:
        table_names = tables_of(layer)
        if any(check.status == "failed" for check in checks):
            counts = [None] * len(table_names)
        else:
            if layer == "ods":
                load_raw(warehouse)
            else:
                run_layer(warehouse, layer)
            counts = run_concurrently(
                warehouse.spark, (warehouse.read(name).count for name in table_names)
            )
        for name, count in zip(table_names, counts):
            min_rows, max_rows = limits.get(name, (None, None))
            check = CheckResult(
                layer,
                name,
                count,
                min_rows,
                max_rows,
                _row_count_status(count, min_rows, max_rows),
            )
            log.info("%s", check)
            checks.append(check)
        if None not in counts:
            failed_tables = [
                check.table_name for check in checks if check.status == "failed"
            ]
            progress.record_check(warehouse, layer, failed_tables)
    return checks


def checks_to_dataframe(
    spark: SparkSession, checks: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame for storage or querying."""
    schema = (
        "array<struct<layer: string, table_name: string, row_count: bigint, "
        "min_rows: bigint, max_rows: bigint, status: string>>"
    )
    checks_json = lit(json.dumps([check._asdict() for check in checks]))
    return spark.tvf.inline(from_json(checks_json, schema))


def _row_count_status(
    count: int | None, min_rows: int | None, max_rows: int | None
) -> str:
    if count is None:
        return "blocked"
    below_min = min_rows is not None and count < min_rows
    above_max = max_rows is not None and count > max_rows
    return "failed" if below_min or above_max else "passed"
