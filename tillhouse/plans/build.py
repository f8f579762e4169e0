"""Full, single-layer and resumed builds. Every step overwrites its output, so it is idempotent."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.metrics import TOP_PRODUCTS
from tillhouse.operators.records import parse_records, quarantined_records
from tillhouse.plans import progress
from tillhouse.plans.incremental import open_warehouse
from tillhouse.plans.warehouse import LAYERS, Warehouse, tables_of
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import read_exports
from tillhouse.sources.headed_exports import HeaderedExportReader

log = logging.getLogger(__name__)

DERIVED_LAYERS = LAYERS[1:]


@dataclass(frozen=True)
class ExportFormat:
    """Export parsing options. Defaults to positional columns and two standard timestamp formats.

    ``match_headers`` resolves columns from each file's header instead. ``time_formats`` are Spark
    datetime patterns that override the default formats.
    """

    match_headers: bool = False
    time_formats: Sequence[str] = ()


def build_warehouse(
    spark: SparkSession,
    data_path: str,
    output: str,
    incremental: bool = False,
    exports: ExportFormat = ExportFormat(),
    top_count: int = TOP_PRODUCTS,
) -> Warehouse:
    """Build all four layers in the ``output`` directory from the CSV exports at ``data_path``.

    An ``incremental`` warehouse can ingest later deliveries and corrections. ``top_count`` is the
    number of products in the top products report.
    """
    warehouse = open_warehouse(spark, output, incremental)
    with _timed("build"):
        load_exports(warehouse, data_path, exports, top_count)
        for layer in DERIVED_LAYERS:
            run_layer(warehouse, layer)
    return warehouse


def load_exports(
    warehouse: Warehouse,
    data_path: str,
    exports: ExportFormat = ExportFormat(),
    top_count: int = TOP_PRODUCTS,
) -> None:
    """Start a build by loading the raw layer. Unusable exports fail before anything is written."""
    if exports.match_headers:
        reader = HeaderedExportReader(warehouse.spark, data_path)
        parsed, quarantined = reader.parsed(exports.time_formats), reader.quarantined()
    else:
        lines = read_exports(warehouse.spark, data_path)
        parsed, quarantined = parse_records(
            lines, exports.time_formats
        ), quarantined_records(lines)
    with _timed("ods"), progress.building(warehouse, "ods"):
        warehouse.top_count = top_count
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.store("ods_retail", parsed),
                lambda: warehouse.quarantine.overwrite(quarantined),
            ],
        )


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Build the raw layer from invoice lines that are already typed."""
    with _timed("ods"), progress.building(warehouse, "ods"):
        warehouse.store("ods_retail", lines)


def run_layer(
    warehouse: Warehouse, layer: str, only: Sequence[str] | None = None
) -> None:
    """Build a derived layer from its stored upstream layer, which must be complete.

    Selecting a subset of its tables with ``only`` leaves the layer marked as incomplete.
    """
    if layer not in DERIVED_LAYERS:
        raise ValueError(f"{layer!r} is none of the derived layers {DERIVED_LAYERS}")
    tables = tables_of(layer)
    selected = only or tables
    if not set(selected) <= set(tables):
        raise ValueError(f"The tables of {layer} are {tables}, not {selected}")
    with _timed(layer), progress.building(
        warehouse, layer, whole=set(selected) == set(tables)
    ):
        warehouse.rebuild(*selected)


def resume(spark: SparkSession, output: str) -> tuple[str, ...]:
    """Resume the build in ``output``, skipping completed layers, and return the layers built."""
    warehouse = open_warehouse(spark, output)
    pending = progress.pending_layers(warehouse)
    if "ods" in pending:
        raise progress.UnfinishedLayerError(
            f"The raw layer in {output} must be loaded again"
        )
    for layer in pending:
        run_layer(warehouse, layer)
    return pending


@contextmanager
def _timed(step: str) -> Iterator[None]:
    start = time.monotonic()
    yield
    log.info("%s took %.1f s", step, time.monotonic() - start)
