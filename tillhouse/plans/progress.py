"""Track the build status of warehouse layers using only persisted state.

Each layer directory has a small status file. It marks the layer unfinished from before the first
table is modified until the last one is written, so stale files from an earlier run can't make a
partially written layer look complete. It also lists the tables that failed validation, which block
downstream builds until the failure is accepted or the layer's input is replaced.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import dropwhile
from typing import Any
from uuid import uuid4

from tillhouse.plans.warehouse import LAYERS, Warehouse, tables_of
from tillhouse.sources import files


class UnfinishedLayerError(RuntimeError):
    """Raised when an upstream layer is missing or partially written."""


class FailedCheckError(RuntimeError):
    """Raised when an upstream layer has failed validation."""


def record_check(
    warehouse: Warehouse, layer: str, failed_tables: Sequence[str]
) -> None:
    """Record which of a layer's tables failed validation, overwriting any previous result."""
    status = _read_status(warehouse, layer)
    if list(failed_tables) != status.get("failed_tables", []):
        status["failed_tables"] = list(failed_tables)
        files.write_json(warehouse.spark, _status_path(warehouse, layer), status)


def accept_failed_checks(warehouse: Warehouse) -> None:
    """Clear all recorded validation failures to unblock downstream builds."""
    for layer in LAYERS:
        record_check(warehouse, layer, [])


def require_passed(warehouse: Warehouse, layers: Sequence[str]) -> None:
    """Raise ``FailedCheckError`` if any of the layers failed validation."""
    for layer in layers:
        if failed_tables := _read_status(warehouse, layer).get("failed_tables"):
            raise FailedCheckError(
                f"{', '.join(failed_tables)} in {warehouse.root} failed the row check"
            )


def is_finished(warehouse: Warehouse, layer: str) -> bool:
    """Return whether the layer's last run wrote all its tables and they still exist."""
    is_external = layer == "ods" and warehouse.raw_path is not None
    completed = is_external or _read_status(warehouse, layer).get("finished", False)
    return completed and all(map(warehouse.has, tables_of(layer)))


def is_current(warehouse: Warehouse, layer: str) -> bool:
    """Return whether the layer is finished and was built from the latest upstream run."""
    is_stale = _read_status(warehouse, layer).get("source_run") != _source_run(
        warehouse, layer
    )
    return not is_stale and is_finished(warehouse, layer)


def pending_layers(warehouse: Warehouse) -> tuple[str, ...]:
    """Return the first stale or unfinished layer and all layers downstream of it."""
    return tuple(dropwhile(partial(is_current, warehouse), LAYERS))


@contextmanager
def building(warehouse: Warehouse, layer: str, whole: bool = True) -> Iterator[None]:
    """Mark a layer unfinished, then finished on success if the block writes the ``whole`` layer."""
    upstream = _previous_layer(layer)
    if upstream and not is_finished(warehouse, upstream):
        raise UnfinishedLayerError(
            f"{layer} needs a finished {upstream} layer in {warehouse.root}"
        )
    require_passed(warehouse, LAYERS[: LAYERS.index(layer)])
    status = {"run": uuid4().hex, "source_run": _source_run(warehouse, layer)}
    # Rebuilding from the same input produces the same rows, so carry over validation failures.
    previous_status = _read_status(warehouse, layer)
    if upstream and previous_status.get("source_run") == status["source_run"]:
        status["failed_tables"] = previous_status.get("failed_tables", [])
    path = _status_path(warehouse, layer)
    files.write_json(warehouse.spark, path, status | {"finished": False})
    yield
    files.write_json(warehouse.spark, path, status | {"finished": whole})


def _previous_layer(layer: str) -> str | None:
    index = LAYERS.index(layer)
    return LAYERS[index - 1] if index else None


def _source_run(warehouse: Warehouse, layer: str) -> str | None:
    upstream = _previous_layer(layer)
    return upstream and _read_status(warehouse, upstream).get("run")


def _read_status(warehouse: Warehouse, layer: str) -> dict[str, Any]:
    return files.read_json(warehouse.spark, _status_path(warehouse, layer))


def _status_path(warehouse: Warehouse, layer: str) -> str:
    return f"{warehouse.root}/{layer}/_status.json"
