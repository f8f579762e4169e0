"""Run a module's slow test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def start_cases(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test using the requesting fixture."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            item.nodeid: pool.submit(check, **item.callspec.params)
            for item in request.session.items
            if item.path == request.path and request.fixturename in item.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)
