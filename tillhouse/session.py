"""SparkSession setup for the CLI, and helpers for jobs that share a session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings save time or disk space and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Number of active ``preferring`` blocks using each (session, config key) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session with recommended settings. ``spark-submit`` sets master and resources."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=options).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in the order of ``actions``. A failure is raised only after all actions
    have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, leaving any existing cache intact."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping keys explicitly set on the session.

    Concurrent jobs in the same session also see these settings, so they must not affect results.
    """
    with _ref_counts_lock:
        managed_keys = [
            k
            for k in settings
            if _ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
