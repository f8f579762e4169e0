"""Base class and helpers for streaming jobs: output paths, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse import schemas
from tillhouse.sources.tables import Table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Late data is never dropped, so the state grows large. Unless the session configures a provider,
# use RocksDB to keep state on disk, checkpoint only each batch's changelog, and hold both sides of
# a join in one instance.
STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamingJob(ABC):
    """One or more streaming queries that maintain the tables under ``root``.

    Checkpoints are stored next to the tables, and every sink is idempotent. Restarting a job with
    the same ``root`` therefore neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers for ``stream``, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with the trigger interval ``every``, such as "5 minutes".

        Without an interval, the queries process all available data and stop. The number of state
        ``partitions`` defaults to the session's shuffle partition count and can't be changed after
        the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = (
            {} if self.spark.conf.get(_STATE_STORE, None) else dict(STATE_SETTINGS)
        )
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writers = self.writers(stream)
        with _override_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/_progress/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> None:
        """Start the queries and await their termination. If one fails, stop the others."""
        queries = self.start(stream, every, partitions)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def table(
        self, name: str, schema: schemas.Columns, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Define a table under the job's root directory."""
        return Table(self.spark, f"{self.root}/{name}.parquet", schema, partition_by)


def append_stream(table: Table, df: DataFrame) -> DataStreamWriter:
    """Build a writer that appends to ``table``. The file sink's log ensures exactly-once output."""
    return (
        df.select(*table.columns)
        .writeStream.format("parquet")
        .option("path", table.path)
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings it was started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
