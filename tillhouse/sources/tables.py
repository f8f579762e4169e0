"""Snappy-compressed Parquet tables that support full and partition-level overwrites."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from tillhouse import schemas
from tillhouse.session import preferring
from tillhouse.sources import files

# Values of a table's leading partition columns, such as (2024, 12) for a year and month.
Partition = Sequence[int | str | None]

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

BUCKETS_SETTING = "spark.tillhouse.buckets"

# Sorting or aggregating invoice lines takes about 20x their compressed size in memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
}

# Parquet falls back to plain encoding once a column's dictionary is full. The 1 MB default holds
# only about 30,000 descriptions, so storage per row would grow with the product catalogue.
_PARQUET_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(16 << 20)}


class VerificationError(RuntimeError):
    """Raised when a job's stored output fails verification."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    columns: schemas.Columns
    partition_by: tuple[str, ...] = ()
    rebalanced: bool = field(default=True, compare=False)

    @property
    def in_place(self) -> "Table":
        """The same table, written without a shuffle: one file per task and output partition.

        Use this for bulk loads, or for data that is already clustered by the partition columns.
        """
        return replace(self, rebalanced=False)

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of the others.

        Return an empty DataFrame if the table doesn't exist yet.
        """
        paths = [self.path] if partitions is None else map(self.folder, partitions)
        existing = [path for path in paths if files.exists(self.spark, path)]
        if not existing:
            return self._no_rows()
        reader = self.spark.read.schema(schemas.ddl(self.columns))
        if not self.partition_by:
            return reader.parquet(*existing)
        return (
            reader.option("basePath", self.path)
            .parquet(*existing)
            .selectExpr(*self.columns)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table and discard any pending update."""
        self._write(df, "overwrite", partitionOverwriteMode="static")
        if files.exists(self.spark, self._journal):
            files.write_json(self.spark, self._journal, {"pending": False})

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        In addition, any of ``partitions`` that receive no rows are truncated.
        """
        old_files = {
            path: next(files.list_visible_names(self.spark, path), None)
            for path in map(self.folder, partitions)
        }
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        for path, file_name in old_files.items():
            if file_name and files.exists(self.spark, f"{path}/{file_name}"):
                self._no_rows().drop(*self.partition_by).write.parquet(
                    path, mode="overwrite"
                )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. Not atomic: an interrupted job may leave a partial write."""
        self._write(df, "append")

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Rewrite the table, or only ``partitions``, by applying ``transform`` to its rows.

        The new rows are staged next to the table before any existing data is overwritten. If the
        job is interrupted while committing them, the next update completes that commit first. An
        idempotent ``transform`` can therefore be retried at any point.
        """
        self.finish_update()
        self._staged.overwrite(transform(self.read(partitions)))
        scope = None if partitions is None else list(partitions)
        files.write_json(
            self.spark, self._journal, {"pending": True, "partitions": scope}
        )
        self.finish_update()

    def finish_update(self) -> None:
        """Commit the pending update, if any, by copying its staged rows into the table."""
        journal = files.read_json(self.spark, self._journal)
        if not journal.get("pending"):
            return
        if journal["partitions"] is None:
            self.overwrite(self._staged.read())
        else:
            self.overwrite_partitions(self._staged.read(), journal["partitions"])
            files.write_json(self.spark, self._journal, {"pending": False})

    def clear_staged(self) -> None:
        """Commit any pending update, then truncate the staging table."""
        self.finish_update()
        if self._staged.exists():
            self._staged.overwrite(self._no_rows())

    def folder(self, partition: Partition) -> str:
        """Return the directory path of a partition."""
        segments = (
            f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
            for name, value in zip(self.partition_by, partition)
        )
        return "/".join((self.path, *segments))

    @property
    def _staged(self) -> "Table":
        parent, _, name = self.path.rpartition("/")
        return replace(self, path=f"{parent}/_staged/{name}", partition_by=())

    @property
    def _journal(self) -> str:
        return f"{self._staged.path}.json"

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = df.selectExpr(*self.columns)
        if self.partition_by and self.rebalanced:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.options(
            **options, **_PARQUET_DICTIONARY_OPTIONS, compression="snappy"
        )
        with preferring(
            df.sparkSession, {} if self.rebalanced else PARTITION_SIZE_SETTINGS
        ):
            writer.parquet(self.path, mode, list(self.partition_by) or None)

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], schemas.ddl(self.columns)).limit(0)


def get_bucket_count(table: Table) -> int:
    """Return the table's hash bucket count, persisted from ``BUCKETS_SETTING`` on first use."""
    path = f"{table.path}.buckets.json"
    if not (metadata := files.read_json(table.spark, path)):
        metadata = {"buckets": int(table.spark.conf.get(BUCKETS_SETTING, "1"))}
        files.write_json(table.spark, path, metadata)
    return metadata["buckets"]


def checksum(columns: Iterable[str]) -> Column:
    """Return an aggregate expression that sums row hashes into an order-independent checksum."""
    # xxhash64 skips nulls, so the flags are needed to detect a value swapped with an adjacent null.
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return F.sum(xxhash64(*hash_inputs).cast("decimal(20,0)"))
