"""Append deliveries to a raw archive and compact the resulting small files."""

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    to_date,
    unix_date,
)

from tillhouse import schemas
from tillhouse.functions import dates
from tillhouse.sources import files
from tillhouse.sources.tables import Partition, Table, VerificationError, checksum

ROWS_PER_FILE = 250_000


class RawArchive:
    """Raw invoice lines stored at ``path``, partitioned by invoice year and month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = Table(
            spark, path, schemas.RAW_LINE | schemas.MONTH, tuple(schemas.MONTH)
        )
        parent_dir, _, name = path.rstrip("/").rpartition("/")
        self._merged = replace(self.table, path=f"{parent_dir}/_staged/merged-{name}")
        self._journal = f"{self._merged.path}.json"

    def append_deliveries(
        self, feed: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Append all messages in one job, writing separate files for each ``sent_at`` date."""
        self.finish_compaction()
        lines = schemas.with_missing_sender_fields(feed).withColumns(
            dates.month_fields()
        )
        sent_date_key = array(unix_date(to_date("sent_at")))
        row_counts = {
            tuple(day): count
            for day, count in feed.groupBy(sent_date_key).count().collect()
        }
        self._write(
            self.table,
            _repartition_for_files(lines, sent_date_key, row_counts, rows_per_file),
            "append",
        )

    def file_counts(self) -> dict[Partition, int]:
        """Return the number of data files in each non-empty month partition."""
        return {month: self._file_count(month) for month in self._row_counts()}

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[Partition]:
        """Compact and return the partitions that have more files than their row count requires.

        Compacted files are staged and verified against the originals by row count and checksum
        before any file is replaced. An interrupted compaction is completed first.
        """
        self.finish_compaction()
        row_counts = {
            month: count
            for month, count in self._row_counts().items()
            if self._file_count(month) > math.ceil(count / rows_per_file)
        }
        if row_counts:
            expected_summary = self._summary(self.table, row_counts)
            self._copy(
                self.table, self._merged, row_counts, rows_per_file, expected_summary
            )
            plan = {
                "sizes": list(row_counts.items()),
                "rows_per_file": rows_per_file,
                "rows": expected_summary,
            }
            files.write_json(self.spark, self._journal, plan)
            self.finish_compaction()
        return list(row_counts)

    def finish_compaction(self) -> None:
        """Commit the verified staging files of a pending compaction, if there is one."""
        if plan := files.read_json(self.spark, self._journal):
            row_counts = {tuple(month): count for month, count in plan["sizes"]}
            self._copy(
                self._merged,
                self.table,
                row_counts,
                plan["rows_per_file"],
                plan["rows"],
            )
            files.write_json(self.spark, self._journal, {})
            self._merged.overwrite(self._merged.read([]))

    def _copy(
        self,
        source: Table,
        target: Table,
        row_counts: Mapping[Partition, int],
        rows_per_file: int,
        expected_summary: str,
    ) -> None:
        df = _repartition_for_files(
            source.read(row_counts), array(*schemas.MONTH), row_counts, rows_per_file
        )
        self._write(target, df, "overwrite")
        if self._summary(target, row_counts) != expected_summary:
            raise VerificationError(
                f"The rows in {target.path} differ from those in {source.path}"
            )

    def _row_counts(self) -> dict[Partition, int]:
        monthly_counts = self.table.read().groupBy(*schemas.MONTH).count()
        return {(year, month): count for year, month, count in monthly_counts.collect()}

    def _file_count(self, month: Partition) -> int:
        names = list(files.list_visible_names(self.spark, self.table.folder(month)))
        if any("=" in name for name in names):
            raise ValueError(
                f"{self.table.path} has folders below its months, which would be lost"
            )
        return len(names)

    @staticmethod
    def _summary(table: Table, months: Mapping[Partition, int]) -> str:
        count, checksum_value = (
            table.read(months).agg(F.count("*"), checksum(table.columns)).first()
        )
        return f"{count} rows with checksum {checksum_value}"

    @staticmethod
    def _write(table: Table, df: DataFrame, mode: str) -> None:
        """Write ``df`` without repartitioning, producing one file per Spark partition and month."""
        writer = (
            df.select(*table.columns).write.mode(mode).partitionBy(*table.partition_by)
        )
        options = {"partitionOverwriteMode": "dynamic", "maxRecordsPerFile": 0}
        writer.options(**options).parquet(table.path, compression="snappy")


def _repartition_for_files(
    df: DataFrame,
    group_key: Column,
    row_counts: Mapping[tuple, int],
    rows_per_file: int,
) -> DataFrame:
    """Allocate partitions to each group by row count and distribute its rows evenly across them.

    Rows are hashed by scan position rather than by value, so duplicates are distributed too.
    """
    partition_ranges, num_partitions = {}, 0
    for key, count in row_counts.items():
        partition_ranges[key] = [num_partitions, math.ceil(count / rows_per_file)]
        num_partitions = sum(partition_ranges[key])
    if not partition_ranges:
        return df
    partition_range = lookup_by_group(group_key, partition_ranges, "array<int>")
    partition_id = partition_range[0] + pmod(
        F.hash(monotonically_increasing_id()), partition_range[1]
    )
    return df.withColumn("_file", partition_id).repartitionById(num_partitions, "_file")


def lookup_by_group(
    group_key: Column, mapping: Mapping[tuple, object], sql_type: str
) -> Column:
    """Look up an integer array key, such as a year and month, in a small Python mapping."""
    keys = lit([list(key) for key in mapping]).cast("array<array<int>>")
    return map_from_arrays(
        keys, lit(list(mapping.values())).cast(f"array<{sql_type}>")
    )[group_key]
