"""Incremental deduplication state, partitioned so that a batch rewrites only what it changes.

The store holds the winner (the highest-ranked row so far) for each line key. The invoice time is
part of the key, so duplicates always share the same day and invoice hash bucket. Invalid winners
are retained too, since they suppress lower-ranked duplicates that arrive later.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, to_date, when

from tillhouse import schemas
from tillhouse.functions import dates
from tillhouse.operators.cleaning import (
    LINE_KEY,
    deduplicate,
    select_sales,
    dedup_order,
)
from tillhouse.operators.relational import join_null_safe
from tillhouse.operators.skew import semi_join
from tillhouse.session import cached
from tillhouse.sources import files
from tillhouse.sources.tables import Partition, Table, get_bucket_count

PARTITION_SCHEMA = {"day": "date", "bucket": "int"}


@dataclass(frozen=True)
class ChangeSet:
    """The partitions (``folders``) in which a batch changed a winner, and their ``rows``.

    A row's ``sign`` is 1 for a new winner, -1 for the row it replaced, and 0 if unchanged.
    """

    folders: list[Partition]
    rows: DataFrame

    @property
    def days(self) -> set[str | None]:
        """The changed days. None represents lines with a null invoice date."""
        return {day for day, _ in self.folders}

    @property
    def winners(self) -> DataFrame:
        """All current rows in the changed partitions."""
        return self.rows.filter("sign >= 0")

    @property
    def signed_sales(self) -> DataFrame:
        """The sales inserted or retracted by the batch."""
        return select_sales(self.rows.filter("sign != 0"))


class DeduplicationStore:
    """Stores winners under ``root``, also deduplicating against a static ``history`` if present."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        columns = schemas.LINE | PARTITION_SCHEMA
        month_cols = tuple(schemas.MONTH)
        self.table = Table(
            spark, f"{root}/winners.parquet", columns, tuple(PARTITION_SCHEMA)
        )
        self.history = Table(
            spark, f"{root}/history.parquet", schemas.LINE | schemas.MONTH, month_cols
        )
        self._contest = Table(
            spark, f"{root}/_staged/contest.parquet", columns | {"sign": "int"}
        )
        self._journal = f"{self._contest.path}.json"

    def take_in(self, lines: DataFrame, batch_id: int) -> ChangeSet:
        """Upsert a batch, overwriting only the partitions that have new winners.

        Changes are staged before any winner is replaced, so retrying a batch returns the same
        change set regardless of where an earlier attempt stopped.
        """
        journal = files.read_json(self.spark, self._journal)
        if journal.get("batch") != batch_id:
            with cached(
                self._filed(deduplicate(lines.select(*schemas.LINE)))
            ) as incoming_df:
                self._contest.overwrite(self._compete(incoming_df))
            journal = {
                "batch": batch_id,
                "folders": _collect_partitions(self._changed_folders()),
            }
            files.write_json(self.spark, self._journal, journal)

        # Safe to broadcast: the partition count is bounded by the number of days and buckets.
        changed_partitions_df = broadcast(self._changed_folders())
        staged_df = join_null_safe(
            self._contest.read(), changed_partitions_df, list(PARTITION_SCHEMA), "semi"
        )
        change_set = ChangeSet(journal["folders"], staged_df)
        self.table.overwrite_partitions(change_set.winners)
        return change_set

    def _compete(self, incoming_df: DataFrame) -> DataFrame:
        partitions = _collect_partitions(incoming_df)
        existing_df = self.table.read(partitions)
        if self.history.exists():
            days = {day for day, _ in partitions}
            history_df = self._filed(
                self.history.read(dates.distinct_months(days)).select(*schemas.LINE)
            )
            history_df = semi_join(
                history_df.filter(dates.is_in_dates("day", days)), incoming_df, LINE_KEY
            )
            existing_df = deduplicate(existing_df.unionByName(history_df))

        is_new = col("is_new")
        candidates_df = existing_df.withColumn("is_new", lit(False))
        candidates_df = candidates_df.unionByName(
            incoming_df.withColumn("is_new", lit(True))
        )
        window = Window.partitionBy(*LINE_KEY).orderBy(
            *dedup_order(candidates_df), is_new
        )
        return (
            candidates_df.withColumn("wins", row_number().over(window) == 1)
            .filter("wins OR NOT is_new")
            .withColumn("sign", when(is_new, 1).when(col("wins"), 0).otherwise(-1))
        )

    def _filed(self, lines: DataFrame) -> DataFrame:
        bucket = pmod(F.hash("invoice_no"), get_bucket_count(self.table))
        return lines.withColumns({"day": to_date("invoice_date"), "bucket": bucket})

    def _changed_folders(self) -> DataFrame:
        return (
            self._contest.read().filter("sign > 0").select(*PARTITION_SCHEMA).distinct()
        )


def _collect_partitions(df: DataFrame) -> list[Partition]:
    return [
        tuple(row)
        for row in df.selectExpr("string(day)", "bucket").distinct().collect()
    ]
