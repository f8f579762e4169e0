"""Warehouse tables maintained incrementally from the feed, matching a nightly build's results.

A later message can supersede the row for a line key and so retract an earlier sale, which streaming
aggregations can't express. Each micro-batch is therefore merged into a ``DeduplicationStore``, and
the resulting changes are applied to the tables.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import schemas
from tillhouse.functions import dates
from tillhouse.operators.cleaning import select_returns, select_sales
from tillhouse.operators.summaries import CUSTOMER_KEY, summarise_days
from tillhouse.plans.tallies import CustomerAggregates
from tillhouse.session import run_concurrently
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.winners import PARTITION_SCHEMA, ChangeSet, DeduplicationStore


class LiveTable(StreamingJob):
    """Base class for jobs whose tables are derived from rows deduplicated by line key."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.winners = DeduplicationStore(spark, root)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"merge": stream.writeStream.foreachBatch(self._take_in)}

    @abstractmethod
    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        """Apply a micro-batch's changes to the job's tables. Implementations must be idempotent."""

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.follow(self.winners.take_in(batch_df, batch_id), batch_id)


class LiveSales(LiveTable):
    """Incrementally maintain the cleaned sales and returns tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.sales = self.table(
            "dwd_retail_detail",
            schemas.SALE | PARTITION_SCHEMA,
            tuple(PARTITION_SCHEMA),
        )
        returns_schema = schemas.LINE | {"is_return": "int"} | PARTITION_SCHEMA
        self.returns = self.table(
            "dwd_return_detail", returns_schema, tuple(PARTITION_SCHEMA)
        )

    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        deduplicated = changes.winners
        partitions = changes.folders
        run_concurrently(
            self.spark,
            [
                lambda: self.sales.overwrite_partitions(
                    select_sales(deduplicated), partitions
                ),
                lambda: self.returns.overwrite_partitions(select_returns(deduplicated)),
            ],
        )

    def result(self) -> DataFrame:
        return self.sales.read().select(*schemas.SALE)


class LiveDailySummary(LiveTable):
    """Incrementally maintain the daily summary, including arbitrarily late data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.days = self.table("dws_daily", schemas.DAILY_SUMMARY)

    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        deduplicated = self.winners.table.read([(day,) for day in changes.days])
        updates = summarise_days(select_sales(deduplicated))
        is_affected = dates.is_in_dates("order_date", changes.days)
        self.days.update(
            lambda existing: existing.filter(~is_affected).unionByName(updates)
        )

    def result(self) -> DataFrame:
        return self.days.read()


class LiveCustomers(LiveTable):
    """Maintain the customer summary and report recency, frequency and monetary value (RFM)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.customers = self.table("dws_user", schemas.CUSTOMER_SUMMARY)
        self.tallies = CustomerAggregates(self.customers, root)

    def follow(self, changes: ChangeSet, batch_id: int) -> None:
        self.tallies.apply(changes.signed_sales, f"batch-{batch_id}")

    def result(self) -> DataFrame:
        return (
            self.customers.read()
            .withColumnsRenamed(
                {"recency_days": "r", "total_orders": "f", "total_amount": "m"}
            )
            .select(*CUSTOMER_KEY, "last_order_date", "r", "f", "m")
        )
