"""Live revenue monitors that accept arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import schemas
from tillhouse.functions import dates, money
from tillhouse.operators.relational import (
    revenue_order,
    join_null_safe,
    top_per_group,
    upsert,
)
from tillhouse.operators.summaries import CUSTOMER_KEY
from tillhouse.session import cached
from tillhouse.sources.tables import Table
from tillhouse.streaming.job import StreamingJob, append_stream
from tillhouse.streaming.messages import get_valid_dated_sales, deduplicate_messages

_REVENUE_SCHEMA = {"line_count": "bigint", "total_amount": schemas.TOTAL}
_LATE_LINE_SCHEMA = schemas.FEED_MESSAGE | {"amount": schemas.AMOUNT}
_PRODUCT_TOTALS_SCHEMA = {
    "stock_code": "string",
    "total_amount": schemas.TOTAL,
    "total_quantity": "bigint",
}


class HourlyRevenue(StreamingJob):
    """Aggregate revenue by hourly tumbling window and country, reporting late lines separately.

    Lateness is the delay between a line's invoice time and when it was first sent. Unlike a
    watermark, it depends only on the message, so batch size and arrival order don't affect results.
    """

    def __init__(
        self, spark: SparkSession, root: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, root)
        self.late_after_hours = late_after_hours
        key_schema = {"window_start": "timestamp_ntz", "country": "string"}
        late_totals_schema = {"late_lines": "bigint", "late_amount": schemas.TOTAL}
        self.hours = self.table(
            "hourly_revenue", key_schema | _REVENUE_SCHEMA | late_totals_schema
        )
        self.late_lines = self.table("late_lines", _LATE_LINE_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = get_valid_dated_sales(stream)
        is_late = expr(
            f"sent_at - invoice_date > INTERVAL {self.late_after_hours:d} HOURS"
        )
        hourly_totals = (
            deduplicate_messages(sales, "sent_at", "invoice_date", "country", "amount")
            .groupBy(window("invoice_date", "1 hour"), "country")
            .agg(
                count_if(~is_late).alias("line_count"),
                money.total("amount", where=~is_late).alias("total_amount"),
                count_if(is_late).alias("late_lines"),
                money.total("amount", where=is_late).alias("late_amount"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return {
            "hours": _overwrite_each_batch(self.hours, hourly_totals),
            "late_lines": append_stream(
                self.late_lines,
                deduplicate_messages(sales.filter(is_late), *_LATE_LINE_SCHEMA),
            ),
        }

    def result(self) -> DataFrame:
        return self.hours.read()


class SegmentRevenue(StreamingJob):
    """Aggregate daily revenue by ``user_segment``, joining ``segments`` on customer and country.

    Lines without a customer are labelled "anonymous", and unmatched customers "unsegmented".
    """

    def __init__(self, spark: SparkSession, root: str, segments: DataFrame) -> None:
        super().__init__(spark, root)
        self.segments = segments.select(*CUSTOMER_KEY, "user_segment")
        schema = {
            "order_date": "date",
            "user_segment": "string",
            **_REVENUE_SCHEMA,
            "batch": "bigint",
        }
        self.totals = self.table("segment_revenue", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = deduplicate_messages(
            get_valid_dated_sales(stream), "order_date", *CUSTOMER_KEY, "amount"
        )
        return {"segments": sales.writeStream.foreachBatch(self._attribute)}

    def result(self) -> DataFrame:
        return self._by_segment(self.totals.read())

    def _attribute(self, sales: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the segment totals.

        The batch's rows are stored separately until the next batch, so a retry replaces them.
        Aggregating before the join avoids skew from high-volume customers, which a stream-static
        join can't do.
        """
        customers = sales.groupBy("order_date", *CUSTOMER_KEY).agg(
            F.count("*").alias("line_count"),
            money.total("amount").alias("total_amount"),
        )
        fallback = when(isnull("customer_id"), "anonymous").otherwise("unsegmented")
        enriched = join_null_safe(
            customers, self.segments, CUSTOMER_KEY, "left"
        ).withColumn("user_segment", coalesce("user_segment", fallback))
        new_totals = self._by_segment(enriched).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )

        def merge_totals(existing: DataFrame) -> DataFrame:
            previous_totals = self._by_segment(existing.filter(col("batch") < batch_id))
            return new_totals.union(
                previous_totals.withColumn("batch", lit(batch_id - 1))
            )

        self.totals.update(merge_totals)

    @staticmethod
    def _by_segment(df: DataFrame) -> DataFrame:
        return df.groupBy("order_date", "user_segment").agg(
            F.sum("line_count").alias("line_count"),
            money.total("total_amount").alias("total_amount"),
        )


class TrendingProducts(StreamingJob):
    """Rank the top ``count`` products by revenue in each sliding window of ``days`` calendar days.

    The state holds one total per day and product rather than per window. After each micro-batch,
    only the windows that contain an updated day are re-ranked.
    """

    def __init__(
        self, spark: SparkSession, root: str, days: int = 7, count: int = 20
    ) -> None:
        super().__init__(spark, root)
        self.days = days
        self.count = count
        daily_schema = {"order_date": "date", **_PRODUCT_TOTALS_SCHEMA, **schemas.MONTH}
        ranking_schema = {
            "window_start": "date",
            "rank": "int",
            **_PRODUCT_TOTALS_SCHEMA,
        }
        self.daily = self.table(
            "daily_products", daily_schema, partition_by=tuple(schemas.MONTH)
        )
        self.ranking = self.table("trending_products", ranking_schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = get_valid_dated_sales(stream).filter(isnotnull("stock_code"))
        totals = (
            deduplicate_messages(
                sales, "order_date", "stock_code", "amount", "quantity"
            )
            .groupBy("order_date", "stock_code")
            .agg(*self._totals("amount", "quantity"))
            .withColumns(dates.month_fields("order_date"))
        )
        return {
            "products": totals.writeStream.outputMode("update").foreachBatch(self._rank)
        }

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _rank(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            days = {row[0] for row in updates.select("order_date").distinct().collect()}
            keys = ["order_date", "stock_code"]
            self.daily.update(
                lambda df: upsert(df, updates, keys), dates.distinct_months(days)
            )

        offsets = [timedelta(offset) for offset in range(self.days)]
        window_starts = {day - offset for day in days for offset in offsets}
        window_dates = {start + offset for start in window_starts for offset in offsets}
        is_affected = dates.is_in_dates("window_start", window_starts)
        start_dates = sequence(date_sub("order_date", self.days - 1), "order_date")
        # Repartition before exploding into windows to shuffle only one row per product and day.
        totals = (
            self.daily.read(dates.distinct_months(window_dates))
            .filter(dates.is_in_dates("order_date", window_dates))
            .repartition("stock_code")
            .withColumn("window_start", explode(start_dates))
            .filter(is_affected)
            .groupBy("window_start", "stock_code")
            .agg(*self._totals("total_amount", "total_quantity"))
        )
        top_n = top_per_group(
            totals, ["window_start"], revenue_order("stock_code"), self.count
        )
        self.ranking.update(lambda df: df.filter(~is_affected).unionByName(top_n))

    @staticmethod
    def _totals(amount: str, quantity: str) -> list[Column]:
        return [
            money.total(amount).alias("total_amount"),
            F.sum(quantity).alias("total_quantity"),
        ]


def _overwrite_each_batch(table: Table, totals: DataFrame) -> DataStreamWriter:
    """Build a complete-mode writer that overwrites ``table`` after each micro-batch.

    Intended for aggregates whose size doesn't grow with sales volume.
    """
    writer = totals.writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _: table.overwrite(batch_df))
