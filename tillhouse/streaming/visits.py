"""Incremental sessionization of customer orders from the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators import visits
from tillhouse.session import cached, run_concurrently
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.messages import get_valid_dated_sales, deduplicate_messages

_DAY_SCHEMA = {"day": "date"}


class OrderSessions(StreamingJob):
    """Group each customer's orders into sessions, which arbitrarily late lines can still merge.

    Spark's session windows are final once the watermark passes and can't count distinct invoices.
    Instead, activity is partitioned by day, and each micro-batch recomputes only the affected days.
    A session within the inactivity gap of midnight may extend into an adjacent day. Activity for
    these few sessions is stored in ``overnight`` and sessionized when the result is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_minutes: int = visits.SESSION_GAP_MINUTES,
    ) -> None:
        super().__init__(spark, root)
        self.max_pause = gap_minutes
        self.activity = self.table(
            "activity",
            visits.ACTIVITY_SCHEMA | {"batch": "int"} | _DAY_SCHEMA,
            ("day",),
        )
        self.overnight = self.table(
            "overnight", visits.ACTIVITY_SCHEMA | _DAY_SCHEMA, ("day",)
        )
        self.visits = self.table(
            "visits", visits.SESSION_SCHEMA | _DAY_SCHEMA, ("day",)
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = get_valid_dated_sales(stream).filter(isnotnull("customer_id"))
        sales = deduplicate_messages(
            sales, "customer_id", "invoice_date", "invoice_no", "amount"
        )
        return {"visits": sales.writeStream.foreachBatch(self._take_in)}

    def result(self) -> DataFrame:
        overnight_sessions = visits.visits(self.overnight.read(), self.max_pause)
        return (
            self.visits.read()
            .select(*visits.SESSION_SCHEMA)
            .unionByName(overnight_sessions)
        )

    def _take_in(self, sales: DataFrame, batch_id: int) -> None:
        extra_columns = {"batch": lit(batch_id), "day": to_date("invoice_date")}
        with cached(visits.activity(sales).withColumns(extra_columns)) as updates:
            days = updates.selectExpr("string(day)").distinct().collect()
            is_other_batch = col("batch") != batch_id
            self.activity.update(
                lambda df: df.filter(is_other_batch).unionByName(updates), days
            )

        sessionized = visits.with_session_start(
            self.activity.read(days), self.max_pause, ["day"]
        )
        sessions = visits.summarise_sessions(sessionized).withColumn(
            "day", to_date("session_start")
        )
        with cached(sessions):
            intraday, near_midnight = (
                sessions.filter(self._near_midnight() == b) for b in (False, True)
            )
            overnight = sessionized.join(
                near_midnight, ["customer_id", "session_start"], "semi"
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.visits.overwrite_partitions(intraday, days),
                    lambda: self.overnight.overwrite_partitions(overnight),
                ],
            )

    def _near_midnight(self) -> Column:
        gap = f"INTERVAL {self.max_pause:d} MINUTES"
        return expr(f"date(session_start - {gap}) != date(session_end + {gap})")
