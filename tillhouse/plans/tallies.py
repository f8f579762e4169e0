"""Incrementally maintain the customer summary from added and retracted sales, without a full scan.

Distinct counts are not additive, so a line count is stored for each of a customer's days, invoices
and products. A value contributes to the distinct count as long as it has at least one line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillhouse import schemas
from tillhouse.functions import money
from tillhouse.operators.skew import apply_by_key, join_lookup
from tillhouse.operators.summaries import CUSTOMER_KEY, with_recency
from tillhouse.session import cached
from tillhouse.sources import files
from tillhouse.sources.tables import Partition, Table, get_bucket_count

# Sales columns required to compute the aggregates.
INPUT_COLUMNS = (
    *CUSTOMER_KEY,
    "order_date",
    "invoice_no",
    "stock_code",
    "quantity",
    "amount",
)

_KEY_SCHEMA = {
    "customer_id": "bigint",
    "country": "string",
    "kind": "string",
    "value": "string",
}
_MEASURE_SCHEMA = {"lines": "bigint", "quantity": "bigint", "amount": schemas.TOTAL}
_ANONYMOUS_BUCKET = (None,)

# Changes are appended as deltas and compacted once this many have accumulated.
MAX_APPENDED_CHANGES = 16


class CustomerAggregates:
    """Partial aggregates for a customer ``summary``, bucketed by customer under ``base_dir``."""

    def __init__(self, summary: Table, base_dir: str) -> None:
        self.summary = summary
        columns = _KEY_SCHEMA | _MEASURE_SCHEMA | {"change": "string", "bucket": "int"}
        self.table = Table(
            summary.spark, f"{base_dir}/customer_tallies.parquet", columns, ("bucket",)
        )

    @property
    def version(self) -> str:
        """The ID of the most recently started change, or the version set by the last ``reset``."""
        return files.read_json(self.table.spark, f"{self.table.path}.json").get(
            "version", ""
        )

    @version.setter
    def version(self, value: str) -> None:
        files.write_json(
            self.table.spark, f"{self.table.path}.json", {"version": value}
        )

    def reset(self, sales: DataFrame, version: str = "") -> None:
        """Rebuild the aggregates from all stored ``sales``."""
        aggregates_df = self._by_customer(
            sales, lambda df: self._tally(df.withColumn("sign", lit(1)))
        )
        self.version = ""
        self.table.in_place.overwrite(
            aggregates_df.withColumn("change", lit(None).cast("string"))
        )
        self.version = version

    def full_summary(self) -> DataFrame:
        """Compute the summary for all customers using only the stored aggregates."""
        aggregates_df = self.table.read()
        if not aggregates_df.filter(isnotnull("change")).isEmpty():
            aggregates_df = self._by_customer(aggregates_df, _merge_aggregates)
        return self._with_recency(_totals(aggregates_df))

    def apply(self, signed_sales: DataFrame, change_id: str) -> None:
        """Add sales with a ``sign`` of 1, retract those with -1, and upsert the affected customers.

        Only those customers' buckets are read, and they are rewritten only on compaction. Rows for
        the latest ``change_id`` are kept separate, so reapplying it replaces them.
        """
        self.version = change_id
        with cached(self._tally(signed_sales)) as delta_df:
            buckets = delta_df.select("bucket").distinct().collect()
            self._add(delta_df.withColumn("change", lit(change_id)), change_id, buckets)
            affected_ids = delta_df.select("customer_id").distinct()
            affected_df = join_lookup(
                self.table.read(buckets), affected_ids, ["customer_id"], "value", "semi"
            )
            affected_df = self._by_customer(affected_df, _merge_aggregates)

            def upsert(existing_df: DataFrame) -> DataFrame:
                unaffected_df = existing_df.join(
                    affected_ids, "customer_id", "anti"
                ).drop("recency_days")
                return self._with_recency(
                    unaffected_df.unionByName(_totals(affected_df))
                )

            self.summary.update(upsert)

    def _add(
        self, delta_df: DataFrame, change_id: str, buckets: list[Partition]
    ) -> None:
        def compact(existing_df: DataFrame) -> DataFrame:
            compacted_df = self._by_customer(
                existing_df.filter(~col("change").eqNullSafe(change_id)),
                _merge_aggregates,
            )
            return compacted_df.unionByName(delta_df, allowMissingColumns=True)

        self.table.finish_update()
        appended_changes = (
            self.table.read(buckets).select("change").dropna().distinct().collect()
        )
        if (change_id,) in appended_changes or len(
            appended_changes
        ) >= MAX_APPENDED_CHANGES:
            self.table.update(compact, buckets)
        else:
            self.table.append(delta_df)

    def _by_customer(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return apply_by_key(df, "customer_id", transform, get_bucket_count(self.table))

    def _tally(self, sales: DataFrame) -> DataFrame:
        """Aggregate signed sales for each of a customer's days, invoices and products.

        Anonymous sales are only needed for the latest order date, and get their own bucket.
        """
        num_buckets = get_bucket_count(self.table)
        stack_args = (
            "'day', string(order_date), 'invoice', invoice_no, 'product', stock_code"
        )
        unpivoted_df = sales.selectExpr(
            *CUSTOMER_KEY,
            f"stack(3, {stack_args}) AS (kind, value)",
            "sign AS lines",
            "sign * quantity AS quantity",
            "if(sign > 0, amount, -amount) AS amount",
            f"nvl2(customer_id, pmod(hash(customer_id), {num_buckets}), NULL) AS bucket",
        )
        return _merge_aggregates(
            unpivoted_df.filter("customer_id IS NOT NULL OR kind = 'day'")
        )

    def _with_recency(self, customers: DataFrame) -> DataFrame:
        anonymous_dates = _merge_aggregates(
            self.table.read([_ANONYMOUS_BUCKET])
        ).selectExpr("date(value)")
        order_dates = customers.select("last_order_date").union(anonymous_dates)
        return with_recency(
            customers, order_dates.agg(F.max("last_order_date")).scalar()
        )


def _merge_aggregates(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy(*_KEY_SCHEMA, "bucket")
        .agg(F.sum("lines"), F.sum("quantity"), money.total("amount"))
        .toDF(*_KEY_SCHEMA, "bucket", *_MEASURE_SCHEMA)
        .filter("lines != 0 OR quantity != 0 OR amount != 0")
    )


def _totals(tallies: DataFrame) -> DataFrame:
    """Roll up ``tallies`` by customer. Expects one row per customer and day, invoice or product."""

    def column_for_kind(kind: str, column: str = "value") -> Column:
        return when(col("kind") == kind, col(column))

    return (
        tallies.filter(isnotnull("customer_id"))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.min(column_for_kind("day").cast("date")).alias("first_order_date"),
            F.max(column_for_kind("day").cast("date")).alias("last_order_date"),
            count(column_for_kind("day")).alias("order_days"),
            count(column_for_kind("invoice")).alias("total_orders"),
            F.sum(column_for_kind("day", "quantity")).alias("total_quantity"),
            money.total(column_for_kind("day", "amount")).alias("total_amount"),
            count(column_for_kind("product")).alias("product_count"),
        )
        .withColumn("avg_order_amount", money.average("total_amount", "total_orders"))
    )
