"""A warehouse that incrementally ingests deliveries and corrections without a full rebuild.

The invoice timestamp is part of the line key, so duplicates always fall in the same month. All raw
rows are retained, partitioned by month and delivery, and the sales and returns of affected months
are recomputed from them. This makes each step idempotent and independent of delivery order: after
a failure, retry the delivery under the same name. In large months, unaffected sales are copied
instead of recomputed, and a full build shuffles only the lines that may have duplicates.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse import schemas
from tillhouse.functions import dates
from tillhouse.operators import summaries
from tillhouse.operators.cleaning import LINE_KEY, select_returns, select_sales
from tillhouse.operators.corrections import (
    deduplicate_with_corrections,
    mark_corrected,
    union_corrections,
)
from tillhouse.operators.skew import (
    key_bitmap,
    semi_join,
    is_broadcast_enabled,
    repeated_key_bitmap,
    filter_by_bitmap,
)
from tillhouse.plans import progress
from tillhouse.plans.tallies import CustomerAggregates
from tillhouse.plans.warehouse import Warehouse, layer_of, tables_of
from tillhouse.session import cached, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.tables import Partition, Table, checksum

_DELIVERY_PARTITION_COLUMNS = schemas.MONTH | {"delivery": "string"}

# Records the full build ID, the latest completed version, and the delivery in progress, if any.
# Only an incremental warehouse has this file.
_DELIVERY_JOURNAL = "ods/_delivery.json"

# Delivery name reserved for rows loaded by a full build.
HISTORY_DELIVERY = "history"

# Months with fewer sales are fully recomputed, which is cheap and yields one file per month.
MIN_COPIED_SALES = 50_000


class DeliveryNameError(ValueError):
    """Raised when a delivery name is malformed, reserved, or already used for different rows."""


@dataclass(frozen=True)
class Change:
    """The line keys, days and months affected by a ``delivery``. None represents a null date.

    ``content`` holds the row count and checksum, to distinguish a retry from a different delivery.
    """

    delivery: str
    content: str
    keys: DataFrame
    days: frozenset[str | None]
    months: frozenset[tuple[int | None, int | None]]

    @classmethod
    def of(cls, delivery: str, df: DataFrame) -> "Change":
        """Build a ``Change`` from ``df``. Only one row per day is collected to the driver."""
        by_day = df.groupBy(expr("string(date(invoice_date))"))
        daily_stats = by_day.agg(F.count("*"), checksum(df.columns)).collect()
        days, counts, checksums = zip(*daily_stats) if daily_stats else ((), (), ())
        fingerprint = f"{sum(counts)} rows with checksum {sum(map(int, checksums))}"
        keys = df.select(*LINE_KEY).distinct()
        return cls(
            delivery,
            fingerprint,
            keys,
            frozenset(days),
            frozenset(dates.distinct_months(days)),
        )


# Updates a summary after a change. Must be idempotent.
RefreshCallback = Callable[[Change], None]

# Splits existing rows into (potentially affected, unaffected).
AffectedRowSplitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


class IncrementalWarehouse(Warehouse):
    """A warehouse whose raw and detail tables are partitioned by year and month.

    Sales and returns have an extra ``corrected`` column. A full build is stored as the "history"
    delivery and replaces all earlier deliveries of invoice lines.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._journal = f"{root}/{_DELIVERY_JOURNAL}"
        if self.has("ods_retail") and not files.exists(spark, self._journal):
            raise FileExistsError(
                f"The warehouse in {root} wasn't built as an incremental one"
            )

    def table(self, name: str) -> Table:
        table = super().table(name)
        if layer_of(name) == "ods":
            return self._received(name, table.columns).in_place
        if layer_of(name) == "dwd":
            columns = {**table.columns, **schemas.MONTH, "corrected": "boolean"}
            table = replace(table, columns=columns, partition_by=tuple(schemas.MONTH))
        return table.in_place if name == "dwd_retail_detail" else table

    @property
    def corrections(self) -> Table:
        """All ingested corrections. They are reapplied whenever their month is recomputed."""
        return self._received("ods_corrections", schemas.CORRECTION)

    @property
    def tallies(self) -> CustomerAggregates:
        """Aggregates that let ``refresh_customers`` update distinct counts without a full scan."""
        return CustomerAggregates(self.table("dws_user"), f"{self.root}/dws")

    def store(self, name: str, df: DataFrame) -> None:
        if layer_of(name) == "ods":
            build_id = uuid4().hex
            files.write_json(
                self.spark, self._journal, {"build": build_id, "latest": build_id}
            )
            df = _filed(df, HISTORY_DELIVERY)
        super().store(name, df)

    def derive(self, name: str) -> DataFrame:
        if name == "dws_user":
            journal = files.read_json(self.spark, self._journal)
            version = "" if journal.get("unfinished") else journal.get("latest", "")
            self.tallies.reset(self.read("dwd_retail_detail"), version)
            return self.tallies.full_summary()
        return self._detail(name) if layer_of(name) == "dwd" else super().derive(name)

    def merge(
        self, lines: DataFrame, delivery: str, *callbacks: RefreshCallback
    ) -> Change:
        """Merge invoice lines into the stored sales and returns, then run the ``callbacks``.

        The ``delivery`` is committed only after all steps finish, after which a retry is a no-op.
        Reusing its name for different rows raises ``DeliveryNameError`` before anything is
        written. The sender fields are optional.
        """
        raw_table = self.table("ods_retail")
        return self._take_in(
            raw_table, schemas.with_missing_sender_fields(lines), delivery, callbacks
        )

    def correct(
        self, corrections: DataFrame, delivery: str, *callbacks: RefreshCallback
    ) -> Change:
        """Ingest corrections like ``merge``. The latest per line key overrides the raw rows."""
        return self._take_in(self.corrections, corrections, delivery, callbacks)

    def derive_months(
        self,
        months: Collection[Partition],
        split_affected: AffectedRowSplitter | None = None,
    ) -> None:
        """Recompute sales and returns for ``months`` from all their raw lines and corrections.

        If given, ``split_affected`` selects the existing rows that may have changed. Only their
        line keys are recomputed, and the remaining rows are copied unchanged.
        """

        def recompute_affected(name: str, existing_df: DataFrame) -> DataFrame:
            affected_df, unaffected_df = split_affected(existing_df)
            recomputed_df = self._detail(name, months, affected_df).hint(
                "rebalance", *schemas.MONTH
            )
            return unaffected_df.select(*existing_df.columns).unionByName(
                recomputed_df.select(*existing_df.columns)
            )

        def rewrite_partitions(name: str) -> None:
            if split_affected:
                self.table(name).in_place.update(
                    partial(recompute_affected, name), months
                )
            else:
                self.table(name).overwrite_partitions(
                    self._detail(name, months), months
                )
            self.publish(name)

        with progress.building(self, "dwd"):
            run_concurrently(
                self.spark,
                (partial(rewrite_partitions, name) for name in tables_of("dwd")),
            )

    def refresh_days(self, change: Change) -> None:
        """Upsert the affected days into ``dws_daily``, deleting days that no longer have sales."""
        if not self.has("dws_daily"):
            self.rebuild("dws_daily")
            return
        is_affected = dates.is_in_dates("order_date", change.days)
        sales = self.table("dwd_retail_detail").read(change.months).filter(is_affected)
        recomputed_df = summaries.summarise_days(sales)
        self.table("dws_daily").update(
            lambda df: df.filter(~is_affected).unionByName(recomputed_df)
        )
        self.publish("dws_daily")

    def refresh_days_and_trend(self, change: Change) -> None:
        """Run ``refresh_days``, then rebuild ``ads_monthly_trend``."""
        self.refresh_days(change)
        self.rebuild("ads_monthly_trend")

    def refresh_customers(self, change: Change) -> None:
        """Upsert the affected customers into ``dws_user`` and update recency for all customers.

        The affected keys are deduplicated with and without the delivery. The resulting delta
        includes customers whose lines were superseded, and is the same on retry. If an earlier
        delivery skipped this refresh, the summary is rebuilt instead.
        """
        journal = files.read_json(self.spark, self._journal)
        version = _change_version(journal, change)
        if not (
            self.has("dws_user")
            and self.tallies.version in {journal.get("latest"), version}
        ):
            self.rebuild("dws_user")
            return
        raw_df = self._rows_received(change.months).drop(
            "description", *schemas.SENDER_FIELDS
        )
        candidates_df = semi_join(raw_df, change.keys, LINE_KEY)
        previous_df = candidates_df.filter(col("delivery") != change.delivery)
        after_df, before_df = (
            select_sales(
                deduplicate_with_corrections(df.drop(*_DELIVERY_PARTITION_COLUMNS))
            )
            for df in (candidates_df, previous_df)
        )
        signed_sales = after_df.withColumn("sign", lit(1)).union(
            before_df.withColumn("sign", lit(-1))
        )
        with cached(candidates_df):
            self.tallies.apply(signed_sales, version)
        self.publish("dws_user")

    def _received(self, name: str, columns: schemas.Columns) -> Table:
        columns = {**columns, **_DELIVERY_PARTITION_COLUMNS}
        return Table(
            self.spark, self.path(name), columns, tuple(_DELIVERY_PARTITION_COLUMNS)
        )

    def _rows_received(self, months: Collection[Partition] | None) -> DataFrame:
        """Read the raw lines and corrections for ``months``, or for all months if None."""
        lines = self.table("ods_retail").read(months)
        corrections = (
            self.corrections.read(months) if self.corrections.exists() else None
        )
        return union_corrections(lines, corrections)

    def _detail(
        self,
        name: str,
        months: Collection[Partition] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        raw_df = self._rows_received(months).drop(*_DELIVERY_PARTITION_COLUMNS)
        if keys is not None:
            raw_df = semi_join(raw_df, keys, LINE_KEY)
        if name == "dwd_retail_detail":
            return _clean_received_sales(raw_df, by_month=keys is None)
        return select_returns(deduplicate_with_corrections(raw_df)).withColumns(
            dates.month_fields()
        )

    def _rebuild_one(self, name: str) -> None:
        """Rebuild a table. In large months, sales with a unique key skip the dedup shuffle."""
        row_counts = (
            _row_counts_by_month(self._rows_received(None))
            if name == "dwd_retail_detail"
            else {}
        )
        large_months = {
            month for month, count in row_counts.items() if count >= MIN_COPIED_SALES
        }
        if not large_months or not is_broadcast_enabled(
            raw_df := self._rows_received(large_months)
        ):
            super()._rebuild_one(name)
            return
        with cached(repeated_key_bitmap(raw_df, LINE_KEY)) as bitmap:
            small_months_df = self._rows_received(row_counts.keys() - large_months)
            candidates_df = filter_by_bitmap(raw_df, bitmap, LINE_KEY).unionByName(
                small_months_df
            )
            deduplicated_df = _clean_received_sales(
                candidates_df.drop(*_DELIVERY_PARTITION_COLUMNS)
            )
            unique_df = filter_by_bitmap(raw_df, bitmap, LINE_KEY, marked=False).drop(
                *_DELIVERY_PARTITION_COLUMNS
            )
            self.store(
                name,
                select_sales(mark_corrected(unique_df)).unionByName(deduplicated_df),
            )

    def _merge_months(self, change: Change) -> None:
        """Recompute a delivery's months, assuming all other deliveries are already merged.

        In large months, only lines that may share a key with it are shuffled and deduplicated.
        """
        sales_table = self.table("dwd_retail_detail")
        returns_table = self.table("dwd_return_detail")
        existing_df = sales_table.read(change.months)
        large_months = {
            month
            for month, count in _row_counts_by_month(existing_df).items()
            if count >= MIN_COPIED_SALES
        }
        if not large_months or not is_broadcast_enabled(existing_df):
            self.derive_months(change.months)
            return
        raw_df = self._rows_received(large_months)
        bitmap = key_bitmap(raw_df.filter(col("delivery") == change.delivery), LINE_KEY)

        def merge_sales() -> None:
            small_months_df = self._rows_received(change.months - large_months)
            candidates_df = filter_by_bitmap(raw_df, bitmap, LINE_KEY).unionByName(
                small_months_df
            )
            recomputed_df = _clean_received_sales(
                candidates_df.drop(*_DELIVERY_PARTITION_COLUMNS)
            ).select(*sales_table.columns)
            unaffected_df = filter_by_bitmap(
                sales_table.read(large_months), bitmap, LINE_KEY, marked=False
            )
            sales_table.overwrite_partitions(
                unaffected_df.unionByName(recomputed_df), change.months
            )

        def recompute_returns() -> None:
            recomputed_df = self._detail("dwd_return_detail", change.months)
            returns_table.overwrite_partitions(recomputed_df, change.months)

        with progress.building(self, "dwd"), cached(bitmap):
            run_concurrently(self.spark, [merge_sales, recompute_returns])
            self.publish(*tables_of("dwd"))

    def _take_in(
        self,
        table: Table,
        df: DataFrame,
        delivery: str,
        callbacks: Sequence[RefreshCallback],
    ) -> Change:
        if delivery == HISTORY_DELIVERY or not re.fullmatch(
            r"[A-Za-z0-9][\w.-]*", delivery, re.ASCII
        ):
            raise DeliveryNameError(
                f"{delivery!r} is reserved, or not made of letters, digits and ._-"
            )
        df = df.select(
            *(name for name in table.columns if name not in _DELIVERY_PARTITION_COLUMNS)
        )
        change = Change.of(delivery, df)
        if not self._is_done(change):
            unfinished_delivery = files.read_json(self.spark, self._journal).get(
                "unfinished"
            )
            with self._delivering(change, outlasts_builds=table == self.corrections):
                with progress.building(self, "ods"):
                    # Rebalance so late-arriving lines don't leave many small files in old months.
                    replace(table, rebalanced=True).overwrite_partitions(
                        _filed(df, delivery)
                    )
                if unfinished_delivery:
                    # The interrupted run may have left partial writes, so recompute in full.
                    self.derive_months(change.months)
                else:
                    self._merge_months(change)
                run_concurrently(
                    self.spark, (partial(callback, change) for callback in callbacks)
                )
        return change

    def _is_done(self, change: Change) -> bool:
        """Check if a delivery is committed. A full build invalidates invoice line receipts."""
        journal = files.read_json(self.spark, self._journal)
        receipt = files.read_json(self.spark, self._receipt(change.delivery))
        if not receipt or not (
            receipt["outlasts_builds"] or receipt["build"] == journal.get("build")
        ):
            return False
        if receipt["content"] != change.content:
            raise DeliveryNameError(
                f"{change.delivery} already names {receipt['content']}"
            )
        return journal.get("unfinished") != change.delivery

    def _receipt(self, delivery: str) -> str:
        return f"{self.root}/ods/_receipts/{delivery}.json"

    @contextmanager
    def _delivering(self, change: Change, outlasts_builds: bool) -> Iterator[None]:
        """Mark a delivery as in progress in the journal, and commit it if the block succeeds.

        Only the affected months are recomputed, so all others must already be up to date.
        """
        journal = files.read_json(self.spark, self._journal)
        unfinished_delivery = journal.get("unfinished")
        build_id = journal.get("build")
        if unfinished_delivery not in (None, change.delivery):
            raise progress.UnfinishedLayerError(
                f"The delivery {unfinished_delivery} must be repeated first"
            )
        if (
            unfinished_delivery is None
            and self.has("ods_retail")
            and not progress.is_current(self, "dwd")
        ):
            raise progress.UnfinishedLayerError(
                f"The build in {self.root} must be resumed first"
            )
        progress.require_passed(self, ("ods", "dwd", "dws"))

        files.write_json(
            self.spark, self._journal, journal | {"unfinished": change.delivery}
        )
        receipt = {
            "content": change.content,
            "build": build_id,
            "outlasts_builds": outlasts_builds,
        }
        files.write_json(self.spark, self._receipt(change.delivery), receipt)
        yield
        committed_journal = {
            "build": build_id,
            "latest": _change_version(journal, change),
        }
        files.write_json(self.spark, self._journal, committed_journal)


def open_warehouse(
    spark: SparkSession, root: str, incremental: bool = False
) -> Warehouse:
    """Open the warehouse at ``root``, detecting its layout. A new one can be ``incremental``."""
    if incremental or files.exists(spark, f"{root}/{_DELIVERY_JOURNAL}"):
        return IncrementalWarehouse(spark, root)
    return Warehouse(spark, root)


def _clean_received_sales(raw_df: DataFrame, by_month: bool = True) -> DataFrame:
    return select_sales(
        deduplicate_with_corrections(raw_df.drop(*schemas.SENDER_FIELDS), by_month)
    )


def _row_counts_by_month(df: DataFrame) -> dict[Partition, int]:
    row_counts = df.groupBy(*schemas.MONTH).count().collect()
    return {(year, month): count for year, month, count in row_counts}


def _filed(df: DataFrame, delivery: str) -> DataFrame:
    return df.withColumns({**dates.month_fields(), "delivery": lit(delivery)})


def _change_version(journal: dict, change: Change) -> str:
    return f"{journal.get('build')}/{change.delivery}"
