"""Sales star schema: a fact table that references three dimensions by stable integer keys."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64, zeroifnull

from tillhouse import schemas
from tillhouse.operators.relational import join_null_safe
from tillhouse.operators.running import with_rank
from tillhouse.operators.skew import is_hot_key, is_broadcastable
from tillhouse.operators.slices import Slices
from tillhouse.plans.incremental import Change, IncrementalWarehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Partition, Table, VerificationError

FACT_SCHEMA = {
    "invoice_no": "string",
    "invoice_date": "timestamp_ntz",
    "product_key": "bigint",
    "customer_key": "bigint",
    "date_key": "int",
    "quantity": "int",
    "unit_price": "double",
    "amount": schemas.AMOUNT,
} | schemas.MONTH

# Maps each foreign key to its dimension table and the sales columns that identify a member.
DIMENSIONS = {
    "product_key": ("dim_product", ("stock_code",)),
    "customer_key": ("dim_customer", ("customer_id", "country")),
    "date_key": ("dim_day", tuple(schemas.DAY)),
}

_SURROGATE_KEYS = ("product_key", "customer_key")


class StarSchema:
    """A warehouse's fact and dimension tables, stored in its ``star`` directory.

    Products and customers get consecutive surrogate keys starting at 1, in load order. Null is a
    regular dimension member, and members keep their keys even when they no longer have sales. The
    date key is the date as yyyyMMdd, or 0 for sales with a null date.
    """

    def __init__(self, warehouse: IncrementalWarehouse) -> None:
        self.warehouse = warehouse
        self.fact = self._table(
            "fact_sales", FACT_SCHEMA, tuple(schemas.MONTH)
        ).in_place
        self.dimensions = {
            key: self._table(
                name, {key: FACT_SCHEMA[key], **{c: schemas.SALE[c] for c in columns}}
            )
            for key, (name, columns) in DIMENSIONS.items()
        }

    def load(self, months: Collection[Partition] | None = None) -> None:
        """Insert new dimension members and overwrite the facts for ``months`` (default: all).

        Dimensions are written first, so an interrupted load is safe to retry.
        """
        spark = self.warehouse.spark
        sales = self.warehouse.table("dwd_retail_detail").read(months)
        sales = sales.withColumn("date_key", _date_key())
        run_concurrently(
            spark, (partial(self._extend, key, sales) for key in DIMENSIONS)
        )
        lookups = [
            (self.dimensions[key].read(), DIMENSIONS[key][1]) for key in _SURROGATE_KEYS
        ]
        sales = _slice_by_invoice(sales, "stock_code").join(*lookups)
        if months is None:
            self.fact.overwrite(sales)
        else:
            self.fact.overwrite_partitions(sales, months)
        run_concurrently(
            spark, (partial(self._verify, key, months) for key in DIMENSIONS)
        )

    def refresh(self, change: Change) -> None:
        """Load the months affected by a delivery. Use as a ``merge`` or ``correct`` callback."""
        self.load(change.months if self.fact.exists() else None)

    def sales(self) -> DataFrame:
        """Return the fact table joined to all its dimensions."""
        df = self.fact.read().drop(*schemas.MONTH)
        dim_dfs = {key: dimension.read() for key, dimension in self.dimensions.items()}
        columns = [
            *df.columns,
            *(name for _, dim_columns in DIMENSIONS.values() for name in dim_columns),
        ]
        if large_dim_keys := [
            key for key in dim_dfs if not is_broadcastable(dim_dfs[key])
        ]:
            df = _slice_by_invoice(df, "product_key").join(
                *((dim_dfs[key], [key]) for key in large_dim_keys)
            )
        for key in dim_dfs:
            if key not in large_dim_keys:
                df = df.join(broadcast(dim_dfs[key]), key)
        return df.select(*columns)

    def _extend(self, key: str, sales: DataFrame) -> None:
        _, columns = DIMENSIONS[key]

        def insert_new_members(existing_df: DataFrame) -> DataFrame:
            new_df = join_null_safe(
                sales.select(*columns).distinct(), existing_df, columns, "anti"
            )
            if key not in _SURROGATE_KEYS:
                return existing_df.unionByName(new_df.withColumn(key, _date_key()))
            max_key = existing_df.agg(zeroifnull(F.max(key))).first()[0]
            keyed_df = with_rank(new_df, columns).withColumn(key, col("rank") + max_key)
            return existing_df.unionByName(keyed_df.drop("rank"))

        self.dimensions[key].update(insert_new_members)

    def _verify(self, key: str, months: Collection[Partition] | None) -> None:
        unique_keys = (
            self.dimensions[key].read().groupBy(key).count().filter("count = 1")
        )
        if (
            not self.fact.read(months)
            .select(key)
            .distinct()
            .join(unique_keys, key, "anti")
            .isEmpty()
        ):
            raise VerificationError(
                f"Not every {key} in {self.fact.path} has exactly one member"
            )

    def _table(
        self, name: str, columns: schemas.Columns, partition_by: tuple[str, ...] = ()
    ) -> Table:
        path = f"{self.warehouse.root}/star/{name}.parquet"
        return Table(self.warehouse.spark, path, columns, partition_by)


def _date_key() -> Column:
    return expr(
        "nvl(year(order_date) * 10000 + month(order_date) * 100 + day(order_date), 0)"
    )


def _slice_by_invoice(lines: DataFrame, product_column: str) -> Slices:
    """Slice by invoice so each invoice's customer goes to one slice. Hot keys are salted."""
    salt = when(
        is_hot_key(lines, "invoice_no"), xxhash64(product_column, "invoice_date")
    )
    return Slices.by_month(lines, "invoice_no", salt)
