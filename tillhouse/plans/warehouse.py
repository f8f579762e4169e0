"""Warehouse storage: eleven tables in four layers under one root directory.

===  ==========================================================================
ods  the raw invoice lines, typed but not cleaned
dwd  the cleaned detail: sales and returns
dws  summaries per customer, product, day and country
ads  business reports: segments, monthly trend, top products, repurchase rate
===  ==========================================================================
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions import money
from tillhouse.operators.metrics import TOP_PRODUCTS
from tillhouse.operators.skew import shuffle_settings
from tillhouse.plans.recipes import TABLE_TRANSFORMS
from tillhouse.session import preferring, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.spreadsheets import read_spreadsheet, write_spreadsheet
from tillhouse.sources.tables import PARTITION_SIZE_SETTINGS, Table

LAYERS = ("ods", "dwd", "dws", "ads")

TABLES = {
    "ods_retail": schemas.RAW_LINE,
    "dwd_retail_detail": schemas.SALE,
    "dwd_return_detail": schemas.RETURN,
    "dws_user": schemas.CUSTOMER_SUMMARY,
    "dws_product": schemas.PRODUCT_SUMMARY,
    "dws_daily": schemas.DAILY_SUMMARY,
    "dws_country": schemas.COUNTRY_SUMMARY,
    "ads_rfm": schemas.CUSTOMER_SEGMENT,
    "ads_monthly_trend": schemas.MONTHLY_TREND,
    "ads_top_products": schemas.TOP_PRODUCT,
    "ads_repurchase_rate": schemas.REPURCHASE_RATE,
}

VIEWS = tuple(name for name in TABLES if name != "dwd_return_detail")

# Reports whose size is independent of sales volume. Each is one CSV file sorted by these columns.
SMALL_REPORTS = {
    "ads_monthly_trend": ("year", "month"),
    "ads_top_products": ("rank",),
    "ads_repurchase_rate": ("total_users",),
}


def layer_of(table_name: str) -> str:
    """Return the layer that a table belongs to."""
    return table_name.partition("_")[0]


def tables_of(layer: str) -> list[str]:
    """Return the names of the tables in a layer."""
    return [name for name in TABLES if layer_of(name) == layer]


def revenue_column(table_name: str) -> str | None:
    """Return the name of a table's revenue column, if it has one."""
    return next(
        (
            name
            for name in ("amount", "total_amount", "m")
            if name in TABLES[table_name]
        ),
        None,
    )


class Warehouse:
    """Reads, writes and publishes the tables under ``root``.

    ``raw_path`` points to an existing Parquet table to use as the raw layer without copying it.
    """

    def __init__(
        self, spark: SparkSession, root: str, raw_path: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.raw_path = raw_path
        self._options = f"{root}/ods/_options.json"

    def path(self, name: str, extension: str = "parquet") -> str:
        """Return a table's directory for the given file format."""
        if name == "ods_retail" and self.raw_path:
            return self.raw_path
        return f"{self.root}/{layer_of(name)}/{name}.{extension}"

    def table(self, name: str) -> Table:
        """Return the Parquet-backed ``Table`` for ``name``."""
        return Table(self.spark, self.path(name), TABLES[name])

    @property
    def quarantine(self) -> Table:
        """The table of export records that failed to load."""
        return Table(self.spark, self.path("ods_quarantine"), schemas.QUARANTINED_LINE)

    @property
    def top_count(self) -> int:
        """The row limit for ``ads_top_products``, persisted so that later rebuilds reuse it."""
        return files.read_json(self.spark, self._options).get("top_count", TOP_PRODUCTS)

    @top_count.setter
    def top_count(self, count: int) -> None:
        files.write_json(self.spark, self._options, {"top_count": count})

    def has(self, name: str) -> bool:
        """Return whether a table exists in storage."""
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table from storage."""
        if not self.has(name):
            raise FileNotFoundError(f"{name} has not been built in {self.root}")
        return self.table(name).read()

    def read_report(self, name: str) -> DataFrame:
        """Read a business report from its CSV files."""
        return read_spreadsheet(self.spark, self.path(name, "csv"), TABLES[name])

    def store(self, name: str, df: DataFrame) -> None:
        """Overwrite a Parquet table and publish it as a view. Reports are also written as CSV."""
        if name == "ods_retail" and self.raw_path:
            raise ValueError(
                f"The raw table at {self.raw_path} is an input and is never written"
            )
        self.table(name).overwrite(df)
        if layer_of(name) == "ads":
            report = self.read(name)
            if name in SMALL_REPORTS:
                report = report.coalesce(1).sortWithinPartitions(*SMALL_REPORTS[name])
            write_spreadsheet(report, self.path(name, "csv"))
        self.publish(name)

    def derive(self, name: str) -> DataFrame:
        """Compute a table's rows from its stored upstream table."""
        source, transform = TABLE_TRANSFORMS[name]
        options = {"count": self.top_count} if name == "ads_top_products" else {}
        return transform(self.read(source), **options)

    def rebuild(self, *names: str) -> None:
        """Recompute and write tables concurrently. They must not depend on each other."""
        sources = {TABLE_TRANSFORMS[name][0] for name in names}
        max_row_count = max(
            (self.table(source).read().count() for source in sources), default=0
        )
        with preferring(
            self.spark,
            PARTITION_SIZE_SETTINGS | shuffle_settings(self.spark, max_row_count),
        ):
            run_concurrently(
                self.spark, (partial(self._rebuild_one, name) for name in names)
            )

    def publish(self, *names: str) -> None:
        """Create or replace temp views for the given tables (default: all stored tables)."""
        for name in names or filter(self.has, VIEWS):
            if name in VIEWS:
                self.read(name).createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that references this warehouse's tables by name."""
        self.publish()
        return self.spark.sql(query)

    def inventory(self) -> DataFrame:
        """Return the row count, column count and total revenue (if any) of each stored table."""
        return reduce(DataFrame.union, map(self._stock_take, filter(self.has, TABLES)))

    def _rebuild_one(self, name: str) -> None:
        self.store(name, self.derive(name))

    def _stock_take(self, name: str) -> DataFrame:
        df = self.read(name)
        revenue_expr = (
            f"sum({revenue_column(name)})" if revenue_column(name) else "NULL"
        )
        return df.selectExpr(
            f"'{layer_of(name)}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"CAST({revenue_expr} AS {money.total_type()}) AS total_amount",
        )
