"""Erase customers from the warehouse, retaining their invoice lines as anonymous revenue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from tillhouse import schemas
from tillhouse.operators.skew import join_lookup
from tillhouse.operators.summaries import recount_customers, with_descriptions
from tillhouse.plans import build, progress
from tillhouse.plans.incremental import IncrementalWarehouse
from tillhouse.plans.star import StarSchema
from tillhouse.plans.warehouse import TABLES
from tillhouse.session import cached, preferring, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.tables import PARTITION_SIZE_SETTINGS, Table, VerificationError

Month = tuple[int | None, int | None]


def erase_customers(spark: SparkSession, root: str, requests: DataFrame) -> set[Month]:
    """Remove each ``customer_id`` in ``requests`` from the incremental warehouse at ``root``.

    Only months whose source rows contain a requested ID are rewritten, and those are returned.
    Every table then matches a full rebuild from the anonymised rows. Null, duplicate and unknown
    IDs have no effect. Rerun after an interruption: the affected months are recorded in a journal
    before any of them is modified.

    If a star schema exists, the customers' dimension rows are deleted. Quarantined records are
    unparsed text and aren't searched. Later deliveries aren't filtered.
    """
    warehouse = IncrementalWarehouse(spark, root)
    if not warehouse.has("ods_retail"):
        raise FileNotFoundError(f"There is no warehouse in {root}")
    journal_path = f"{root}/ods/_erasure.json"
    months = set(map(tuple, files.read_json(spark, journal_path).get("months", ())))
    if not months and not progress.is_current(warehouse, "dwd"):
        raise progress.UnfinishedLayerError(
            f"The build in {root} must be resumed first"
        )

    summaries_were_current = not months and progress.is_current(warehouse, "dws")
    star = StarSchema(warehouse)
    customer_dim = star.dimensions["customer_key"]
    source_tables = [warehouse.table("ods_retail"), warehouse.corrections]
    with cached(requests.select("customer_id").dropna().distinct()) as customer_ids:
        affected_partitions = [
            _find_affected_partitions(table, customer_ids) for table in source_tables
        ]
        months |= {
            partition[: len(schemas.MONTH)]
            for partitions in affected_partitions
            for partition in partitions
        }
        if months:
            files.write_json(spark, journal_path, {"months": list(months)})
            with progress.building(warehouse, "ods"):
                for table, partitions in zip(source_tables, affected_partitions):
                    if partitions:
                        table.update(
                            partial(_anonymise, listed=customer_ids), partitions
                        )
            warehouse.derive_months(months, partial(_split_listed, listed=customer_ids))
            if summaries_were_current:
                _update_summaries(warehouse)
            else:
                build.run_layer(warehouse, "dws")
            build.run_layer(warehouse, "ads")
            if star.fact.exists():
                star.load(months)
                customer_dim.update(
                    lambda existing: existing.join(customer_ids, "customer_id", "anti")
                )

        tables = [
            *map(warehouse.table, TABLES),
            warehouse.corrections,
            warehouse.tallies.table,
        ]
        customer_tables = [
            table for table in (*tables, customer_dim) if "customer_id" in table.columns
        ]
        run_concurrently(
            spark,
            (
                partial(_clear_and_verify_erasure, table, customer_ids)
                for table in customer_tables
            ),
        )
    if months:
        files.write_json(spark, journal_path, {"months": []})
    return months


def _update_summaries(warehouse: IncrementalWarehouse) -> None:
    """Refresh the summaries after an erasure, reusing the product and daily totals.

    Those totals remain valid because erasure doesn't change any sale's key, quantity or price.
    """
    sales = warehouse.read("dwd_retail_detail")

    def refresh_products(summary: DataFrame) -> DataFrame:
        return recount_customers(with_descriptions(summary, sales), sales, "stock_code")

    with progress.building(warehouse, "dws"), preferring(
        warehouse.spark, PARTITION_SIZE_SETTINGS
    ):
        warehouse.rebuild("dws_user", "dws_country")
        warehouse.table("dws_product").update(refresh_products)
        refresh_days = partial(recount_customers, sales=sales, key="order_date")
        warehouse.table("dws_daily").update(refresh_days)
        warehouse.publish("dws_product", "dws_daily")


def _flag_listed_customers(rows: DataFrame, listed: DataFrame) -> DataFrame:
    rows = rows.withColumn("_row_hash", xxhash64(*rows.columns))
    erasure_flags = listed.withColumn("listed", lit(True))
    return join_lookup(rows, erasure_flags, ["customer_id"], "_row_hash", "left")


def _find_affected_partitions(table: Table, listed: DataFrame) -> list[tuple]:
    table.finish_update()
    partitions = (
        _flag_listed_customers(table.read(), listed)
        .filter("listed")
        .select(*table.partition_by)
        .distinct()
    )
    return [tuple(partition) for partition in partitions.collect()]


def _anonymise(rows: DataFrame, listed: DataFrame) -> DataFrame:
    return _flag_listed_customers(rows, listed).withColumn(
        "customer_id", expr("if(listed, NULL, customer_id)")
    )


def _split_listed(rows: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that belong to ``listed`` customers and the rest.

    Nulling a customer ID never promotes a row during deduplication by line key, so only the
    retained rows of listed customers can change.
    """
    flagged = _flag_listed_customers(rows, listed)
    return flagged.filter("listed"), flagged.filter("listed IS NULL")


def _clear_and_verify_erasure(table: Table, listed: DataFrame) -> None:
    table.clear_staged()
    if (
        not table.read()
        .select("customer_id")
        .distinct()
        .join(listed, "customer_id")
        .isEmpty()
    ):
        raise VerificationError(
            f"{table.path} still names a customer who was to be erased"
        )
