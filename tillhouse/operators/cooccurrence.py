"""Exact basket co-occurrence counts for product pairs.

A self-join would shuffle a row for every pair in every basket. Instead, as in FP-growth, products
get item IDs in ascending order of frequency, and each basket emits one row per item with its suffix
(the items with higher IDs). Each task counts its items' co-occurrences and prunes pairs that cannot
reach the minimum support. Best sellers sort last, so they have the shortest suffixes.

Three techniques mitigate basket and product skew while keeping the counts exact:

* Long baskets are split into chunks of bounded size.
* Hot products are salted across several tasks.
* The few largest baskets (``giants``) are not exploded. There are too few of them to make a pair
  frequent on their own, so they are added to the counts afterwards from a per-product bitmask.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.operators.skew import join_lookup, task_count
from tillhouse.sources.scratch import materialize_as_parquet

PIECE_LENGTH = 1_000
BASKETS_PER_TASK = 200_000

_MASK_BITS = 62

# Number of pairs that use roughly as much task memory as one invoice line.
_PAIRS_PER_LINE = 6


class BasketIndex:
    """Index of invoice baskets, with minimum support set by ``min_orders`` and ``min_share``.

    Attributes:
        contents: The distinct ``(invoice_no, stock_code)`` rows.
        count: The number of baskets.
        min_orders: The minimum support as a number of baskets.
        products: One row per frequent product: ``stock_code``, order count (``orders``), bitmask
            of the oversized baskets that contain it (``giants``) and item ID (``item``).
    """

    def __init__(
        self,
        sales: DataFrame,
        min_orders: int,
        min_share: Fraction = Fraction(0),
        piece_length: int = PIECE_LENGTH,
    ) -> None:
        self.contents = materialize_as_parquet(
            sales.select("invoice_no", "stock_code").dropna().distinct()
        )
        chunk_count = ceil(count("*") / piece_length).alias("pieces")
        baskets = self.contents.groupBy("invoice_no").agg(
            chunk_count, count("*").alias("length")
        )
        self.count, long_count, pair_count = baskets.selectExpr(
            "count(*)",
            "count_if(pieces > 1)",
            f"nvl(sum(length * least(length - 1, {piece_length:d}) / 2), 0)",
        ).first()
        self._counting_tasks = task_count(baskets, pair_count / _PAIRS_PER_LINE)
        baskets = baskets.drop("length")
        self.min_orders = max(min_orders, math.ceil(min_share * self.count), 1)

        oversized_count = min(long_count, self.min_orders - 1, _MASK_BITS)
        oversized_baskets = baskets.orderBy(desc("pieces"), "invoice_no").take(
            oversized_count
        )
        self._giants = [row.invoice_no for row in oversized_baskets]
        self._long_baskets = (
            baskets.filter("pieces > 1") if long_count > oversized_count else None
        )
        self.products = materialize_as_parquet(self._number_products())

    def members(self) -> DataFrame:
        """Return the frequent products in each basket as ``(invoice_no, item)`` rows."""
        items = self.products.select("stock_code", "item")
        return join_lookup(self.contents, items, ["stock_code"], "invoice_no").drop(
            "stock_code"
        )

    def frequent_pairs(self, baskets_per_task: int = BASKETS_PER_TASK) -> DataFrame:
        """Return pairs found in at least ``min_orders`` baskets, with the count as ``pair_orders``.

        ``first`` and ``second`` are structs holding the two ``products`` rows, in item ID order.
        """
        salt_buckets = ceil(col("orders") / baskets_per_task).alias("tasks")
        hot_items = self.products.select("item", salt_buckets).filter("tasks > 1")
        # Unsalted counts are complete except for oversized baskets, so they can be pruned early.
        is_candidate = isnotnull("salt") | (
            col("count") >= self.min_orders - len(self._giants)
        )
        pair_counts = (
            join_lookup(self._later_items(), hot_items, ["item"], "invoice_no", "left")
            .select("item", pmod(F.hash("invoice_no"), "tasks").alias("salt"), "later")
            .repartition(self._counting_tasks, "item", "salt")
            .select("item", "salt", explode("later").alias("partner"))
            .groupBy("item", "salt", "partner")
            .count()
            .filter(is_candidate)
            .groupBy("item", "partner")
            .agg(F.sum("count").alias("count"))
        )
        product = struct(*self.products.columns)
        first_products = self.products.select("item", product.alias("first"))
        second_products = self.products.select(
            col("item").alias("partner"), product.alias("second")
        )
        pair_orders = expr(
            "count + bit_count(first.giants & second.giants) AS pair_orders"
        )
        return (
            pair_counts.join(first_products, "item")
            .join(second_products, "partner")
            .select("first", "second", pair_orders)
            .filter(col("pair_orders") >= self.min_orders)
        )

    def _number_products(self) -> DataFrame:
        oversized_ids = lit(self._giants).cast("array<string>")
        return (
            self.contents.withColumn(
                "giant", array_position(oversized_ids, col("invoice_no"))
            )
            .groupBy("stock_code")
            .agg(
                count("*").alias("orders"),
                expr("bit_or(if(giant > 0, shiftleft(1L, int(giant)), 0)) AS giants"),
            )
            .filter(col("orders") >= self.min_orders)
            .orderBy("orders", "stock_code")
            .withColumn("item", monotonically_increasing_id())
        )

    def _later_items(self) -> DataFrame:
        """Return each basket ``item`` with arrays of its ``later`` items, skipping oversized baskets."""
        basket_items = self.members().filter(~col("invoice_no").isin(self._giants))
        if self._long_baskets is None:
            return _later_items_by_basket(basket_items)
        short_baskets = basket_items.join(self._long_baskets, "invoice_no", "anti")
        long_baskets = basket_items.join(self._long_baskets, "invoice_no")
        return _later_items_by_basket(short_baskets).union(
            _later_items_by_chunk(long_baskets)
        )


def _later_items_by_basket(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("invoice_no")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("*", posexplode("items").alias("position", "item"))
        .selectExpr(
            "invoice_no", "item", "slice(items, position + 2, size(items)) AS later"
        )
    )


def _later_items_by_chunk(basket_items: DataFrame) -> DataFrame:
    chunk_id = pmod(F.hash("item"), "pieces").alias("piece")
    chunks = basket_items.groupBy("invoice_no", chunk_id).agg(
        collect_list("item").alias("items")
    )
    return (
        basket_items.withColumn("piece", explode(expr("sequence(0, pieces - 1)")))
        .join(chunks, ["invoice_no", "piece"])
        .selectExpr(
            "invoice_no", "item", "filter(items, other -> other > item) AS later"
        )
    )
