"""Market basket analysis. A basket is the set of products on one invoice."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import BasketIndex
from tillhouse.operators.skew import join_lookup, repartition_by_keys
from tillhouse.sources.scratch import checkpoint, materialize_as_parquet

# Maximum suffixes one task generates from a basket. Longer baskets are split across tasks.
SUFFIXES_PER_TASK = 64


def product_pairs(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return product pairs in at least ``min_orders`` baskets, with two-way confidence and lift."""
    baskets = BasketIndex(sales, min_orders)
    ordered_pairs = baskets.frequent_pairs().selectExpr(
        "least(first, second) AS a", "greatest(first, second) AS b", "pair_orders"
    )
    return ordered_pairs.selectExpr(
        "a.stock_code AS product_a",
        "b.stock_code AS product_b",
        "pair_orders",
        "a.orders AS orders_a",
        "b.orders AS orders_b",
        "pair_orders / a.orders AS confidence_ab",
        "pair_orders / b.orders AS confidence_ba",
        f"double(pair_orders) * {baskets.count} / (double(a.orders) * b.orders) AS lift",
    )


def product_groups(
    sales: DataFrame, min_orders: int = 5, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into connected components, each labelled by its lowest stock code.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets and their
    Jaccard similarity is at least ``min_jaccard``.
    """
    baskets = BasketIndex(sales, min_orders)
    union_size = expr("first.orders + second.orders - pair_orders")
    edges = (
        baskets.frequent_pairs()
        .filter(
            col("pair_orders") * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("first.stock_code", "second.stock_code")
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")
    groups = components.groupBy("component").agg(
        F.min("stock_code").alias("group_code"), count("*").alias("group_size")
    )
    return (
        baskets.contents.select("stock_code")
        .distinct()
        .join(components.join(groups, "component"), "stock_code", "left")
        .selectExpr(
            "stock_code",
            "nvl(group_code, stock_code) AS group_code",
            "nvl(group_size, 1) AS group_size",
        )
    )


def frequent_itemsets(
    sales: DataFrame, min_orders: int = 25, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_orders`` and ``min_share`` support.

    Itemsets grow by one product per iteration. For each frequent ``prefix``, a basket is projected
    to the suffix (``rest``) of items known to extend that prefix, and identical suffixes merge
    into one weighted row. Cost therefore scales with the frequent itemsets rather than with all
    subsets of the baskets.
    """
    baskets = BasketIndex(sales, min_orders, min_share)
    # At most (mean basket length) / min_share products are frequent, which bounds the array sizes.
    projections = checkpoint(
        baskets.members()
        .groupBy("invoice_no")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(
            array().cast("array<bigint>").alias("prefix"),
            "rest",
            lit(1).alias("weight"),
        )
    )
    pairs = baskets.frequent_pairs().selectExpr(
        "array(first.item) AS prefix",
        "second.item AS item",
        "pair_orders AS order_count",
    )
    levels = [materialize_as_parquet(pairs)]
    while not levels[-1].isEmpty():
        projections = checkpoint(
            _keep_frequent_extensions(_extend_prefixes(projections), levels[-1])
        )
        support_counts = (
            _extend_prefixes(projections)
            .select("prefix", explode("rest").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("order_count"))
        )
        levels.append(
            materialize_as_parquet(
                support_counts.filter(col("order_count") >= baskets.min_orders)
            )
        )

    return (
        reduce(DataFrame.union, levels)
        .select(array_append("prefix", col("item")).alias("items"), "order_count")
        .withColumn("item", explode("items"))
        .join(baskets.products, "item")
        .groupBy("items", "order_count")
        .agg(sort_array(collect_list("stock_code")).alias("products"))
        .select("products", size("items").alias("set_size"), "order_count")
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each item in turn, keeping the items after it as the new ``rest``."""
    chunk_starts = expr(f"sequence(0, size(rest) - 2, {SUFFIXES_PER_TASK})")
    chunks = projections.filter("size(rest) > 1").select(
        "*", xxhash64("rest").alias("origin"), explode(chunk_starts).alias("first")
    )
    is_long = size("rest") > SUFFIXES_PER_TASK
    positions = expr(
        f"sequence(first, least(first + {SUFFIXES_PER_TASK}, size(rest) - 1) - 1)"
    )
    return (
        chunks.filter(~is_long)
        .union(repartition_by_keys(chunks.filter(is_long), "prefix", "origin", "first"))
        .withColumn("position", explode(positions))
        .selectExpr(
            "concat(prefix, array(rest[position])) AS prefix",
            "slice(rest, position + 2, size(rest)) AS rest",
            "weight",
            "origin",
        )
    )


def _keep_frequent_extensions(projections: DataFrame, itemsets: DataFrame) -> DataFrame:
    extensions = itemsets.groupBy("prefix").agg(
        collect_list("item").alias("extensions")
    )
    return (
        join_lookup(
            projections, extensions.filter("size(extensions) > 1"), ["prefix"], "origin"
        )
        .groupBy("prefix", array_intersect("rest", "extensions").alias("rest"))
        .agg(F.sum("weight").alias("weight"))
        .filter("size(rest) > 1")
    )
