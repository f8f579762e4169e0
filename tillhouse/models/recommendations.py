"""Item-to-item product recommendations.

A candidate's score is the probability that it co-occurs in a basket with a randomly chosen purchase
by the customer, plus a small popularity term. Products with no link to the customer's purchases
differ only in popularity, so only the most popular of them need scoring. This gives an exact top N
without scoring every product for every customer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    avg,
    ceil,
    col,
    collect_list,
    date_sub,
    desc,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.cooccurrence import PIECE_LENGTH, BasketIndex
from tillhouse.operators.relational import top_per_group
from tillhouse.operators.running import with_rank
from tillhouse.operators.skew import apply_by_key, join_lookup, task_count
from tillhouse.operators.slices import SLICE_COLUMN, Slices
from tillhouse.operators.trends import select_dated_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize_as_parquet

# Minimum co-occurrence count and cosine similarity for two products to be linked.
MIN_SHARED_ORDERS = 5
MIN_COSINE = 0.1

POPULARITY_WEIGHT = 0.1

# Probabilities are summed as fixed-point integers, since floating-point sums are order-dependent.
_PROBABILITY_SCALE = 10**9

# Approximate number of candidates that use as much task memory as one invoice line.
_CANDIDATES_PER_LINE = 4

_LINK_COLUMNS = ("pair_orders", "buyers", "item")


def recommend_products(
    sales: DataFrame, count: int = 10, holdout: int = 90
) -> DataFrame:
    """Recommend the top ``count`` products that each customer hasn't bought.

    The last ``holdout`` days of sales are excluded so that they can be used for evaluation.
    """
    lines = select_dated_sales(sales).select(
        "order_date", "invoice_no", "customer_id", "stock_code"
    )
    lines = materialize_as_parquet(lines)
    cut_off = date_sub(lit(lines.agg(F.max("order_date")).first()[0]), holdout)
    training = lines.filter(col("order_date") <= cut_off)
    training = training.dropna(subset=["customer_id", "stock_code"])

    purchases = _customer_purchases(training)
    buyer_counts = purchases.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    links, products, customer_count = run_concurrently(
        sales.sparkSession,
        [
            lambda: materialize_as_parquet(_product_links(training)),
            lambda: materialize_as_parquet(_number_products(buyer_counts)),
            purchases.select("customer_id").distinct().count,
        ],
    )
    popularity = col("buyers") / max(customer_count, 1) * POPULARITY_WEIGHT
    linked = _linked_candidates(
        purchases, _build_adjacency_lists(links, products), popularity, count
    )
    popular = _popular_candidates(purchases, products, count)

    # A product that is both popular and linked either gets its full score here or misses the top N.
    scored = (
        linked.union(popular.select("customer_id", "item", popularity))
        .repartition(task_count(linked, 2 * count * customer_count), "customer_id")
        .groupBy("customer_id", "item")
        .agg(F.max("score").alias("score"))
    )
    top_items = materialize_as_parquet(_top_candidates(scored, ["customer_id"], count))
    recommendations = join_lookup(
        top_items, products.select("item", "stock_code"), ["item"], "customer_id"
    )
    return recommendations.select("customer_id", "rank", "stock_code", "score")


def _customer_purchases(sales: DataFrame) -> DataFrame:
    """Count invoice ``lines`` per customer and product.

    Each row also has the customer's product count (``range_size``) and line count (``all_lines``).
    """

    def count_lines(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "stock_code").agg(F.count("*").alias("lines"))

    purchases = materialize_as_parquet(apply_by_key(sales, "customer_id", count_lines))
    customer_totals = purchases.groupBy("customer_id").agg(
        F.count("*").alias("range_size"), F.sum("lines").alias("all_lines")
    )
    return materialize_as_parquet(purchases.join(customer_totals, "customer_id"))


def _number_products(buyer_counts: DataFrame) -> DataFrame:
    """Add a sequential ``item`` ID in stock code order, and a popularity ``rank``."""
    indexed = with_rank(buyer_counts, ["stock_code"]).withColumnRenamed("rank", "item")
    return with_rank(indexed, [desc("buyers"), "stock_code"])


def _product_links(sales: DataFrame) -> DataFrame:
    """Return links in both directions, with order counts for the source product and the pair."""
    pairs = BasketIndex(sales, MIN_SHARED_ORDERS).frequent_pairs()
    return (
        pairs.filter(
            expr("pair_orders / sqrt(first.orders) / sqrt(second.orders)") >= MIN_COSINE
        )
        .selectExpr(
            "stack(2, first, second, second, first) AS (own, other)", "pair_orders"
        )
        .selectExpr(
            "own.stock_code", "other.stock_code AS partner", "own.orders", "pair_orders"
        )
    )


def _build_adjacency_lists(links: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each product's links into numeric arrays, adding a self-loop with 0 ``pair_orders``.

    The cosine threshold bounds a list's length by a multiple of the product's basket size.
    """
    neighbours = products.selectExpr("stock_code AS partner", "item", "buyers")
    self_loops = products.selectExpr(
        "stock_code", "item", "buyers", "0L AS pair_orders"
    )
    return materialize_as_parquet(
        links.join(neighbours, "partner")
        .unionByName(self_loops, allowMissingColumns=True)
        .groupBy("stock_code")
        .agg(
            F.max("orders").alias("orders"),
            sort_array(collect_list(struct(*_LINK_COLUMNS))).alias("links"),
        )
        .select(
            "stock_code",
            "orders",
            *(col("links")[name].alias(name) for name in _LINK_COLUMNS),
        )
    )


def _linked_candidates(
    purchases: DataFrame, adjacency_lists: DataFrame, popularity: Column, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products linked to their purchases.

    Adjacency lists are joined and exploded within each customer's partition, so aggregation and
    top-N filtering need no shuffle. Only customers with very many distinct products are salted
    and partially aggregated first.
    """
    row_weight = (
        adjacency_lists.agg(avg(size("item"))).first()[0] or 0
    ) / _CANDIDATES_PER_LINE + 1
    affinity = expr(
        f"bigint(lines / all_lines * (pair_orders / orders) * {_PROBABILITY_SCALE})"
    )

    def rank_candidates(slices: Slices, *group_keys: str) -> DataFrame:
        scored = (
            slices.join((adjacency_lists, ["stock_code"]))
            .select(
                *group_keys,
                "lines",
                "all_lines",
                "orders",
                inline(arrays_zip(*_LINK_COLUMNS)),
            )
            .groupBy(*group_keys, "item", "buyers")
            .agg(
                F.sum(affinity).alias("affinity"),
                F.min("pair_orders").alias("pair_orders"),
            )
            .filter("pair_orders > 0")
            .withColumn("score", col("affinity") / _PROBABILITY_SCALE + popularity)
        )
        return _top_candidates(scored, group_keys, count).select(
            "customer_id", "item", "score"
        )

    is_skewed = col("range_size") > PIECE_LENGTH
    unsalted = Slices.by_key(
        purchases.filter(~is_skewed), "customer_id", weight=row_weight
    )
    salted = Slices.by_key(
        purchases.filter(is_skewed), "customer_id", _purchase_salt(), weight=row_weight
    )
    return rank_candidates(unsalted, SLICE_COLUMN, "customer_id").union(
        rank_candidates(salted, "customer_id")
    )


def _purchase_salt() -> Column:
    return pmod(F.hash("stock_code"), ceil(col("range_size") / PIECE_LENGTH))


def _top_candidates(
    scored: DataFrame, group_keys: Sequence[str], count: int
) -> DataFrame:
    return top_per_group(scored, group_keys, [desc("score"), asc("item")], count)


def _popular_candidates(
    purchases: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` most popular products that each customer hasn't bought."""
    ranked = Slices.by_key(purchases, "customer_id").join(
        (products.select("stock_code", "rank"), ["stock_code"])
    )
    # Unpurchased products fall in the gaps between a customer's purchased ranks, or after the last.
    customer_window = Window.partitionBy(SLICE_COLUMN, "customer_id").orderBy("rank")
    row_number = F.row_number().over(customer_window)
    rank = col("rank")
    gaps = ranked.select(
        "customer_id",
        rank.alias("bought"),
        when(row_number == 1, 1).otherwise(rank + 1).alias("first"),
        least(lead(rank).over(customer_window) - 1, row_number + count).alias("last"),
    )
    ranks = (
        gaps.filter("first <= last")
        .select(
            "customer_id", "bought", explode(sequence("first", "last")).alias("rank")
        )
        .filter("rank != bought")
        .drop("bought")
    )
    ranks = materialize_as_parquet(ranks)
    candidates = products.join(ranks.select("rank").distinct(), "rank", "semi").drop(
        "stock_code"
    )
    return join_lookup(
        ranks, materialize_as_parquet(candidates), ["rank"], "customer_id"
    )
