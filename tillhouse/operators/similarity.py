"""Nearest-neighbour search over customers by the Jaccard similarity of their product sets.

Customers with identical product sets are deduplicated first. ``overlaps`` then prunes nearly all
remaining pairs without dropping any similar ones. Exact Jaccard similarity is computed for the
resulting candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.operators import overlaps
from tillhouse.operators.relational import first_per_group
from tillhouse.operators.skew import join_lookup, repartition_by_keys
from tillhouse.sources.scratch import materialize_as_parquet

# Large product sets are compared in chunks of about this many products.
CHUNK_SIZE = 4_096


def similar_customers(
    sales: DataFrame,
    min_products: int = 10,
    min_similarity: Fraction = Fraction(3, 10),
    tile_size: int = overlaps.TILE_SIZE,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Find each customer's nearest neighbour, among those with at least ``min_products`` products.

    Ties go to the lowest customer ID. ``tile_size`` and ``chunk_size`` only affect how the work is
    distributed, not the result.
    """
    purchases = materialize_as_parquet(
        sales.select("customer_id", "stock_code").dropna().distinct()
    )
    purchases = materialize_as_parquet(overlaps.rank_purchases(purchases))
    product_sets = materialize_as_parquet(
        _summarise_product_sets(purchases).filter(col("size") >= min_products)
    )

    dedup_keys = ["size", "fingerprint"]
    representatives = product_sets.groupBy(*dedup_keys).agg(
        F.min("customer_id").alias("leader")
    )
    with_representative = join_lookup(
        product_sets, representatives, dedup_keys, "customer_id"
    )
    duplicate_pairs = with_representative.filter("customer_id != leader").selectExpr(
        "leader AS a", "customer_id AS b", "size AS size_a", "size AS size_b", "size"
    )
    distinct_sets = with_representative.filter("customer_id = leader")

    index = overlaps.OverlapIndex(purchases, distinct_sets, min_similarity, tile_size)
    pairs = materialize_as_parquet(index.candidates())
    paired_customers = pairs.selectExpr(
        "stack(2, a, size_a, b, size_b) AS (customer_id, size)"
    ).distinct()
    shared_counts = _count_shared(
        pairs, purchases.join(paired_customers, "customer_id"), chunk_size
    )

    # A pair's best-seller overlap never exceeds its full overlap, so it needs no deduplication.
    intersection_size = col("shared_products")
    union_size = expr("size_a + size_b - shared_products")
    neighbours = (
        shared_counts.union(index.by_best_sellers())
        .union(duplicate_pairs)
        .filter(
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select(
            expr("stack(2, a, b, b, a) AS (customer_id, neighbour_id)"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
        .groupBy("customer_id", "shared_products", "similarity")
        .agg(F.min("neighbour_id").alias("neighbour_id"))
        .select("customer_id", "neighbour_id", "shared_products", "similarity")
    )
    order = [desc("similarity"), asc("neighbour_id")]
    return first_per_group(neighbours, ["customer_id"], order)


def _summarise_product_sets(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("stock_code")).alias("fingerprint"),
        *overlaps.bitmask_aggregates(),
    )


def _count_shared(pairs: DataFrame, purchases: DataFrame, chunk_size: int) -> DataFrame:
    def count_chunks(size_col: str) -> Column:
        # Use a power of two so that each chunk of a larger set maps to one chunk of a smaller set.
        return expr(
            f"shiftleft(1, int(greatest(0, ceil(log2({size_col} / {chunk_size:d})))))"
        )

    chunk_id = pmod(F.hash("stock_code"), count_chunks("size"))
    chunks = (
        repartition_by_keys(
            purchases.withColumn("chunk", chunk_id), "customer_id", "chunk"
        )
        .groupBy("customer_id", "chunk")
        .agg(collect_list("stock_code"))
    )
    num_chunks_a = count_chunks("size_a")
    num_chunks_b = count_chunks("size_b")
    chunk_ids = sequence(lit(0), greatest(num_chunks_a, num_chunks_b) - 1)
    return (
        pairs.withColumn("chunk", explode(chunk_ids))
        .withColumns(
            {
                "chunk_a": col("chunk") % num_chunks_a,
                "chunk_b": col("chunk") % num_chunks_b,
            }
        )
        .join(chunks.toDF("a", "chunk_a", "products_a"), ["a", "chunk_a"])
        .join(chunks.toDF("b", "chunk_b", "products_b"), ["b", "chunk_b"])
        .groupBy(*pairs.columns)
        .agg(
            F.sum(size(array_intersect("products_a", "products_b"))).alias(
                "shared_products"
            )
        )
    )
