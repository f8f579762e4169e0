"""Set similarity join over customers' product sets, with no false negatives.

Uses prefix filtering: with products sorted rarest first, two similar sets must share a product in
their prefixes. Each set is added to an inverted index under its prefix products only, and compared
with the other sets in the same posting lists. Pairs are filtered at the join using fixed-width
bitmasks, so only the few remaining candidates are shuffled:

* Best sellers, which most pairs overlap on, get one bit each and are counted directly.
* All other (rare) products are hashed into an XOR sketch. The Hamming distance between two sketches
  is a lower bound on the size of their sets' symmetric difference.
* A large set saturates its sketch, so its pairs must instead match on several prefix products.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
)

from tillhouse.operators.relational import top
from tillhouse.operators.skew import join_lookup, task_count
from tillhouse.operators.slices import SLICE_COLUMN, Slices
from tillhouse.sources.scratch import materialize_as_parquet

# Posting lists are split into tiles of about this many sets. Each tile pair is a separate join key.
TILE_SIZE = 4_096

# A pair needs one extra prefix match for each group of this many products in its smaller set.
PRODUCTS_PER_JOIN_GROUP = 16

# Columns that store the two bitmasks, one 64-bit word per column.
_BEST_SELLER_COLUMNS = tuple(f"best_{word}" for word in range(2))
_SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(6))


def rank_purchases(purchases: DataFrame) -> DataFrame:
    """Rank materialized, distinct ``(customer_id, stock_code)`` rows by product popularity.

    ``bit`` is a best seller's position in the bitmask. ``rest`` is the product's rank within the
    customer's purchases, most popular first, with best sellers and rare products ranked separately.
    """
    buyer_counts = materialize_as_parquet(
        purchases.groupBy("stock_code").agg(count("*").alias("buyers"))
    )
    order = [desc("buyers"), asc("stock_code")]
    best_sellers = top(buyer_counts, order, 64 * len(_BEST_SELLER_COLUMNS)).selectExpr(
        "stock_code", "rank - 1 AS bit"
    )
    customer_window = Window.partitionBy(
        SLICE_COLUMN, "customer_id", isnull("bit")
    ).orderBy(*order)
    return (
        Slices.by_key(purchases, "customer_id")
        .join((buyer_counts, ["stock_code"]))
        .join(broadcast(best_sellers), "stock_code", "left")
        .select(
            "customer_id",
            "stock_code",
            "bit",
            row_number().over(customer_window).alias("rest"),
        )
    )


def bitmask_aggregates() -> list[Column]:
    """Return per-customer aggregates over ``rank_purchases``: the ``rare`` count and the bitmasks."""

    def build_mask_words(names: tuple[str, ...], bit: str) -> list[Column]:
        return [
            expr(
                f"bit_xor(if({bit} div 64 = {n}, shiftleft(1L, {bit} % 64), 0)) AS {name}"
            )
            for n, name in enumerate(names)
        ]

    sketch_bit = (
        f"if(bit IS NULL, pmod(hash(stock_code), {64 * len(_SKETCH_COLUMNS)}), NULL)"
    )
    rare_count = count_if(isnull("bit")).alias("rare")
    return [
        rare_count,
        *build_mask_words(_BEST_SELLER_COLUMNS, "bit"),
        *build_mask_words(_SKETCH_COLUMNS, sketch_bit),
    ]


class OverlapIndex:
    """Inverted index of product sets, with their ``size`` and bitmasks, keyed by prefix product."""

    def __init__(
        self,
        ranked_purchases: DataFrame,
        product_sets: DataFrame,
        min_similarity: Fraction,
        tile_size: int,
    ) -> None:
        self._part, self._whole = numer, denom = min_similarity.as_integer_ratio()
        self._tile_size = tile_size
        # Upper bound on a pair's overlap if this product is one of its required prefix matches.
        max_overlap = f"if(bit IS NULL, rest + size - rare + size div {PRODUCTS_PER_JOIN_GROUP}, rest)"
        self._listed = materialize_as_parquet(
            ranked_purchases.join(product_sets, "customer_id")
            .filter(f"{max_overlap} * {denom} >= size * {numer}")
            .selectExpr(
                "stock_code",
                "bit",
                f"{max_overlap} * {numer + denom} >= size * {2 * numer} AS as_narrower",
                *(
                    "customer_id",
                    "size",
                    "rare",
                    "rest",
                    *_BEST_SELLER_COLUMNS,
                    *_SKETCH_COLUMNS,
                ),
            )
        )

    def by_best_sellers(self) -> DataFrame:
        """Return pairs that meet the threshold on best sellers alone, counted in ``shared_products``.

        May contain duplicates. Pairs that also share a rare product appear in ``candidates`` too.
        """
        return (
            self._meetings(self._listed.filter("bit IS NOT NULL"))
            .filter("shared_best >= needed")
            .selectExpr(
                "a", "b", "size_a", "size_b", "bigint(shared_best) AS shared_products"
            )
        )

    def candidates(self) -> DataFrame:
        """Return all distinct similar pairs that share a rare product, plus a few false positives."""
        hamming_distance = " + ".join(
            f"bit_count({name}_a ^ {name}_b)" for name in _SKETCH_COLUMNS
        )
        min_matches = f"least(needed, 1 + size_b div {PRODUCTS_PER_JOIN_GROUP})"
        return (
            self._meetings(self._listed.filter("bit IS NULL"))
            .withColumn("needed", expr("greatest(1, needed - shared_best)"))
            .withColumn("meetings", expr(min_matches))
            .filter(f"rare_a + rare_b - ({hamming_distance}) >= 2 * needed")
            .filter("least(rest_a, rest_b) + meetings > needed")
            .groupBy("a", "b", "size_a", "size_b", "meetings")
            .count()
            .filter("count >= meetings")
            .select("a", "b", "size_a", "size_b")
        )

    def _meetings(self, listed: DataFrame) -> DataFrame:
        """Self-join postings into pairs (larger ``a``, smaller ``b``) with minimum overlap ``needed``."""
        posting_stats = listed.groupBy("stock_code").agg(
            count("*").alias("length"),
            ceil(count("*") / self._tile_size).alias("tiles_a"),
            ceil(expr("greatest(1, count_if(as_narrower))") / self._tile_size).alias(
                "tiles_b"
            ),
        )
        posting_stats = materialize_as_parquet(posting_stats)
        replicated_count = posting_stats.agg(
            expr("nvl(sum(length * tiles_b), 0)")
        ).first()[0]
        hot_products = posting_stats.filter("tiles_a > 1").drop("length")
        tiled = join_lookup(listed, hot_products, ["stock_code"], "customer_id", "left")
        tiled = tiled.fillna(1, ["tiles_a", "tiles_b"])
        join_keys = ["stock_code", "tile_a", "tile_b"]

        def prepare_join_side(
            postings: DataFrame, side: str, other_side: str
        ) -> DataFrame:
            return postings.selectExpr(
                "stock_code",
                f"pmod(hash(customer_id), tiles_{side}) AS tile_{side}",
                f"explode(sequence(0, tiles_{other_side} - 1)) AS tile_{other_side}",
                f"customer_id AS {side}",
                *(
                    f"{name} AS {name}_{side}"
                    for name in (
                        "size",
                        "rare",
                        "rest",
                        *_BEST_SELLER_COLUMNS,
                        *_SKETCH_COLUMNS,
                    )
                ),
            ).repartition(task_count(listed, 2 * replicated_count), *join_keys)

        numer, denom = self._part, self._whole
        min_overlap = (
            f"((size_a + size_b) * {numer} + {numer + denom - 1}) div {numer + denom}"
        )
        best_seller_overlap = " + ".join(
            f"bit_count({name}_a & {name}_b)" for name in _BEST_SELLER_COLUMNS
        )
        return (
            prepare_join_side(tiled, "a", "b")
            .join(
                prepare_join_side(tiled.filter("as_narrower"), "b", "a").hint("merge"),
                join_keys,
            )
            .filter("size_a > size_b OR size_a = size_b AND a > b")
            .filter(f"size_b * {denom} >= size_a * {numer}")
            .withColumns(
                {"needed": expr(min_overlap), "shared_best": expr(best_seller_overlap)}
            )
        )
