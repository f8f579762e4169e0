"""Unsupervised product categorisation from product names, without word lists.

A name such as "WAXED BADGER LADLE TEAL, PAIR" has one head word that identifies the product type.
Words before it are modifiers and can't end the phrase, while words after it only distinguish
variants. The model therefore measures how often each word ends a phrase: before punctuation, at the
end of a name, or at the end of the longest prefix shared with another name. Head words have a much
higher phrase-end rate than the words before them, and a product's category is the top-scoring head
word of its first phrase. Later phrases, such as ", TAPIR RANGE", only add detail.

Clustering the words instead would group products by colour or motif as readily as by type.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from tillhouse.functions import money
from tillhouse.operators.skew import join_lookup
from tillhouse.sources.scratch import checkpoint

UNCATEGORISED = "(uncategorised)"

# Matches a word of at least two letters, followed by optional phrase-ending punctuation.
WORD_PATTERN = r"(\p{L}[\p{L}\p{M}]+)\s*([,;:(]?)"

# Minimum number of leading words two names must share to count as related.
MIN_STEM_WORDS = 2

# Added to each phrase-end rate so that the ratio of two tiny rates doesn't distort the score.
RATE_SMOOTHING = 0.1


def categorise_products(products: DataFrame, min_names: int = 2) -> DataFrame:
    """Add a ``category``: a word of ``product_name`` occurring in at least ``min_names`` names."""
    words = checkpoint(
        _extract_phrase_words(products.select("product_name").distinct())
    )
    phrase_end_rate = (avg(col("closes").cast("int")) + RATE_SMOOTHING).alias("closing")
    rates = words.groupBy("word").agg(phrase_end_rate, count("*").alias("names"))

    # The first word has no predecessor, so compare it with a baseline rate of 1.0.
    log_rate_ratio = log(col("closing") / coalesce("closing_before", lit(1.0)))
    scores = (
        words.groupBy("word", "before")
        .count()
        .join(rates.filter(col("names") >= min_names), "word")
        .join(
            rates.selectExpr("word AS before", "closing AS closing_before"),
            "before",
            "left",
        )
        .groupBy("word")
        .agg(
            F.round(F.sum(log_rate_ratio * col("count")) / F.sum("count"), 9).alias(
                "score"
            )
        )
    )
    ranking_key = struct(-col("phrase"), "score", "position")
    categories = (
        join_lookup(words, checkpoint(scores), ["word"], "product_name")
        .groupBy("product_name")
        .agg(max_by("word", ranking_key).alias("category"))
    )
    categorised = products.join(categories, "product_name", "left")
    return categorised.select(*products.columns, "category").fillna(
        {"category": UNCATEGORISED}
    )


def with_category_totals(products: DataFrame) -> DataFrame:
    """Add the product count and the sum of ``total_amount`` for each category."""
    products = checkpoint(products)
    totals = products.groupBy("category").agg(
        count("*").alias("category_products"),
        money.total("total_amount").alias("category_amount"),
    )
    return join_lookup(products, totals, ["category"], "stock_code")


def _extract_phrase_words(product_names: DataFrame) -> DataFrame:
    """Return each ``word``, its predecessor (``before``) and a phrase-end flag (``closes``)."""
    token_columns = {
        name: regexp_extract_all(upper("product_name"), lit(WORD_PATTERN), group)
        for group, name in enumerate(("words", "marks"), start=1)
    }
    words = (
        product_names.withColumns(token_columns)
        .select("*", posexplode("words").alias("position", "word"))
        .selectExpr(
            "product_name",
            "position",
            "word",
            "get(words, position - 1) AS before",
            "position + 1 = size(words) OR marks[position] != '' AS is_last",
            "size(array_remove(slice(marks, 1, position), '')) AS phrase",
            "xxhash64(slice(words, 1, position + 1)) AS stem",
            "xxhash64(words) AS wording",
        )
    )
    prefixes = words.groupBy("stem").agg(
        (F.min("wording") < F.max("wording")).alias("shared")
    )
    is_shared_prefix = col("shared") & (col("position") + 1 >= MIN_STEM_WORDS)
    shared_prefix_end = F.max(when(is_shared_prefix, col("position"))).over(
        Window.partitionBy("product_name")
    )
    ends_phrase = col("is_last") | col("position").eqNullSafe(shared_prefix_end)
    return words.join(prefixes, "stem").select(
        "product_name",
        "phrase",
        "position",
        "word",
        "before",
        ends_phrase.alias("closes"),
    )
