from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc, bit_xor, count, spark_partition_id, xxhash64

from tests import odd_shop
from tests.builders import line, make_lines_df
from tests.comparison import assert_same_rows
from tillhouse import schemas
from tillhouse.operators.cleaning import clean_sales, deduplicate, prune_columns
from tillhouse.operators.skew import is_hot_key

COLLIDING_LINES = st.builds(
    line,
    invoice=st.sampled_from([None, "1", "C1"]),
    product=st.sampled_from([None, "a", "A"]),
    time=st.sampled_from([None, "2024-01-01"]),
    quantity=st.sampled_from([None, 0, 2]),
    price=st.sampled_from([None, 1.5]),
    customer=st.sampled_from([None, 1, 2]),
    country=st.sampled_from([None, "UK", " UK"]),
    description=st.sampled_from([None, "", "É"]),
)


def brute_force_deduplicate(rows):
    def sort_key(row):
        descending_keys = [
            (value is None, -(value or 0)) for value in (row.quantity, row.unit_price)
        ]
        tie_breakers = (row.customer_id, row.country, row.description)
        return descending_keys + [(value is None, value) for value in tie_breakers]

    ranked = sorted(rows, key=sort_key, reverse=True)
    return {
        (row.invoice_no, row.stock_code, row.invoice_date): row for row in ranked
    }.values()


@given(
    st.lists(COLLIDING_LINES, min_size=30, max_size=80),
    st.sampled_from([1, 3, 7]),
    st.sampled_from([None, "invoice_no", "stock_code"]),
)
def test_deduplicate_is_independent_of_partitioning(
    spark, rows, n_partitions, partition_key
):
    lines_df = (
        make_lines_df(spark, rows).select(*schemas.LINE).repartition(n_partitions)
    )
    deduplicated_df = deduplicate(lines_df, keep_together=partition_key)
    assert_same_rows(deduplicated_df, brute_force_deduplicate(rows))


def test_deduplicate_is_idempotent(spark):
    deduplicated_df = deduplicate(make_lines_df(spark, odd_shop.LINES))
    assert_same_rows(
        deduplicate(deduplicated_df.union(deduplicated_df)), deduplicated_df
    )


def test_deduplicate_accepts_custom_ordering(spark):
    lines_df = make_lines_df(spark, [line(quantity=5), line(quantity=2)])
    assert deduplicate(lines_df, [asc("quantity")]).first().quantity == 2


def test_column_pruning_preserves_remaining_values(spark):
    lines_df = make_lines_df(spark, odd_shop.LINES)
    pruned_df = clean_sales(prune_columns(lines_df, "country"))
    assert "description" not in pruned_df.columns
    assert_same_rows(pruned_df, clean_sales(lines_df).select(*pruned_df.columns))


def test_only_hot_keys_are_split_across_partitions(spark):
    lines_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'HOT' WHEN 1 THEN string(id div 30) END AS invoice_no",
        "string(id % 45000) AS stock_code",
        "TIMESTAMP_NTZ '2024-01-01' AS invoice_date",
        "int(id) AS quantity",
        "1D AS unit_price",
    )
    hot_keys_df = (
        lines_df.filter(is_hot_key(lines_df, "invoice_no"))
        .select("invoice_no")
        .distinct()
    )
    assert_same_rows(hot_keys_df, [(None,), ("HOT",)])

    deduplicated_df = deduplicate(lines_df, keep_together="invoice_no")
    checksum = (count("*"), bit_xor(xxhash64("*")))
    assert (
        deduplicated_df.agg(*checksum).first()
        == deduplicate(lines_df).agg(*checksum).first()
    )
    key_partitions_df = deduplicated_df.select(
        "invoice_no", spark_partition_id()
    ).distinct()
    split_keys_df = (
        key_partitions_df.groupBy("invoice_no")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    assert {row.invoice_no for row in split_keys_df.collect()} <= {None, "HOT"}
