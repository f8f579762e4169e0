from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException

from tests.builders import make_df, line, make_sales_df
from tillhouse.functions import money
from tillhouse.operators.summaries import summarise_countries

PRICES = st.builds(
    lambda unscaled, scale: Decimal(unscaled).scaleb(-scale),
    st.integers(-(10**5), 10**5),
    st.integers(0, 8),
)


@given(
    st.lists(st.tuples(st.integers(-9_999, 9_999), PRICES), min_size=20, max_size=60)
)
@example([(3, Decimal("0.145")), (-1, Decimal("1.005")), (2**31 - 1, Decimal("4.65"))])
def test_line_value_is_the_rounded_decimal_product(spark, cases):
    rows = [(quantity, float(price)) for quantity, price in cases]
    lines_df = make_df(spark, rows, {"quantity": "int", "unit_price": "double"})
    assert [row[0] for row in lines_df.select(money.line_value()).collect()] == [
        (quantity * price).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for quantity, price in cases
    ]


def test_percent_rounds_half_up_and_returns_zero_for_zero_denominator(spark):
    rows = [(1, 32), (2, 3), (201, 20_000), (0, 0), (10**17, 10**18)]
    counts_df = make_df(spark, rows, {"part": "bigint", "whole": "bigint"})
    percentages = [
        row[0] for row in counts_df.select(money.percent("part", "whole")).collect()
    ]
    assert percentages == [3.13, 66.67, 1.01, 0.0, 10.0]


def test_decimal_overflow_raises_unless_precision_is_increased(spark, setting):
    overflow_rows = [line(quantity=10**9, price=10_000.0)]
    with pytest.raises(ArithmeticException):
        make_sales_df(spark, overflow_rows).collect()

    setting(money.AMOUNT_DIGITS_SETTING, "18")
    setting(money.TOTAL_DIGITS_SETTING, "22")
    assert (
        summarise_countries(make_sales_df(spark, overflow_rows)).first().total_amount
        == 10**13
    )
