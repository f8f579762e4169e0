"""Exact decimal arithmetic for monetary values.

Line amounts and averages are ``decimal(12,2)`` and totals are ``decimal(14,2)``. Use the two
session settings below to increase the precision. With ANSI mode on (Spark's default), an overflow
fails the job instead of silently dropping the value from revenue.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)

AMOUNT_DIGITS_SETTING = "spark.tillhouse.money.amountDigits"
TOTAL_DIGITS_SETTING = "spark.tillhouse.money.totalDigits"

# Wide enough for any quantity times any price, since mistyped lines may cancel each other out.
RAW_VALUE_TYPE = "decimal(24,2)"


def amount_type() -> str:
    """Return the SQL decimal type for line amounts and averages."""
    return f"decimal({SparkSession.active().conf.get(AMOUNT_DIGITS_SETTING, '12')},2)"


def total_type() -> str:
    """Return the SQL decimal type for totals."""
    return f"decimal({SparkSession.active().conf.get(TOTAL_DIGITS_SETTING, '14')},2)"


def line_value(sql_type: str | None = None) -> Column:
    """Return ``quantity * unit_price`` as a decimal, rounding half cents away from zero.

    The result has the amount type unless a wider ``sql_type`` is given. Multiplying doubles would
    round 3 * 0.145 incorrectly. Spark casts double to decimal via a string, which is slow, so the
    common case of a whole-cent price uses integer multiplication.
    """
    result_type = sql_type or amount_type()
    return expr(f"""
        CASE WHEN abs(unit_price) < 1e6 AND rint(unit_price * 100) / 100 = unit_price
        THEN CAST(CAST(quantity * bigint(rint(unit_price * 100)) AS decimal(18)) * 0.01 AS {result_type})
        ELSE CAST(quantity * CAST(unit_price AS decimal(27,15)) AS {result_type}) END
    """)


def cast_to_total(value: Column | str) -> Column:
    """Cast ``value`` to the total type, replacing null with 0."""
    return coalesce(value, lit(0)).cast(total_type())


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally only over rows matching ``where``. An empty sum is 0."""
    return cast_to_total(
        F.sum(amount if where is None else when(where, _to_column(amount)))
    )


def average(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded half up to cents, or null if the count is 0."""
    return try_divide(amount, count).cast(amount_type())


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole`` rounded half up to two places, or 0 if ``whole`` is 0.

    Both inputs are non-negative counts or amounts. Integer division rounds ties like 1/32 exactly.
    """
    part = _to_column(part).cast("decimal(30,2)")
    whole = _to_column(whole).cast("decimal(30,2)")
    basis_points = call_function("div", part * 20000 + whole, whole * 2)
    return when(whole > 0, basis_points / 100).otherwise(0.0)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
