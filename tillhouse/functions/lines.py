"""Rules for classifying invoice lines as sales, returns or invalid records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from tillhouse.functions import money

# Invoice number prefix that marks a return (case-sensitive).
RETURN_PREFIX = "C"

# Explicit null checks keep each predicate from evaluating to null and allow predicate pushdown.
_IS_RETURN = f"(invoice_no IS NOT NULL AND startswith(invoice_no, '{RETURN_PREFIX}'))"
_IS_VALID = "(quantity IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL AND unit_price > 0)"


def is_return() -> Column:
    """Check whether the line is a return. False if the invoice number is null."""
    return expr(_IS_RETURN)


def is_sale() -> Column:
    """Check whether the line is a sale: not a return, with a positive quantity and price."""
    return expr(f"NOT {_IS_RETURN} AND {_IS_VALID}")


def is_rejected() -> Column:
    """Check whether the line is neither a sale nor a return."""
    return expr(f"NOT {_IS_RETURN} AND NOT {_IS_VALID}")


def reject_reason() -> Column:
    """Return the reason code for the first validation rule that a rejected line fails."""
    return (
        when(isnull("quantity"), "missing_quantity")
        .when(col("quantity") <= 0, "nonpositive_quantity")
        .when(isnull("unit_price"), "missing_price")
        .otherwise("nonpositive_price")
    )


def return_value() -> Column:
    """Compute the absolute refund amount, or 0 if the price is null or non-positive."""
    refund_amount = F.abs(money.line_value(money.total_type()))
    return coalesce(when(col("unit_price") > 0, refund_amount), lit(0))
