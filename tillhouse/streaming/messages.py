"""Prepare feed messages for the live monitors, which deduplicate by message ID, not line key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tillhouse.operators.cleaning import select_sales


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered messages by ``feed_id`` and select ``columns``.

    Only the message IDs are kept in the state store.
    """
    projected = messages.select(*dict.fromkeys(["feed_id", *columns]))
    return projected.dropDuplicates(["feed_id"]).select(*columns)


def get_valid_dated_sales(messages: DataFrame) -> DataFrame:
    """Return the valid sales with a non-null ``invoice_date``, with standard cleaning applied."""
    return select_sales(messages.filter(isnotnull("invoice_date")))
