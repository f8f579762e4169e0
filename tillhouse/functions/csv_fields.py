"""Strict parsing of CSV records and fields.

Spark's casts are lenient: they trim whitespace and accept "1d" or "NaN" as numbers. Each value is
therefore validated against its expected format first, and becomes null if it doesn't match.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

INTEGER_PATTERN = r"\A-?[0-9]+\z"
IDENTIFIER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
ISO_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
US_TIME_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"

# An opening quote must be at the start of a field. An unterminated one runs to the end of the line.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+(?:"|\z)'


def field_count(record: Column) -> Column:
    """Count the fields in a CSV record, ignoring commas inside quoted fields."""
    stripped = when(
        record.contains('"'), regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(record)
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1


def to_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_bigint(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_identifier(text: Column) -> Column:
    """Parse a 64-bit integer ID, allowing the trailing ".0" that spreadsheets can add."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(IDENTIFIER_PATTERN), digits.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse digits with an optional minus sign, decimal fraction and exponent as a double."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_finite_double(text: Column) -> Column:
    """Parse like ``to_double``, but return null on overflow."""
    return when(F.abs(text.try_cast("double")) < math.inf, to_double(text))


def to_iso_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` format."""
    reordered = regexp_replace(text, US_TIME_PATTERN, "$3-$1-$2 $4")
    us_timestamp = when(
        text.rlike(US_TIME_PATTERN), reordered.try_cast("timestamp_ntz")
    )
    return coalesce(to_iso_time(text), us_timestamp)


def parse_timestamp(text: Column, time_format: str) -> Column:
    """A real time written in a Spark datetime pattern, such as ``dd.MM.yyyy HH:mm``."""
    # Null-on-error parsing needs a zoned timestamp, so use UTC, which has no daylight saving gaps.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def parse_field(
    text: Column, sql_type: str, time_formats: Sequence[str] = ()
) -> Column:
    """Parse a field as one of the SQL types in the invoice line schema.

    Timestamps use the first matching pattern in ``time_formats``, or ``to_time`` if none are given.
    """
    if sql_type == "string":
        return text
    if sql_type == "timestamp_ntz" and time_formats:
        return coalesce(*(parse_timestamp(text, pattern) for pattern in time_formats))
    parsers = {
        "int": to_int,
        "bigint": to_identifier,
        "double": to_finite_double,
        "timestamp_ntz": to_time,
    }
    return parsers[sql_type](text)
