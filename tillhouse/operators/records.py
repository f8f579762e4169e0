"""Parse the ``(file_name, raw_line)`` rows of CSV exports into typed invoice lines.

Empty lines and headers are skipped anywhere in a file. Records with the 8 invoice line fields,
optionally followed by the sender's 6 extra fields, are loaded. All others are quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from tillhouse import schemas
from tillhouse.functions import csv_fields

HEADER_START = "InvoiceNo,"
FIELD_COUNTS = (len(schemas.LINE), len(schemas.RAW_LINE))

# Maps each load audit counter to the field whose parse failures it counts.
_AUDITED_FIELDS = {
    "bad_quantity": "quantity",
    "bad_date": "invoice_date",
    "bad_price": "unit_price",
    "bad_customer": "customer_id",
}

# Candidate types for schema inference, narrowest first. The fallback is string.
_INFERRED_TYPES = {
    "int": csv_fields.to_int,
    "bigint": csv_fields.to_bigint,
    "double": csv_fields.to_double,
    "timestamp": csv_fields.to_iso_time,
}


def parse_records(lines: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse loadable records into ``file_name`` and the raw columns, without cleaning them.

    Values that can't be parsed as their column's type become null, and the row is kept.
    """
    records = _with_fields(lines.filter(_is_loadable()))
    typed_columns = (
        _typed(name, time_formats).alias(name) for name in schemas.RAW_LINE
    )
    return records.select("file_name", *typed_columns)


def quarantined_records(lines: DataFrame) -> DataFrame:
    """Return records with an invalid field count, unchanged so that they can be repaired."""
    malformed = lines.filter(~is_skipped() & ~_field_count().isin(*FIELD_COUNTS))
    return malformed.select(
        "file_name", "raw_line", _field_count().alias("field_count")
    )


def audit_load(lines: DataFrame) -> DataFrame:
    """Count skipped, quarantined and loaded lines, and unparseable values, per file."""
    loaded_fields = when(_is_loadable(), _split_fields())
    classified = lines.select(
        "file_name", is_skipped().alias("skipped"), loaded_fields.alias("fields")
    )
    return classified.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if("skipped").alias("skipped_lines"),
        count_if(~col("skipped") & isnull("fields")).alias("quarantined_lines"),
        count("fields").alias("loaded_rows"),
        *(
            count_if(_field(name).isNotNull() & _typed(name).isNull()).alias(counter)
            for counter, name in _AUDITED_FIELDS.items()
        ),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and field position."""
    type_names = [*_INFERRED_TYPES, "string"]
    matching_indexes = (
        when(parse(col("value")).isNotNull(), index)
        for index, parse in enumerate(_INFERRED_TYPES.values())
    )
    values = (
        _with_fields(lines.filter(_is_loadable()))
        .select("file_name", posexplode(array("fields.*")).alias("position", "value"))
        .filter(isnotnull("value"))
        .withColumn(
            "narrowest", coalesce(*matching_indexes, lit(type_names.index("string")))
        )
    )
    # Numeric types widen to the largest one, but numbers mixed with timestamps fall back to string.
    min_index = F.min("narrowest")
    max_index = F.max("narrowest")
    is_mixed = (max_index == type_names.index("timestamp")) & (min_index < max_index)
    return values.groupBy("file_name", (col("position") + 1).alias("field_no")).agg(
        count("*").alias("value_count"),
        when(is_mixed, "string")
        .otherwise(lit(type_names)[max_index])
        .alias("inferred_type"),
    )


def is_skipped() -> Column:
    """Check whether ``raw_line`` is empty or the standard header."""
    line = col("raw_line")
    header_with_bom = csv_fields.BYTE_ORDER_MARK + HEADER_START
    return (
        (line == "") | line.startswith(HEADER_START) | line.startswith(header_with_bom)
    )


def _is_loadable() -> Column:
    return ~is_skipped() & _field_count().isin(*FIELD_COUNTS)


def _field_count() -> Column:
    return csv_fields.field_count(col("raw_line"))


def _split_fields() -> Column:
    """Split the record into a struct of string fields. Empty and missing fields are null."""
    string_schema = schemas.ddl(dict.fromkeys(schemas.RAW_LINE, "string"))
    return from_csv("raw_line", string_schema, {"escape": '"'})


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", _split_fields().alias("fields"))


def _field(name: str) -> Column:
    return col(f"fields.{name}")


def _typed(name: str, time_formats: Sequence[str] = ()) -> Column:
    return csv_fields.parse_field(_field(name), schemas.RAW_LINE[name], time_formats)
