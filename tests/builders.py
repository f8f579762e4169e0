"""Builders for small test tables and DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.cleaning import clean_sales

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.TOTAL: pa.decimal128(14, 2),
}


class InvoiceLine(NamedTuple):
    invoice_no: str | None
    stock_code: str | None
    description: str | None
    quantity: int | None
    invoice_date: datetime | None
    unit_price: float | None
    customer_id: int | None
    country: str | None


def to_datetime(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def line(
    invoice: str | None = "1",
    product: str | None = "MUG",
    time: str | datetime | None = "2024-01-02 09:00",
    quantity: int | None = 1,
    price: float | None = 1.0,
    customer: int | None = 1,
    country: str | None = "UK",
    description: str | None = "A MUG",
) -> InvoiceLine:
    """Build an invoice line whose defaults describe a valid sale."""
    return InvoiceLine(
        invoice,
        product,
        description,
        quantity,
        to_datetime(time),
        price,
        customer,
        country,
    )


def make_arrow_table(rows: Iterable[Sequence], columns: schemas.Columns) -> pa.Table:
    """Build an Arrow table from ``rows``, padding short rows with nulls."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: schemas.Columns
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), schemas.ddl(columns))


def make_lines_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_LINE)


def make_sales_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return clean_sales(make_lines_df(spark, rows))
