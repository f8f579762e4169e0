"""Spreadsheet-compatible CSV for business users, with all values preserved."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions.csv_fields import BYTE_ORDER_MARK

# A worksheet is limited to 2^20 rows, including the header.
ROWS_PER_FILE = 2**20 - 1

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_spreadsheet(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite ``path`` with CSV files in parallel, preserving row order within each partition.

    Spreadsheets need a byte-order mark (BOM) to detect UTF-8. Spark has no option to write one, so
    it is prepended to the first column name, which puts it at the start of every file.
    """
    first_column, *other_columns = df.columns
    writer = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write.mode(
        "overwrite"
    )
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_spreadsheet(
    spark: SparkSession, path: str, schema: schemas.Columns
) -> DataFrame:
    """Read the output of ``write_spreadsheet``. Empty strings are read as null."""
    reader = spark.read.schema(schemas.ddl(schema))
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
