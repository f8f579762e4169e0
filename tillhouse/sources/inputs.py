"""Read the input tables of a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.sources.files import must_exist

INPUT_TABLES = {
    "invoice_lines": schemas.RAW_LINE,
    "invoice_csv": schemas.EXPORT_LINE,
    "invoice_feed": schemas.FEED_MESSAGE,
    "line_corrections": schemas.CORRECTION,
    "row_limits": schemas.ROW_LIMIT,
    "erasure_requests": schemas.ERASURE_REQUEST,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: schemas.Columns) -> DataFrame:
    """Read Parquet with an explicit schema. Columns missing from the files are null."""
    with must_exist(path):
        return spark.read.schema(schemas.ddl(schema)).parquet(path)
