"""CSV exports of invoice lines, read as one row per line of text.

Exports contain two record layouts, repeated headers and malformed records, which a plain CSV
scan can't distinguish. ``operators.records`` classifies the lines and parses the valid ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from tillhouse.sources.files import must_exist


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read exports with ``read_text`` and return ``(file_name, raw_line)`` rows."""
    return _select_export_lines(read_text(spark, path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines from a file, directory tree or glob.

    Raises ``FileNotFoundError`` if no files match, so a job can fail before writing any output.
    """
    with must_exist(path):
        text_df = spark.read.option("recursiveFileLookup", True).text(path)
    if text_df.isEmpty() and not text_df.inputFiles():
        raise FileNotFoundError(f"There is no file in {path}")
    return text_df


def stream_exports(
    spark: SparkSession, folder: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream export files as they land in ``folder``, with the same schema as ``read_exports``."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": bytes_per_batch}
    return _select_export_lines(spark.readStream.options(**options).text(folder))


def unpack_exports(archive: DataFrame, folder: str) -> None:
    """Append archived ``(file_name, line_no, raw_line)`` rows to ``folder`` as CSV files.

    Each export becomes a ``file_name=<name>`` partition of part files, so large exports are written
    in parallel. Records never span lines, so every part file is valid CSV. An empty archive
    produces one empty file, which distinguishes empty input from missing input.
    """
    (
        archive.hint("rebalance", "file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "raw_line")
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder)
    )
    if archive.isEmpty():
        archive.select("raw_line").write.mode("append").text(folder)


def _select_export_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        export_file_name().alias("file_name"), col("value").alias("raw_line")
    )


def export_file_name() -> Column:
    """Return an unpacked export's ``file_name`` partition value, or else the file's base name."""
    path = _percent_decode(col("_metadata.file_path"))
    partition = regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    return when(partition != "", _percent_decode(partition)).otherwise(
        substring_index(path, "/", -1)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
