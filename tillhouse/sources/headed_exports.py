"""Read CSV exports whose column order varies by sender, using each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    col,
    collect_set,
    from_csv,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    transform,
    trim,
)

from tillhouse import schemas
from tillhouse.functions import csv_fields
from tillhouse.operators.records import is_skipped
from tillhouse.operators.skew import join_lookup
from tillhouse.sources.exports import export_file_name, read_text
from tillhouse.sources.scratch import materialize_as_parquet


class HeaderError(ValueError):
    """Raised when an export's header is missing a required invoice line column."""


class HeaderedExportReader:
    """Reader for the exports at ``path``, whose headers may list columns in any order and case.

    The constructor reads the headers and raises ``HeaderError`` if one is missing any of the eight
    required columns. Missing sender fields are null, and unknown columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        lines = read_text(spark, path).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            export_file_name().alias("file_name"),
            col("value").alias("raw_line"),
        )
        headers = materialize_as_parquet(
            _get_header_lines(lines.filter("block = 0 AND raw_line != ''"))
            .select("path", _normalize_header(col("raw_line")).alias("header"))
            .withColumn("width", csv_fields.field_count(col("header")))
        )
        self._widest = headers.agg(F.max("width")).first()[0] or 1
        names = transform(self._split("header"), lambda name: trim(name))
        expected = lit([name.lower() for name in schemas.EXPORT_NAMES.values()])
        indices = transform(
            expected, lambda name: array_position(names, name).cast("int") - 1
        )
        layouts = headers.withColumn("places", indices)

        is_incomplete = array_min(F.slice("places", 1, len(schemas.LINE))) < 0
        if invalid := layouts.filter(is_incomplete).first():
            raise HeaderError(
                f"{invalid.path} lacks a required column; it has {invalid.header}"
            )
        is_header = _normalize_header(col("raw_line")) == col("header")
        self._records = (
            join_lookup(lines, layouts, ["path"], "raw_line")
            .filter(~is_skipped() & ~is_header)
            .withColumn("field_count", csv_fields.field_count(col("raw_line")))
        )

    def parsed(self, time_formats: Sequence[str] = ()) -> DataFrame:
        """Parse the records whose field count matches their header into the raw line schema."""
        records = self._records.filter("field_count = width")
        fields = records.select(
            "file_name", "places", self._split("raw_line").alias("fields")
        )
        untyped_df = fields.selectExpr(
            "file_name",
            *(
                f"get(fields, places[{i}]) AS {name}"
                for i, name in enumerate(schemas.RAW_LINE)
            ),
        )
        return untyped_df.withColumns(
            {
                name: csv_fields.parse_field(col(name), data_type, time_formats)
                for name, data_type in schemas.RAW_LINE.items()
            }
        )

    def quarantined(self) -> DataFrame:
        """Return the raw records whose field count doesn't match their header."""
        return self._records.filter("field_count != width").select(
            *schemas.QUARANTINED_LINE
        )

    def _split(self, column: str) -> Column:
        names = [f"field_{i}" for i in range(self._widest)]
        fields = from_csv(
            column, schemas.ddl(dict.fromkeys(names, "string")), {"escape": '"'}
        )
        return transform(
            array(fields), lambda parsed: array(*(parsed[n] for n in names))
        )[0]


def _get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first ``raw_line`` for each ``path``.

    On its own, ``min_by`` over a string uses a sort aggregate, which sorts all lines by path.
    Adding ``collect_set`` (over the file's single block) switches Spark to an object hash
    aggregate, which tracks the first line per file instead.
    """
    return (
        lines.withColumn("place", monotonically_increasing_id())
        .groupBy("path")
        .agg(
            min_by("raw_line", "place").alias("raw_line"),
            collect_set("block").alias("read"),
        )
        .filter(array_contains("read", 0))
    )


def _normalize_header(header: Column) -> Column:
    return lower(ltrim(header, lit(csv_fields.BYTE_ORDER_MARK)))
