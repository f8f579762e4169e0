"""Ingestion and validation of the shop's CSV exports, and CSV reports for business users."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators import records
from tillhouse.operators.cleaning import DETAIL_COLUMNS
from tillhouse.plans.build import load_exports
from tillhouse.plans.figures import log_metrics
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries._facts import SALES_SQL, read_sales
from tillhouse.sources.exports import unpack_exports
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.spreadsheets import read_spreadsheet, write_spreadsheet

EXPORTED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "invoice_date",
    "description",
    "quantity",
    "amount",
    "customer_id",
    "country",
)

_SPLIT_LINES_SQL = """
SELECT file_name, raw_line,
    raw_line = '' OR ltrim(raw_line, chr(65279)) LIKE 'InvoiceNo,%' AS skipped,
    [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
     FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"?|[^,]*),', 1)] AS fields,
    NOT skipped AND len(fields) IN (8, 14) AS loaded
FROM invoice_csv
"""

_ISO_TIME_SQL = r"""CASE WHEN {0} SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'
    THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"""
_US_TIME_SQL = r"""CASE WHEN {0} SIMILAR TO '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d'
    THEN try_strptime({0}, '%m/%d/%Y %H:%M') END"""
_READ_SQL = {
    "string": "{0}",
    "int": r"CASE WHEN {0} SIMILAR TO '-?\d+' THEN TRY_CAST({0} AS INT) END",
    "bigint": r"CASE WHEN {0} SIMILAR TO '-?\d+(\.0)?' THEN TRY_CAST({0} AS BIGINT) END",
    "double": r"CASE WHEN {0} SIMILAR TO '-?\d+(\.\d+)?([eE][-+]?\d+)?' THEN {0}::DOUBLE END",
    "timestamp_ntz": f"coalesce({_ISO_TIME_SQL}, {_US_TIME_SQL})",
}
_TYPED_FIELDS_SQL = ", ".join(
    f"{_READ_SQL[data_type].format(f'fields[{position}]')} AS {name}"
    for position, (name, data_type) in enumerate(schemas.RAW_LINE.items(), start=1)
)

PARSED_RECORDS_SQL = (
    f"SELECT file_name, {_TYPED_FIELDS_SQL} FROM ({_SPLIT_LINES_SQL}) WHERE loaded"
)


def ods_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into the raw (ODS) layer uncleaned, and quarantine malformed records."""
    scratch_dir = create_scratch_folder(spark)
    unpack_exports(read_input(spark, data_dir, "invoice_csv"), f"{scratch_dir}/exports")
    warehouse = Warehouse(spark, scratch_dir)
    load_exports(warehouse, f"{scratch_dir}/exports")
    log_metrics(warehouse, "ods")
    return warehouse.read("ods_retail")


ODS_LOAD_SQL = f"SELECT * EXCLUDE (file_name) FROM ({PARSED_RECORDS_SQL})"


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, skipped and quarantined lines and unparseable values per CSV file."""
    return records.audit_load(read_input(spark, data_dir, "invoice_csv"))


CSV_LOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE skipped) AS skipped_lines,
    count(*) FILTER (WHERE NOT skipped AND NOT loaded) AS quarantined_lines,
    count(*) FILTER (WHERE loaded) AS loaded_rows,
    count(fields[4]) FILTER (WHERE loaded AND quantity IS NULL) AS bad_quantity,
    count(fields[5]) FILTER (WHERE loaded AND invoice_date IS NULL) AS bad_date,
    count(fields[6]) FILTER (WHERE loaded AND unit_price IS NULL) AS bad_price,
    count(fields[7]) FILTER (WHERE loaded AND customer_id IS NULL) AS bad_customer
FROM (SELECT *, {_TYPED_FIELDS_SQL} FROM ({_SPLIT_LINES_SQL})) GROUP BY file_name
"""


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records unmodified so they can be corrected at the source."""
    return records.quarantined_records(read_input(spark, data_dir, "invoice_csv"))


QUARANTINED_RECORDS_SQL = f"""
SELECT file_name, raw_line, len(fields)::INT AS field_count
FROM ({_SPLIT_LINES_SQL}) WHERE NOT skipped AND NOT loaded
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all values to detect schema drift."""
    return records.infer_types(read_input(spark, data_dir, "invoice_csv"))


CSV_TYPE_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS v
    FROM ({_SPLIT_LINES_SQL}) WHERE loaded)
SELECT file_name, field_no, count(*) AS value_count,
    CASE count(*)
        WHEN count({_READ_SQL["int"].format("v")}) THEN 'int'
        WHEN count({_READ_SQL["bigint"].format("v")}) FILTER (WHERE v NOT LIKE '%.0') THEN 'bigint'
        WHEN count({_READ_SQL["double"].format("v")}) THEN 'double'
        WHEN count({_ISO_TIME_SQL.format("v")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM cells WHERE v IS NOT NULL GROUP BY file_name, field_no
"""


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales as spreadsheet-compatible CSV and return the round-tripped data."""
    output_dir = f"{create_scratch_folder(spark)}/sales.csv"
    write_spreadsheet(
        read_sales(spark, data_dir, *DETAIL_COLUMNS).select(*EXPORTED_COLUMNS),
        output_dir,
    )
    return read_spreadsheet(
        spark, output_dir, {name: schemas.SALE[name] for name in EXPORTED_COLUMNS}
    )


REPORT_EXPORT_SQL = f"""
SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code, invoice_date,
    nullif(description, '') AS description, quantity, amount, customer_id,
    nullif(country, '') AS country
FROM ({SALES_SQL})
"""
