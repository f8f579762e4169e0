"""Schema definitions for the inputs and warehouse tables.

A schema is a mapping from column name to SQL type, in column order. ``AMOUNT`` and ``TOTAL`` are
placeholders for the money types, whose precision is a session setting (see ``functions.money``).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions import money

Columns = Mapping[str, str]

AMOUNT = "amount"
TOTAL = "total"

LINE = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}

# Fields derived by the source system. Cleaning recomputes these instead of trusting them.
SENDER_FIELDS = {
    "src_amount": "double",
    "src_year": "int",
    "src_month": "int",
    "src_day": "int",
    "src_hour": "int",
    "src_weekday": "string",
}

RAW_LINE = LINE | SENDER_FIELDS
FEED_MESSAGE = {"feed_id": "bigint", "sent_at": "timestamp_ntz"} | LINE
CORRECTION = {"correction_id": "bigint", "corrected_at": "timestamp_ntz"} | LINE
EXPORT_LINE = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}
QUARANTINED_LINE = {"file_name": "string", "raw_line": "string", "field_count": "int"}
ROW_LIMIT = {"table_name": "string", "min_rows": "bigint", "max_rows": "bigint"}
ERASURE_REQUEST = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "customer_id": "bigint",
}

# Raw column name -> header name in the CSV exports.
EXPORT_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "src_amount": "Amount",
    "src_year": "Year",
    "src_month": "Month",
    "src_day": "Day",
    "src_hour": "Hour",
    "src_weekday": "DayOfWeek",
}

MONTH = {"year": "int", "month": "int"}
DAY = {"order_date": "date"} | MONTH | {"quarter": "int", "dayofweek": "int"}

SALE = {
    "invoice_no": "string",
    "stock_code": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "is_return": "int",
    **DAY,
    "hour": "int",
    "amount": AMOUNT,
    "country": "string",
    "description": "string",
}

RETURN = RAW_LINE | {"is_return": "int"}

CUSTOMER_SUMMARY = {
    "customer_id": "bigint",
    "country": "string",
    "first_order_date": "date",
    "last_order_date": "date",
    "order_days": "bigint",
    "total_orders": "bigint",
    "total_quantity": "bigint",
    "total_amount": TOTAL,
    "product_count": "bigint",
    "avg_order_amount": AMOUNT,
    "recency_days": "int",
}

PRODUCT_SUMMARY = {
    "stock_code": "string",
    "description": "string",
    "total_quantity": "bigint",
    "total_amount": TOTAL,
    "order_count": "bigint",
    "customer_count": "bigint",
    "avg_unit_price": "double",
}

DAILY_SUMMARY = DAY | {
    "order_count": "bigint",
    "total_amount": TOTAL,
    "total_quantity": "bigint",
    "product_count": "bigint",
    "customer_count": "bigint",
}

COUNTRY_SUMMARY = {
    "country": "string",
    "order_count": "bigint",
    "total_amount": TOTAL,
    "customer_count": "bigint",
}

CUSTOMER_SEGMENT = {
    "customer_id": "bigint",
    "r": "int",
    "f": "bigint",
    "m": TOTAL,
    "cluster": "int",
    "user_segment": "string",
}

MONTHLY_TREND = MONTH | {
    "total_orders": "bigint",
    "total_amount": TOTAL,
    "total_quantity": "bigint",
    "total_customers": "bigint",
    "active_days": "bigint",
    "avg_daily_amount": AMOUNT,
}

TOP_PRODUCT = PRODUCT_SUMMARY | {"rank": "int"}

REPURCHASE_RATE = {
    "total_users": "bigint",
    "repurchase_users": "bigint",
    "repurchase_rate_pct": "double",
}


def ddl(columns: Columns) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    money_types = {AMOUNT: money.amount_type, TOTAL: money.total_type}
    return ", ".join(
        f"`{name}` {money_types[data_type]() if data_type in money_types else data_type}"
        for name, data_type in columns.items()
    )


def with_missing_sender_fields(df: DataFrame) -> DataFrame:
    """Add any ``SENDER_FIELDS`` missing from ``df`` as typed null columns."""
    missing = {
        name: data_type
        for name, data_type in SENDER_FIELDS.items()
        if name not in df.columns
    }
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {missing[name]}) AS {name}" for name in missing)
    )
