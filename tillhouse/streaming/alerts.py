"""Alerts for returns within 24 hours of a sale, which indicate mistyped or cancelled orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_sub, explode, lit, pmod, sequence, to_date
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions import dates
from tillhouse.functions.lines import is_return, is_sale
from tillhouse.streaming.job import StreamingJob, append_stream
from tillhouse.streaming.messages import deduplicate_messages

ALERT_SCHEMA = {
    "sale_feed_id": "bigint",
    "return_feed_id": "bigint",
    "customer_id": "bigint",
    "stock_code": "string",
    "sale_quantity": "int",
    "return_quantity": "int",
    "minutes_between": "int",
}

# Number of salt values per (customer, product, day) join key, to spread skewed sales. Returns are
# rare, so replicating each one across all salt values is cheap.
SALT_COUNT = 8


def detect_quick_returns(messages: DataFrame) -> DataFrame:
    """Join each sale to the returns for the same customer and product 0 to 24 hours later.

    Accepts streaming or batch input, and the two rows may arrive in either order. The sale date is
    part of the join key, so a return is only compared with sales from the same or previous day.
    """
    candidates = messages.dropna(subset=["customer_id", "stock_code", "invoice_date"])

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        aliases = {
            name: f"{prefix}_{name}" for name in ("feed_id", "quantity", "invoice_date")
        }
        return deduplicate_messages(
            df, "customer_id", "stock_code", *aliases
        ).withColumnsRenamed(aliases)

    sales = (
        prepare_join_side(candidates.filter(is_sale()), "sale")
        .withColumn("sale_day", to_date("sale_invoice_date"))
        .withColumn("salt", pmod(F.hash("sale_feed_id"), SALT_COUNT))
    )
    return_day = to_date("return_invoice_date")
    returns = (
        prepare_join_side(candidates.filter(is_return()), "return")
        .withColumn("sale_day", explode(array(date_sub(return_day, 1), return_day)))
        .withColumn("salt", explode(sequence(lit(0), lit(SALT_COUNT - 1))))
    )
    return (
        sales.join(returns, ["customer_id", "stock_code", "sale_day", "salt"])
        .filter(
            "return_invoice_date - sale_invoice_date BETWEEN INTERVAL 0 HOURS AND INTERVAL 24 HOURS"
        )
        .withColumn(
            "minutes_between",
            dates.minutes_between("sale_invoice_date", "return_invoice_date"),
        )
        .select(*ALERT_SCHEMA)
    )


class QuickReturnAlerts(StreamingJob):
    """Append each alert from ``detect_quick_returns`` to a table exactly once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.alerts = self.table("quick_returns", ALERT_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": append_stream(self.alerts, detect_quick_returns(stream))}

    def result(self) -> DataFrame:
        return self.alerts.read()
