"""Transformations that derive each warehouse table from its upstream table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.models.rfm import rfm_values
from tillhouse.models.segments import SegmentModel
from tillhouse.operators import cleaning, metrics, summaries


def segment_report(rfm: DataFrame) -> DataFrame:
    """Fit a new segment model and score every customer to produce ``ads_rfm``."""
    return SegmentModel.fit(rfm).score(rfm).select(*schemas.CUSTOMER_SEGMENT)


# The two detail tables share no intermediate result. The line key determines whether a line is a
# return, so Spark filters before deduplicating, and each raw row is shuffled for only one table.
TABLE_TRANSFORMS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "dwd_retail_detail": ("ods_retail", cleaning.clean_sales),
    "dwd_return_detail": ("ods_retail", cleaning.clean_returns),
    "dws_user": ("dwd_retail_detail", summaries.summarise_customers),
    "dws_product": (
        "dwd_retail_detail",
        partial(summaries.summarise_products, stored=True),
    ),
    "dws_daily": ("dwd_retail_detail", summaries.summarise_days),
    "dws_country": ("dwd_retail_detail", summaries.summarise_countries),
    "ads_rfm": ("dws_user", lambda customers: segment_report(rfm_values(customers))),
    "ads_monthly_trend": ("dws_daily", metrics.monthly_trend),
    "ads_top_products": ("dws_product", metrics.top_products),
    "ads_repurchase_rate": ("dws_user", metrics.repurchase_rate),
}
