"""Per-layer metrics that let an operator sanity-check a build."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.models.rfm import standardise
from tillhouse.models.segments import describe_segments, segment_share
from tillhouse.operators import metrics, quality
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently

log = logging.getLogger(__name__)


def layer_metrics(warehouse: Warehouse, layer: str) -> dict[str, DataFrame]:
    """Return a stored layer's metrics, keyed by title. No result grows with the line count."""
    builders = {
        "ods": _raw_metrics,
        "dwd": _detail,
        "dws": _summary_metrics,
        "ads": _report_metrics,
    }
    return builders[layer](warehouse)


def log_metrics(warehouse: Warehouse, layer: str) -> None:
    """Compute and log a layer's metrics."""
    metric_dfs = layer_metrics(warehouse, layer)
    results = run_concurrently(
        warehouse.spark, (df.collect for df in metric_dfs.values())
    )
    for title, rows in zip(metric_dfs, results):
        for row in rows:
            values = ", ".join(
                f"{name}={value}" for name, value in row.asDict().items()
            )
            log.info("%s %s: %s", layer, title, values)


def _raw_metrics(warehouse: Warehouse) -> dict[str, DataFrame]:
    lines = warehouse.read("ods_retail")
    table_stats = lines.agg(
        count("*").alias("row_count"),
        lit(len(lines.columns)).alias("column_count"),
        lit(lines.columns).alias("column_names"),
    )
    return {
        "size": table_stats,
        "quarantine": warehouse.quarantine.read().agg(count("*").alias("row_count")),
        "monthly volume": quality.raw_monthly_volume(lines).orderBy("year", "month"),
    }


def _detail(warehouse: Warehouse) -> dict[str, DataFrame]:
    sales = warehouse.read("dwd_retail_detail")
    return {
        "cleaning audit": quality.cleaning_audit(warehouse.read("ods_retail")),
        "sales quality": quality.sales_quality(sales),
        "sample": sales.limit(5),
    }


def _summary_metrics(warehouse: Warehouse) -> dict[str, DataFrame]:
    customers, days, products, countries = map(
        warehouse.read, ("dws_user", "dws_daily", "dws_product", "dws_country")
    )
    return {
        "headline figures": metrics.headline_metrics(
            customers, days, products, countries
        ),
        "best products": metrics.top_products(products, 10),
        "best countries": metrics.top_countries(countries, 10),
    }


def _report_metrics(warehouse: Warehouse) -> dict[str, DataFrame]:
    segments = warehouse.read("ads_rfm")
    return {
        "segment profiles": describe_segments(standardise(segments)),
        "segment sizes": segment_share(segments),
        "monthly trend": warehouse.read("ads_monthly_trend"),
        "top products": warehouse.read("ads_top_products"),
        "repurchase rate": warehouse.read("ads_repurchase_rate"),
    }
