"""Sketch-based approximate aggregates and forecasts backtested against actuals."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecasts, recommendations
from tillhouse.operators import sketches
from tillhouse.queries._facts import read_lines, read_sales
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Table


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per calendar period from stored daily sketches."""
    sketch_table = Table(
        spark,
        f"{create_scratch_folder(spark)}/daily_sketches.parquet",
        sketches.DAILY_SKETCH_SCHEMA,
    )
    sketch_table.overwrite(
        sketches.daily_sketches(read_sales(spark, data_dir, "customer_id"))
    )
    return sketches.period_estimates(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per country to expose skew."""
    return sketches.order_value_quantiles(read_sales(spark, data_dir, "country"))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products: all with at least 0.2% of raw lines, and none below 0.1%."""
    return sketches.frequent_products(read_lines(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for a 90-day holdout."""
    return forecasts.predict_churn(read_sales(spark, data_dir, "customer_id"))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual spend per customer, holding out the last 90 days."""
    return forecasts.forecast_spend(read_sales(spark, data_dir, "customer_id"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units sold per product, holding out the last four weeks."""
    return forecasts.forecast_demand(read_sales(spark, data_dir, by="stock_code"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 new products per customer, excluding the last 90 days from training."""
    return recommendations.recommend_products(
        read_sales(spark, data_dir, "customer_id")
    )
