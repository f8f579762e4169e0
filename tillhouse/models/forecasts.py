"""Churn, spend and demand forecasts, returned with actuals for backtesting.

The last ``holdout`` days of sales are excluded from training; a holdout of 0 forecasts beyond the
end of the data. Models train on snapshots at earlier forecast origins, whose outcomes are known.
Time is measured as ``age``: days before the cut-off, negative for dates after it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    isnotnull,
    least,
    lit,
    log1p,
    posexplode,
    when,
)

from tillhouse.functions import money
from tillhouse.models.blending import blend_estimates
from tillhouse.models.training import feature_vector, repartition_deterministically
from tillhouse.operators.trends import select_dated_sales
from tillhouse.session import cached
from tillhouse.sources.scratch import checkpoint

BASELINE_WEEKS = 8
WEEKS_PER_YEAR = 52

# Each week's trend and seasonality ratio is raised to this power, then clipped to these bounds.
DAMPING = 0.4
FACTOR_BOUNDS = (0.75, 1.3)


def predict_churn(sales: DataFrame, horizon: int = 90, holdout: int = 90) -> DataFrame:
    """Predict each customer's probability of no purchase in the ``horizon`` days after the cut-off.

    The model is a logistic regression on log-transformed recency, frequency, spend, tenure and
    recent orders. It falls back to recency alone if the history is too short to have both classes.
    """
    by_order = sales.groupBy("customer_id", "order_date", "invoice_no")
    orders = _with_age(
        by_order.agg(money.total("amount").alias("amount")), "customer_id", holdout
    )
    is_historical = col("age") >= 0
    snapshots = checkpoint(
        _expand_by_origin(orders, [0, horizon])
        .groupBy("origin", "customer_id")
        .agg(
            F.min(when(is_historical, col("age"))).alias("r"),
            count_distinct(when(is_historical, col("invoice_no"))).alias("f"),
            money.total("amount", where=is_historical).alias("m"),
            F.max("age").alias("tenure"),
            count_if(_in_last_days(2 * horizon)).alias("recent_orders"),
            (count_if(_in_next_days(horizon)) == 0).alias("churned"),
        )
        .filter("tenure >= 0")
    )
    training = snapshots.filter("origin > 0")
    if training.select("churned").distinct().count() == 2:
        features = [log1p(name) for name in ("r", "f", "m", "tenure", "recent_orders")]
        probability = _fit_probability(training, features)
    else:
        probability = col("r") / (col("r") + horizon)
    return snapshots.filter("origin = 0").select(
        "customer_id", "r", "f", "m", "churned", probability.alias("churn_probability")
    )


def forecast_spend(sales: DataFrame, horizon: int = 90, holdout: int = 90) -> DataFrame:
    """Forecast each customer's spend in the ``horizon`` days after the cut-off.

    The forecast blends their spend in the last period with their average spend per period over
    the last four periods and over their lifetime.
    """
    daily_sales = sales.groupBy("customer_id", "order_date").agg(
        money.total("amount").alias("amount")
    )
    lifetime_periods = F.max("age") / horizon + 1
    recent_periods = least(lifetime_periods, lit(4))
    snapshots = checkpoint(
        _expand_by_origin(_with_age(daily_sales, "customer_id", holdout), [0, horizon])
        .groupBy("origin", "customer_id")
        .agg(
            F.max("age").alias("tenure"),
            money.total("amount", where=_in_last_days(horizon)).alias("recent_amount"),
            money.total("amount", where=_in_next_days(horizon)).alias("actual_amount"),
            _rate("amount", _in_last_days(4 * horizon), recent_periods).alias(
                "year_rate"
            ),
            _rate("amount", col("age") >= 0, lifetime_periods).alias("life_rate"),
        )
        .filter("tenure >= 0")
    )
    current = snapshots.filter("origin = 0")
    predicted = blend_estimates(
        ["recent_amount", "year_rate", "life_rate"],
        "actual_amount",
        snapshots.filter("origin > 0"),
        current,
    )
    return current.select(
        "customer_id",
        "recent_amount",
        "actual_amount",
        predicted.alias("predicted_amount"),
    )


def forecast_demand(sales: DataFrame, weeks: int = 4, holdout: int = 28) -> DataFrame:
    """Forecast unit demand per product for each of the ``weeks`` after the cut-off.

    A product's level blends its 8-week and 26-week moving averages with its recent order line rate
    times its mean quantity per line, which is robust to a single bulk order. Each week, the level
    is scaled by a damped store-wide trend and seasonality factor. Forecasts for products with
    intermittent demand are shrunk towards zero, since their typical week has no sales.
    """
    horizon = 7 * weeks
    daily_sales = sales.groupBy("stock_code", "order_date").agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("lines")
    )

    def weekly_average(measure: str, window_weeks: int) -> Column:
        return _rate(measure, _in_last_days(7 * window_weeks), lit(window_weeks))

    is_historical = col("age") >= 0
    units_per_line = _rate(
        "quantity", is_historical, F.sum(when(is_historical, col("lines")))
    )
    actuals = (
        F.sum(
            when(
                _in_next_days(7 * week + 7) & ~_in_next_days(7 * week), col("quantity")
            ).otherwise(0)
        )
        for week in range(weeks)
    )
    estimates = {
        "baseline_quantity": weekly_average("quantity", BASELINE_WEEKS),
        "half_year": weekly_average("quantity", 26),
        "month_of_lines": weekly_average("lines", 4) * units_per_line,
        "quarter_of_lines": weekly_average("lines", 13) * units_per_line,
    }
    sales_with_age = _with_age(daily_sales, "stock_code", holdout)
    snapshots = checkpoint(
        _expand_by_origin(sales_with_age, [0, horizon, 2 * horizon, 3 * horizon])
        .groupBy("origin", "stock_code")
        .agg(
            F.max("age").alias("tenure"),
            array(*actuals).alias("actuals"),
            _rate("quantity", _in_next_days(horizon), lit(weeks)).alias("mean_actual"),
            (-expm1(-weekly_average("lines", BASELINE_WEEKS))).alias("chance_of_sale"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .filter("tenure >= 0")
    )
    current = snapshots.filter("origin = 0")
    level = blend_estimates(
        list(estimates), "mean_actual", snapshots.filter("origin > 0"), current
    )
    factor = lit(_weekly_factors(sales_with_age, weeks))[col("week")]
    predicted = level * factor * (2 + col("chance_of_sale")) / 3
    return current.select(
        "*", posexplode("actuals").alias("week", "actual_quantity")
    ).select(
        "stock_code",
        (col("week") + 1).alias("week_no"),
        "actual_quantity",
        "baseline_quantity",
        predicted.alias("predicted_quantity"),
    )


def _weekly_factors(sales_with_age: DataFrame, weeks: int) -> list[float]:
    """Estimate store-wide order line volume per forecast week, relative to the last eight weeks.

    The estimate extrapolates a linear trend over those eight weeks. If last year's sales are
    available, it is averaged with the seasonal ratio for the same weeks of that year.
    """
    history_weeks = WEEKS_PER_YEAR + BASELINE_WEEKS
    line_counts = np.zeros(history_weeks)
    by_week = (
        sales_with_age.filter(_in_last_days(7 * history_weeks))
        .groupBy(expr("age div 7"))
        .sum("lines")
    )
    for weeks_ago, count in by_week.collect():
        line_counts[-1 - weeks_ago] = count
    recent = line_counts[-BASELINE_WEEKS:]
    prior_year = line_counts[:BASELINE_WEEKS]
    if not recent.any():
        return [1.0] * weeks

    forecast_weeks = BASELINE_WEEKS + np.arange(weeks)
    ratios = [
        np.polyval(np.polyfit(range(BASELINE_WEEKS), recent, 1), forecast_weeks)
        / recent.mean()
    ]
    if prior_year[0] and weeks <= WEEKS_PER_YEAR:
        ratios.append(line_counts[forecast_weeks] / prior_year.mean())
    return (
        np.clip(np.mean(ratios, axis=0).clip(0) ** DAMPING, *FACTOR_BOUNDS)
        .round(6)
        .tolist()
    )


def _with_age(df: DataFrame, key: str, holdout: int) -> DataFrame:
    """Add ``age`` to dated rows with a non-null ``key``. The cut-off is computed from all rows."""
    df = checkpoint(select_dated_sales(df).hint("rebalance", key))
    latest_date = lit(df.agg(F.max("order_date")).first()[0])
    age = datediff(latest_date, "order_date") - holdout
    return df.filter(isnotnull(key)).withColumn("age", age)


def _expand_by_origin(df: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Replicate rows per ``origin`` (days before the cut-off), with ``age`` relative to it."""
    expanded = df.withColumn("origin", explode(lit(list(origins))))
    return expanded.withColumn("age", col("age") - col("origin"))


def _in_last_days(days: int) -> Column:
    return col("age").between(0, days - 1)


def _in_next_days(days: int) -> Column:
    return col("age").between(-days, -1)


def _rate(measure: str, condition: Column, denominator: Column) -> Column:
    return money.safe_ratio(
        F.sum(when(condition, col(measure)).otherwise(0)), denominator
    )


def _fit_probability(training: DataFrame, features: Sequence[Column]) -> Column:
    label = col("churned").cast("double").alias("label")
    examples = repartition_deterministically(training, ["customer_id"]).select(
        feature_vector(features), label
    )
    with cached(examples):
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    # Round for reproducibility: the last digits depend on task completion order.
    weights = (round(weight, 6) for weight in model.coefficients.toArray().tolist())
    score = sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(0)
    )
    return 1 / (1 + exp(-score - round(model.intercept, 6)))
