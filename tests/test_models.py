from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from tests.builders import to_datetime, make_df, line, make_sales_df
from tests.comparison import assert_same_rows
from tillhouse.models import forecasts
from tillhouse.models.categories import UNCATEGORISED, categorise_products
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators import sketches
from tillhouse.queries._facts import read_sales
from tillhouse.sources.scratch import checkpoint

PREDICTIONS = {
    forecasts.predict_churn: ("customer_id", "churn_probability"),
    forecasts.forecast_spend: ("customer_id", "predicted_amount"),
    forecasts.forecast_demand: ("stock_code", "week_no", "predicted_quantity"),
    recommend_products: ("customer_id", "rank", "stock_code", "score"),
}


@pytest.fixture(scope="module")
def odd_sales(spark, odd_dir):
    return checkpoint(read_sales(spark, odd_dir, "customer_id"))


@pytest.mark.parametrize("model", PREDICTIONS)
def test_holdout_sales_do_not_leak_into_predictions(odd_sales, model):
    max_date = lit(odd_sales.agg(F.max("order_date")).first()[0])
    filtered_df = odd_sales.filter(
        ~datediff(max_date, "order_date").between(1, 89)
    ).repartition(3)
    predictions = [model(sales_df, holdout=90) for sales_df in (odd_sales, filtered_df)]
    assert_same_rows(*(df.select(*PREDICTIONS[model]) for df in predictions))


def test_short_history_falls_back_to_naive_forecasts(spark):
    sales_df = make_sales_df(
        spark, [line(time="2024-01-01", price=8.0), line(time="2024-04-10")]
    )
    assert forecasts.predict_churn(sales_df).collect() == [(1, 10, 1, 8, False, 0.1)]
    assert forecasts.forecast_spend(sales_df).collect() == [(1, 8, 1, 8.0)]


def test_weekly_demand_forecast_follows_trend(spark):
    rows = [
        line(f"{week}-{order}", time=to_datetime("2024-01-01") + timedelta(weeks=week))
        for week in range(12)
        for order in range(20 + week)
    ]
    weeks = sorted(
        forecasts.forecast_demand(make_sales_df(spark, rows), holdout=0).collect()
    )
    quantities = [
        weeks[0].baseline_quantity,
        *(week.predicted_quantity for week in weeks),
        35,
    ]
    assert quantities == sorted(set(quantities))


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_recommendations_rank_co_purchases_first_and_exclude_purchased(
    spark, setting, broadcast_threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    rows = [line(f"{n}", code, customer=n) for n in range(5) for code in ("POT", "LID")]
    rows += [line(f"b{n}", "BAG", customer=n) for n in (*range(5), *range(10, 20))]
    rows += [line("99", "POT", customer=99)]
    recommendations_df = recommend_products(make_sales_df(spark, rows), holdout=0)
    assert_same_rows(
        recommendations_df.filter("customer_id IN (0, 10, 99)").drop("score"),
        [(10, 1, "POT"), (10, 2, "LID"), (99, 1, "LID"), (99, 2, "BAG")],
    )


def test_categorises_by_product_type_ignoring_style_and_colour(spark):
    styles = ["Waxed heron", "Woven comet", "Crêpe otter", "Waxed otter", "Woven heron"]
    categories = ["LADLE", "VASE", "APRON"]
    expected = {
        f"{style} {category} {variant}": category
        for style, category, variant in product(
            styles, categories, ["teal", "plum, boxed", '9"']
        )
    }
    expected |= {f"{category} teal, tapir range": category for category in categories}
    expected |= {None: UNCATEGORISED, "🎁 42": UNCATEGORISED}
    names_df = make_df(
        spark, [(name,) for name in expected], {"product_name": "string"}
    )
    assert_same_rows(categorise_products(names_df), expected.items())


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    lines_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 499 = 0 THEN 'often' WHEN id % 1009 = 0 THEN 'rare' "
        "ELSE string(id) END AS stock_code",
        "DATE '2024-01-30' + int(id % 4) AS order_date",
        "id div 2 AS customer_id",
        "string(id) AS invoice_no",
        "1.00 AS amount",
    )
    [(code, estimate, total)] = sketches.frequent_products(lines_df).collect()
    assert (code, total) == ("often", 300_000)
    assert estimate == pytest.approx(602, abs=150)

    overall_df = sketches.period_estimates(sketches.daily_sketches(lines_df)).filter(
        "grain = 'all'"
    )
    assert overall_df.first()[3:] == pytest.approx((150_000, 300_000), rel=0.05)
