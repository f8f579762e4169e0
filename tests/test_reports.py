"""Test reports on a small synthetic dataset against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import to_datetime, make_df, line, make_lines_df, make_sales_df
from tests.comparison import assert_same_rows
from tillhouse import schemas
from tillhouse.operators import (
    history,
    metrics,
    quality,
    rankings,
    retention,
    returns,
    trends,
)
from tillhouse.operators.cleaning import clean_returns
from tillhouse.sources.scratch import checkpoint

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))

LINES = [
    line("A", "MUG", "2024-01-02 09:00", 2, 5.0, customer=1),
    line("B", "MUG", "2024-01-02 09:00", 1, 5.0, customer=1),
    line("D", "POT", "2024-02-01 10:00", 1, 20.0, customer=1),
    line("E", "POT", "2024-01-31 23:59", 1, 15.0, customer=2),
    line("F", "MUG", "2024-04-01 00:00", 6, 5.0, customer=2, country=None),
    line("G", None, "2024-02-01 10:30", 1, 20.0, customer=None),
    line("H", "MUG", None, 1, 7.0, customer=3),
    line("C1", "MUG", "2024-01-02 09:00", -1, 5.0, customer=1),
    line("C2", "MUG", "2024-03-31 12:00", 2, None, customer=2, country=" UK"),
]


@pytest.fixture(scope="module")
def sales(spark):
    return checkpoint(make_sales_df(spark, LINES))


@pytest.fixture(scope="module")
def facts(spark, sales):
    return sales, clean_returns(make_lines_df(spark, LINES))


def test_net_value_per_customer(facts):
    expected = [(1, 3, 1, 1, 35, 5, 30), (2, 2, 1, 2, 45, 0, 45), (3, 1, 0, 1, 7, 0, 7)]
    assert_same_rows(returns.customer_net_value(*facts), expected)


def test_net_revenue_attributes_returns_to_return_month(facts):
    assert_same_rows(
        returns.net_revenue_monthly(*facts),
        [
            (2024, 1, "UK", 3, 1, 30, 5, 25, 25.0),
            (2024, 2, "UK", 2, 0, 40, 0, 40, 0.0),
            (2024, 3, "UK", 0, 1, 0, 0, 0, 100.0),
            (2024, 4, None, 1, 0, 30, 0, 30, 0.0),
            (None, None, "UK", 1, 0, 7, 0, 7, 0.0),
        ],
    )


def test_return_rates_per_product(facts):
    assert_same_rows(
        returns.product_return_rates(*facts),
        [
            ("MUG", 4, 2, 10, 3, 47, 33.33),
            ("POT", 2, 0, 2, 0, 35, 0.0),
            (None, 1, 0, 1, 0, 20, 0.0),
        ],
    )


def test_return_matches_sale_at_same_timestamp_but_not_later(facts):
    matched_df = returns.match_returns(*facts).select(
        "invoice_no", "sale_invoice_no", "days_to_return"
    )
    assert_same_rows(matched_df, [("C1", "B", 0), ("C2", None, None)])


def test_oversized_returns_and_rejects_reconcile_without_overflow(spark):
    outlier = {"quantity": -2_000_000_000, "price": 9.95}
    rows = [line(), line("C1", **outlier), line("C1", **outlier), line("2", **outlier)]
    facts = (make_sales_df(spark, rows), clean_returns(make_lines_df(spark, rows)))
    amount = 19_900_000_000
    for report in (
        returns.customer_net_value,
        returns.net_revenue_monthly,
        returns.product_return_rates,
    ):
        assert report(*facts).first().net_amount == 1 - amount
    assert quality.revenue_reconciliation(make_lines_df(spark, rows)).collect() == [
        (2024, 1, 1 - 3 * amount, -amount, -amount, -amount, 1, 0)
    ]


def test_cohort_summary(sales):
    assert_same_rows(
        retention.cohort_summary(sales),
        [
            (JANUARY, 0, 2, 2, 100.0, 30),
            (JANUARY, 1, 2, 1, 50.0, 20),
            (JANUARY, 3, 2, 1, 50.0, 30),
        ],
    )


def test_repurchase_intervals_of_30_and_61_days(sales):
    assert retention.repurchase_by_cohort(sales).collect() == [
        (JANUARY, 2, 2, 1, 1, 2, 45.5)
    ]
    assert_same_rows(
        retention.repurchase_curve(sales), [(30, 2, 1, 0.5), (61, 1, 1, 1.0)]
    )


def test_monthly_activity_includes_months_without_sales(sales):
    assert_same_rows(
        retention.monthly_activity(sales),
        [
            (JANUARY, 2, 2, 0, 0, 0),
            (FEBRUARY, 1, 0, 1, 0, 1),
            (MARCH, 0, 0, 0, 0, 1),
            (APRIL, 1, 0, 0, 1, 0),
        ],
    )


def test_regular_customer_is_overdue_after_more_than_90_days(spark):
    days_ago = {
        1: (111, 101, 91),
        2: (110, 100, 90),
        3: (300, 200),
        4: (200, 150, 100),
        None: (0,),
    }
    rows = [
        line(
            f"{customer}",
            time=to_datetime("2024-12-31") - timedelta(offset),
            customer=customer,
        )
        for customer, offsets in days_ago.items()
        for offset in offsets
    ]
    overdue_df = retention.overdue_customers(make_sales_df(spark, rows))
    assert overdue_df.collect() == [(1, 3, 10.0, date(2024, 10, 1), 91, 3)]


def test_order_number_breaks_timestamp_ties_by_invoice_no(sales):
    invoices_df = rankings.summarise_invoices(sales)
    assert_same_rows(
        invoices_df.select("invoice_no", "order_number", "days_since_previous"),
        [("A", 1, None), ("B", 2, 0), ("D", 3, 30), ("E", 1, None), ("F", 2, 61)]
        + [("G", None, None), ("H", None, None)],
    )


def test_monthly_growth_is_null_after_month_without_sales(sales):
    assert_same_rows(
        trends.monthly_growth(sales).select(
            "country", "month", "month_growth", "ytd_amount"
        ),
        [("UK", 1, None, 30), ("UK", 2, 1 / 3, 70), (None, 4, None, 30)],
    )


def test_rolling_7_day_window_excludes_sale_on_eighth_day(sales):
    kpis_by_date = {
        row[0]: row[1:] for row in trends.rolling_daily_kpis(sales).collect()
    }
    assert len(kpis_by_date) == 91
    assert kpis_by_date[date(2024, 2, 6)] == (0, 55, 55, 2, 2)
    assert kpis_by_date[date(2024, 2, 7)] == (0, 40, 55, 1, 2)


def test_weekday_hour_profile_includes_all_168_hours(sales):
    profile = trends.weekday_hour_profile(sales).collect()
    assert len(profile) == 168 and (5, 10, 2, 1, 40, 40.0) in profile


def test_sales_cube_distinguishes_null_country_from_grand_total(sales):
    assert_same_rows(
        trends.sales_cube(sales).filter("grain = 'all'").drop("grain", "period_start"),
        [
            (True, None, 6, 2, 12, 100),
            (False, "UK", 5, 2, 6, 70),
            (False, None, 1, 1, 6, 30),
        ],
    )


def test_tied_products_rank_by_code_with_null_last(sales):
    assert_same_rows(
        trends.top_products_by_country_month(sales).select(
            "month", "rank", "stock_code"
        ),
        [(1, 1, "MUG"), (1, 2, "POT"), (2, 1, "POT"), (2, 2, None), (4, 1, "MUG")],
    )


def test_revenue_bridge_decomposes_change_into_four_effects(spark):
    rows = [
        line("1", "MUG", "2023-05-01", 3, 1.0),
        line("1", "OLD", "2023-05-01", 1, 4.0),
    ]
    rows += [
        line("2", "MUG", "2024-05-31", 5, 1.5),
        line("2", None, "2024-05-31", 1, 6.0),
    ]
    bridge_df = trends.revenue_bridge(make_sales_df(spark, rows))
    assert bridge_df.collect() == [
        (2024, 5, 7, 2, Decimal("2.5"), 6, -4, Decimal("13.5"))
    ]


def test_headline_metrics_count_null_as_distinct_date_product_and_country(sales):
    assert_same_rows(
        metrics.headline_metrics_from_sales(sales), [(4, 21.75, 1.5, 5, 21.4, 3, 2)]
    )


def test_customer_history_snapshot_returns_point_in_time_metrics(sales):
    history_df = history.customer_history(sales)
    first_order_date = date(2024, 1, 2)
    as_of_date = date(2024, 1, 31)
    assert_same_rows(
        history.snapshot_as_of(history_df, as_of_date),
        [
            (1, "UK", first_order_date, FEBRUARY, first_order_date, 1, 2, 1, 3, 15),
            (2, "UK", as_of_date, None, as_of_date, 1, 1, 1, 1, 15),
        ],
    )
    february_df = history.snapshot_as_of(history_df, FEBRUARY).filter("customer_id = 1")
    assert february_df.collect() == [
        (1, "UK", FEBRUARY, None, first_order_date, 2, 3, 2, 4, 35)
    ]


def test_message_is_late_only_after_24_hours(spark):
    event_times = ["2024-01-09 12:00", "2024-01-09 11:59", "2024-01-11", None]
    messages = [
        (n, to_datetime("2024-01-10 12:00"), *line(time=time))
        for n, time in enumerate(event_times)
    ]
    lateness_df = quality.feed_lateness(
        make_df(spark, messages + messages[:1], schemas.FEED_MESSAGE)
    )
    assert lateness_df.collect() == [
        (date(2024, 1, 10), 4, 1, 1, 1, 1, 0, 0, date(2024, 1, 9))
    ]


def test_detects_volume_anomalies_and_ignores_normal_variation(spark):
    def get_day(offset):
        return to_datetime("2024-01-01") + timedelta(offset)

    prices = {n: 10.0 + n % 5 for n in range(70) if n % 7 != 5} | {64: 90.0, 65: 1.0}
    rows = [
        line(str(n), time=get_day(n), price=price)
        for n, price in prices.items()
        if n != 66
    ]
    anomalies_df = quality.detect_volume_anomalies(
        make_lines_df(spark, [*rows, rows[3]]), as_of=get_day(70).date()
    )
    findings = {3: "doubled", 64: "high", 65: "low", 66: "missing", 70: "missing"}
    expected = [(get_day(n).date(), finding) for n, finding in findings.items()]
    assert_same_rows(anomalies_df.select("order_date", "finding"), expected)
