"""The reports on a hand-sized shop, rows compared in order."""

from __future__ import annotations

import pytest

from salescope.plans import customers, orders, products, revenue
from tests import edge_fixture as fx
from tests.conftest import d, m, make_tables


@pytest.fixture(scope="module")
def shop(spark):
    return make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, fx.ORDERS, fx.ITEMS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_uses_sale_price_and_skips_orders_without_lines(shop):
    assert rows(revenue.monthly_revenue(shop)) == [("2024-03", m("40.00"), 1), ("2024-04", m("0.00"), 1), ("2026-10", m("50.01"), 2)]


def test_top_customers_tell_shared_names_apart_and_break_ties_by_id(shop):
    assert rows(customers.top_customers(shop)) == [
        (1, "Ann Lee", "Consumer", m("40.00"), 2),
        (2, "Ann Lee", "Corporate", m("40.00"), 1),
        (3, "Bo Kim", None, m("10.01"), 1),
    ]


def test_top_products_rank_by_revenue_not_units(shop):
    assert rows(products.top_products(shop)) == [
        (2, "Saw", "Tools", 3, m("60.00")),
        (1, "Hammer", "Tools", 3, m("30.01")),
        (3, "Sticker", "Samples", 4, m("0.00")),
    ]


def test_category_margin_zero_revenue_gives_null_margin(shop):
    assert rows(products.category_margin(shop)) == [
        ("Tools", m("90.01"), m("63.00"), m("27.01"), m("30.01")),
        ("Samples", m("0.00"), m("2.00"), m("-2.00"), None),
    ]


def test_repeat_purchase_rate_counts_completed_orders_only(shop):
    assert rows(customers.repeat_purchase_rate(shop)) == [(3, 1, m("33.33"))]


def test_quarterly_aov_rounds_half_up(shop):
    assert rows(revenue.quarterly_aov(shop)) == [("2024-Q1", m("40.00")), ("2024-Q2", m("0.00")), ("2026-Q4", m("25.01"))]


def test_customer_acquisition_counts_non_buyers(shop):
    assert rows(customers.customer_acquisition(shop)) == [("2024-01", 2), ("2024-03", 2), ("2024-12", 1)]


def test_churn_is_strictly_more_than_90_days_from_any_status_as_of_date(shop):
    assert rows(customers.churn_risk(shop)) == [(3, "Bo Kim", d("2026-10-01"), 91)]


def test_revenue_by_state_uses_shipping_state_with_null_group(shop):
    assert rows(revenue.revenue_by_state(shop)) == [("North", m("40.00"), 2), ("West", m("40.00"), 1), (None, m("10.01"), 1)]


def test_order_status_mix_counts_null_status(shop):
    assert rows(orders.order_status_mix(shop)) == [
        ("Completed", 5, m("62.50")),
        (None, 1, m("12.50")),
        ("Cancelled", 1, m("12.50")),
        ("Returned", 1, m("12.50")),
    ]


def test_customer_rfm_ignores_orders_without_lines(shop):
    assert rows(customers.customer_rfm(shop)) == [
        (1, "Ann Lee", 1004, 2, m("40.00")),
        (2, "Ann Lee", 90, 1, m("40.00")),
        (3, "Bo Kim", 91, 1, m("10.01")),
    ]


def test_yoy_growth_compares_with_previous_year_present(shop):
    assert rows(revenue.yoy_revenue_growth(shop)) == [("2024", m("40.00"), None), ("2026", m("50.01"), m("25.03"))]


def test_empty_tables(spark):
    empty = make_tables(spark)
    assert rows(customers.repeat_purchase_rate(empty)) == [(0, None, None)]
    assert rows(revenue.order_summary(empty)) == [(0, None, None, 0, None, 0)]
    for report in (revenue.monthly_revenue, customers.top_customers, products.top_products, products.category_margin, revenue.quarterly_aov,
                   customers.customer_acquisition, customers.churn_risk, revenue.revenue_by_state, orders.order_status_mix,
                   customers.customer_rfm, revenue.yoy_revenue_growth):
        assert rows(report(empty)) == []


def test_zero_base_year_gives_null_growth(spark):
    shop = make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, [o for o in fx.ORDERS if o[0] != 1], [i for i in fx.ITEMS if i[1] != 1])
    assert rows(revenue.yoy_revenue_growth(shop)) == [("2024", m("0.00"), None), ("2026", m("50.01"), None)]


def test_exact_repeats_count_once(spark):
    shop = make_tables(spark, fx.CATEGORIES * 2, fx.PRODUCTS * 2, fx.CUSTOMERS * 2, fx.ORDERS * 3, fx.ITEMS * 2)
    assert rows(revenue.monthly_revenue(shop)) == [("2024-03", m("40.00"), 1), ("2024-04", m("0.00"), 1), ("2026-10", m("50.01"), 2)]
    assert rows(orders.order_status_mix(shop))[0] == ("Completed", 5, m("62.50"))


def test_two_distinct_completed_rows_of_one_order_count_its_lines_twice(spark):
    # A correction row for order 1 with another shipping state, invented for the test.
    extra = (1, 1, d("2024-03-31"), "Completed", "East")
    shop = make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, fx.ORDERS + [extra], fx.ITEMS)
    assert rows(revenue.monthly_revenue(shop))[0] == ("2024-03", m("80.00"), 1)
    assert rows(products.top_products(shop))[0] == (2, "Saw", "Tools", 4, m("80.00"))


def test_new_vs_repeat_revenue_splits_first_orders(shop):
    assert rows(revenue.new_vs_repeat_revenue(shop)) == [
        ("2024-03", m("40.00"), m("0.00")),
        ("2024-04", m("0.00"), m("0.00")),
        ("2026-10", m("50.01"), m("0.00")),
    ]


def test_customer_summary_covers_customers_without_orders(shop):
    got = {r["customer_id"]: tuple(r) for r in customers.customer_summary(shop).collect()}
    assert got[5] == (5, 0, 0, 0, 0, None, None, m("0.00"), None)
    assert got[1] == (1, 3, 3, 0, 0, d("2024-03-31"), d("2026-12-01"), m("40.00"), False)
    assert got[4] == (4, 2, 0, 1, 1, d("2025-06-15"), None, m("0.00"), None)
