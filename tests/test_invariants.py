"""Totals that different reports must agree on, over the generated tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salescope.plans import customers, orders, products, revenue
from salescope.sources.tables import read_shop_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark, data_dir):
    return read_shop_tables(spark, str(data_dir / request.param))


def total(df, col):
    return sum((r[col] for r in df.collect() if r[col] is not None), Decimal(0))


def test_revenue_totals_agree(shop):
    monthly = total(revenue.monthly_revenue(shop), "revenue")
    yearly = total(revenue.yoy_revenue_growth(shop), "revenue")
    by_state = total(revenue.revenue_by_state(shop), "revenue")
    summary = revenue.order_summary(shop).collect()[0].completed_revenue
    rows = len(revenue.monthly_revenue(shop).collect())
    # Each report rounds per row; cents are exact here, so the totals agree exactly.
    assert monthly == yearly == by_state == summary
    split = revenue.new_vs_repeat_revenue(shop).collect()
    assert len(split) == rows
    assert sum(r.new_revenue + r.repeat_revenue for r in split) == monthly


def test_order_counts_agree(shop):
    mix = orders.order_status_mix(shop).collect()
    summary = revenue.order_summary(shop).collect()[0]
    assert sum(r.order_count for r in mix) == summary.total_orders
    assert sum(r.orders_count for r in orders.orders_per_customer(shop).collect()) == summary.total_orders
    completed = [r.order_count for r in mix if r.order_status == "Completed"]
    assert completed == [summary.completed_orders]
    by_state = orders.return_rate_by_state(shop).collect()
    assert sum(r.orders for r in by_state) == summary.total_orders


def test_repeat_counts_agree(shop):
    flags = customers.repeat_buyer_flags(shop).collect()
    rate = customers.repeat_purchase_rate(shop).collect()[0]
    assert rate.total_customers_with_orders == len(flags)
    assert rate.repeat_customers == sum(r.is_repeat for r in flags)


def test_customer_counts_agree(shop):
    acquisition = customers.customer_acquisition(shop).collect()
    assert sum(r.new_customers for r in acquisition) == shop.customers.dropDuplicates().count()
    summary = customers.customer_summary(shop).collect()
    assert len(summary) == len({r.customer_id for r in summary}) == shop.customers.select("customer_id").distinct().count()


def test_category_totals_agree(shop):
    margin = products.category_margin(shop).collect()
    share = products.revenue_share_by_category(shop).collect()
    by_month = products.category_revenue_by_month(shop).collect()
    assert {r.category_name: r.revenue for r in margin} == {r.category_name: r.revenue for r in share}
    assert sum(r.revenue for r in margin) == sum(r.revenue for r in by_month if r.revenue is not None)
    # Margin follows profit in sign whenever there is revenue.
    assert all((r.margin_pct > 0) == (r.gross_profit > 0) for r in margin if r.revenue and r.margin_pct is not None and r.margin_pct != 0)
