"""Paths of products against every customer's purchases in plain Python, and the revenue forecast against what was sold."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from salescope.plans.products import category_revenue_by_month
from salescope.plans.revenue_forecast import revenue_forecast
from salescope.sources.tables import read_shop_tables
from tests.conftest import m, make_tables


def test_forecast_beats_the_year_before_and_reads_nothing_later(spark, data_dir):
    tables, first_month = read_shop_tables(spark, str(data_dir / "sf0.01")), date(2025, 1, 1)
    forecast = {(row.category_name, row.month): row.revenue_forecast for row in revenue_forecast(tables, first_month).collect()}
    sold = {(row.category_name, row.month): float(row.revenue or 0) for row in category_revenue_by_month(tables).collect()}
    assert {month for _, month in forecast} == {f"2025-{month:02}" for month in range(1, 13)} and min(forecast.values()) >= 0
    off = lambda guess: sum(abs(guess(*key) - sold.get(key, 0)) for key in forecast)
    assert off(lambda *key: forecast[key]) < 0.8 * off(lambda name, month: sold.get((name, f"2024{month[4:]}"), 0))
    earlier = replace(tables, shop_orders=tables.shop_orders.where(F.col("order_date") < F.lit(first_month)))
    assert {(row.category_name, row.month): row.revenue_forecast for row in revenue_forecast(earlier, first_month).collect()} == pytest.approx(forecast, abs=0.011)


def test_forecast_of_few_months(spark):
    lines = [(1, 1, 1, 1, m("10.00")), (2, 2, 1, 1, m("20.00"))]
    orders = [(1, 1, date(2024, 11, 5), "Completed", None), (2, 1, date(2024, 12, 5), "Completed", None)]
    tables = make_tables(spark, categories=[(1, "toys")], products=[(1, "ball", 1, m("1.00"), m("1.00"))], shop_orders=orders, order_items=lines)
    forecast = {row.month: row.revenue_forecast for row in revenue_forecast(tables, date(2025, 1, 1)).collect()}
    assert len(forecast) == 12 and abs(forecast["2025-12"] - 20) < 1e-9 and forecast["2025-03"] == 0
    assert revenue_forecast(tables, date(2024, 1, 1)).isEmpty()
