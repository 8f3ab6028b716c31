"""Reports as of an earlier date, and first orders that several rows describe."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from salescope.jobs import streaming_monthly_revenue, streaming_order_status_mix
from salescope.plans.customers import churn_risk, churn_risk_by_segment, customer_rfm, customer_summary, customers_as_of
from salescope.plans.revenue import new_vs_repeat_revenue
from salescope.sources.tables import read_shop_tables, table_path
from tests import edge_fixture as fx
from tests.conftest import d, m, make_tables


def test_a_past_date_gives_the_reports_of_that_day(spark, data_dir):
    tables = read_shop_tables(spark, str(data_dir / "sf0.001"))
    day = tables.shop_orders.agg(F.percentile_approx("order_date", 0.7)).first()[0]
    cut = replace(tables, shop_orders=tables.shop_orders.where(F.col("order_date") <= F.lit(day)))
    for report in (churn_risk, churn_risk_by_segment, customer_rfm):
        assert report(tables, as_of=day).collect() == report(cut).collect()
    assert sorted(customer_summary(tables, as_of=day).collect()) == sorted(customer_summary(cut).collect())


def test_values_at_the_latest_date_are_those_of_the_plain_reports(spark, data_dir):
    tables = read_shop_tables(spark, str(data_dir / "sf0.001"))
    rows = customers_as_of(tables, tables.shop_orders.agg(F.max("order_date")).first()[0]).collect()
    assert {r.customer_id for r in rows if r.at_risk} == {r.customer_id for r in churn_risk(tables).collect()}
    assert {(r.customer_id, r.recency_days, r.frequency, r.monetary) for r in rows if r.frequency} == {(r.customer_id, r.recency_days, r.frequency, r.monetary) for r in customer_rfm(tables).collect()}


def test_only_one_row_is_a_customers_first_order(spark):
    orders = [(1, 1, d("2024-01-05"), "Completed", "North"), (1, 1, d("2024-01-05"), "Completed", "South"), (2, 1, d("2024-01-09"), "Completed", "North")]
    items = [(1, 1, 1, 1, m("20.00")), (2, 2, 1, 1, m("7.00"))]
    rows = new_vs_repeat_revenue(make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, orders, items)).collect()
    assert [tuple(r) for r in rows] == [("2024-01", m("20.00"), m("27.00"))]


def test_streams_read_the_table_alone_and_may_be_empty(spark, scratch):
    tables = make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, fx.ORDERS, fx.ITEMS)
    tables.shop_orders.where("order_status = 'Cancelled'").write.parquet(table_path(scratch, "shop_orders"))
    tables.order_items.write.parquet(table_path(scratch, "order_items"))
    tables.shop_orders.write.parquet(table_path(scratch, "shop_orders") + ".bak")  # a copy beside the table
    assert streaming_monthly_revenue(spark, scratch).collect() == []
    assert {r.order_status for r in streaming_order_status_mix(spark, scratch).collect()} == {"Cancelled"}
