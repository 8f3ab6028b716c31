"""Merging changed orders, importing flat sheets, bucketed tables and reports refreshed from changes."""

from __future__ import annotations

from dataclasses import replace

import pytest

from salescope.model import SCHEMAS
from salescope.plans.loading import bucketed_order_tables, merge_rows, validated_tables
from salescope.plans.orders import order_status_mix
from salescope.plans.reports import BUSINESS_REPORTS
from salescope.plans.revenue import monthly_revenue, revenue_by_state
from salescope.sources.tables import read_shop_tables, scan_table
from tests.conftest import d, m

# Orders made up for the test.
STORED = [(1, 1, d("2024-01-01"), "Completed", None), (2, 1, d("2024-01-02"), None, "North"), (3, 2, d("2024-01-03"), "Completed", "North")]
BATCH = [(1, 1, d("2024-01-01"), "Returned", None), (2, 1, d("2024-01-02"), None, "North"), (9, 5, d("2024-02-01"), "Completed", "South")]


def orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def changes(df):
    return {row.order_id: (row.order_status, row.change) for row in df.collect()}


def test_bucketed_tables_give_the_same_reports_without_a_shuffle(spark, data_dir, scratch, capsys):
    tables = read_shop_tables(spark, str(data_dir / "sf0.001"))
    stored = bucketed_order_tables(tables, scratch, 4)
    for name, report in BUSINESS_REPORTS.items():
        assert report(stored).collect() == report(tables).collect(), name
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        monthly_revenue(validated_tables(spark, scratch)).explain()
        below_join = capsys.readouterr().out.partition("SortMergeJoin")[2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in below_join and "Exchange" not in below_join
    merged = merge_rows(stored.shop_orders.limit(5), scratch, "shop_orders")
    assert merged.count() == scan_table(spark, scratch, "shop_orders").count() == stored.shop_orders.count()
