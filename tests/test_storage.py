"""Loading, reloading, appending, CSV export and the report runner, against a fresh folder per test."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from salescope.plans.customers import customer_rfm
from salescope.plans.loading import append_rows, load_shop_tables, reload_tables, store_distinct_tables, validated_tables
from salescope.plans.reports import BUSINESS_REPORTS, export_report, preview_result, run_reports, adhoc_sql
from salescope.plans.revenue import monthly_revenue
from salescope.sources.tables import read_shop_tables, scan_table
from tests import edge_fixture as fx
from tests.conftest import d, make_tables


def edge(spark, **overrides):
    rows = dict(categories=fx.CATEGORIES, products=fx.PRODUCTS, customers=fx.CUSTOMERS, shop_orders=fx.ORDERS, order_items=fx.ITEMS)
    rows.update(overrides)
    return make_tables(spark, **rows)


def counts(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_load_writes_all_tables_when_clean(spark, scratch):
    report = counts(load_shop_tables(edge(spark), scratch))
    assert len(report) == 15 and set(report.values()) == {0}
    stored = read_shop_tables(spark, scratch)
    assert stored.shop_orders.count() == len(fx.ORDERS) and stored.order_items.count() == len(fx.ITEMS)


def test_load_writes_nothing_when_any_check_fails(spark, scratch):
    load_shop_tables(edge(spark), scratch)
    # Dirty rows invented for the test: a repeated order id, a null name, a misspelt status.
    dirty = edge(
        spark,
        shop_orders=fx.ORDERS + [(1, 1, d("2024-03-31"), "completed", "North")],
        customers=fx.CUSTOMERS + [(9, None, None, None, None, d("2024-01-01"), "Consumer")],
    )
    report = counts(load_shop_tables(dirty, scratch))
    assert report[("shop_orders", "primary_key")] == 1
    assert report[("shop_orders", "allowed_values")] == 1
    assert report[("customers", "not_null")] == 1
    assert read_shop_tables(spark, scratch).customers.count() == len(fx.CUSTOMERS)
    assert read_shop_tables(spark, scratch).shop_orders.count() == len(fx.ORDERS)


def test_reload_is_repeatable(spark, scratch):
    tables = edge(spark, order_items=fx.ITEMS * 2)
    first = dict((r[0], r[1]) for r in reload_tables(tables, scratch).collect())
    second = dict((r[0], r[1]) for r in reload_tables(tables, scratch).collect())
    assert first == second == {"categories": 3, "products": 4, "customers": 5, "shop_orders": 8, "order_items": 14}


def test_append_accepts_a_clean_batch_and_refuses_a_bad_one(spark, scratch):
    tables = edge(spark)
    reload_tables(tables, scratch)
    items = tables.order_items
    clean = spark.createDataFrame([(100, 2, 1, 1, fx.m("12.00"))], items.schema)
    report = {r.check_name: r.violations for r in append_rows(clean, scratch, "order_items").collect()}
    assert report == {"key_in_stored": 0, "key_in_batch": 0, "not_null": 0}
    assert scan_table(spark, scratch, "order_items").count() == 8
    bad = spark.createDataFrame([(1, 2, 1, 1, fx.m("1.00")), (101, 2, 1, None, fx.m("1.00")), (102, 2, 1, 1, None), (102, 2, 1, 1, None)], items.schema)
    report = {r.check_name: r.violations for r in append_rows(bad, scratch, "order_items").collect()}
    assert report == {"key_in_stored": 1, "key_in_batch": 1, "not_null": 3}
    assert scan_table(spark, scratch, "order_items").count() == 8


def test_run_all_twelve_reports(spark, scratch):
    manifest = run_reports(edge(spark), scratch).collect()
    assert [r.report for r in manifest] == list(BUSINESS_REPORTS)
    assert all(r.status == "ok" and r.error is None for r in manifest)
    assert {r.report: r.row_count for r in manifest}["customer_rfm"] == 3
    assert len(list(Path(scratch, "revenue_by_state").glob("*.csv"))) == 1


def test_preview_takes_five_rows_and_the_total(spark):
    rows = [(i, 1, d(f"2024-{i:02d}-01"), "Completed", "North") for i in range(1, 13)]
    items = [(i, i, 1, 1, fx.m("1.00")) for i in range(1, 13)]
    preview = preview_result(monthly_revenue(edge(spark, shop_orders=rows, order_items=items)), ["month"]).collect()
    assert [r.month for r in preview] == [f"2024-{i:02d}" for i in range(1, 6)]
    assert {r.total_rows for r in preview} == {12}


def test_adhoc_sql_sees_the_five_tables(spark):
    got = adhoc_sql(edge(spark), "SELECT count(*) AS n FROM shop_orders o JOIN customers c USING (customer_id)").collect()
    assert got[0].n == 8


def test_append_of_orders_also_checks_allowed_statuses(spark, scratch):
    tables = edge(spark)
    reload_tables(tables, scratch)
    # A batch invented for the test: one new order with a misspelt status.
    batch = spark.createDataFrame([(20, 1, d("2024-05-01"), "completed", "North")], tables.shop_orders.schema)
    report = {r.check_name: r.violations for r in append_rows(batch, scratch, "shop_orders").collect()}
    assert report == {"key_in_stored": 0, "key_in_batch": 0, "not_null": 0, "allowed_values": 1}
    assert scan_table(spark, scratch, "shop_orders").count() == len(fx.ORDERS)


def test_validated_tables_skip_deduplication_and_give_the_same_reports(spark, scratch, capsys):
    tables = edge(spark)
    load_shop_tables(tables, scratch)
    stored = validated_tables(spark, scratch)
    for report in BUSINESS_REPORTS.values():
        assert report(stored).collect() == report(tables).collect()
    capsys.readouterr()
    monthly_revenue(stored).explain("formatted")
    fast = capsys.readouterr().out
    monthly_revenue(tables).explain("formatted")
    slow = capsys.readouterr().out
    assert fast.count("Exchange") < slow.count("Exchange")


def test_catalog_tables_read_like_files(spark, scratch):
    from salescope.sources.tables import read_catalog_tables

    tables = edge(spark)
    for name, df in tables.items():
        # An extra column and a narrower id type, as a catalog table might have.
        df.withColumn("loaded_by", F.lit("test")).createOrReplaceTempView(name)
    spark.table("customers").withColumn("customer_id", F.col("customer_id").cast("int")).createOrReplaceTempView("customers")
    catalog = read_catalog_tables(spark)
    assert catalog.customers.schema == tables.customers.schema
    assert monthly_revenue(catalog).collect() == monthly_revenue(tables).collect()


def failing(df, column):
    """A table whose rows can't be computed, to break a job while it writes."""
    return df.withColumn(column, F.when(F.col(column).isNotNull(), F.raise_error(F.lit("lost"))).cast(df.schema[column].dataType))


def test_a_load_that_fails_part_way_leaves_all_five_tables(spark, scratch):
    tables = edge(spark)
    reload_tables(tables, scratch)
    before = {name: df.collect() for name, df in read_shop_tables(spark, scratch).items()}
    doubled = edge(spark, categories=fx.CATEGORIES * 2)
    with pytest.raises(Exception, match="lost"):
        reload_tables(replace(doubled, customers=failing(tables.customers, "customer_id")), scratch)
    assert {name: df.collect() for name, df in read_shop_tables(spark, scratch).items()} == before


def test_distinct_copy_gives_the_same_reports(spark, scratch):
    tables = edge(spark, order_items=fx.ITEMS * 3, customers=fx.CUSTOMERS * 2)
    for again in (False, True):  # the second time from its own copy
        given = read_shop_tables(spark, scratch) if again else tables
        stored = {r.table_name: (r.rows_in, r.rows_out) for r in store_distinct_tables(given, scratch).collect()}
        assert stored["order_items"] == (given.order_items.count(), len(fx.ITEMS)) and stored["customers"][1] == len(fx.CUSTOMERS)
    for report in BUSINESS_REPORTS.values():
        assert report(validated_tables(spark, scratch)).collect() == report(tables).collect()
