"""Data-quality checks find planted violations and report nothing on clean tables."""

from __future__ import annotations
from salescope.operators.quality import check_allowed_values, check_foreign_key, check_not_null, check_primary_key
from tests import edge_fixture as fx
from tests.conftest import d, m, make_tables


def test_clean_tables_pass(spark):
    shop = make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, fx.ORDERS, fx.ITEMS)
    assert check_primary_key(shop).count() == 0
    assert check_allowed_values(shop).count() == 0
    assert check_foreign_key(shop).count() == 0
    nulls = {(r.table_name, r.column_name): r.null_count for r in check_not_null(shop).collect()}
    assert len(nulls) == 18 and set(nulls.values()) == {0}


def test_planted_violations_are_found(spark):
    # Dirty rows invented for the test.
    shop = make_tables(
        spark,
        fx.CATEGORIES,
        fx.PRODUCTS,
        fx.CUSTOMERS + [(6, None, None, None, None, d("2024-01-01"), "consumer")],
        fx.ORDERS + [(1, 1, d("2024-03-31"), "Completed", "North"), (9, 77, d("2024-05-01"), "completed", None)],
        fx.ITEMS + [(8, 2, 99, 1, m("1.00")), (9, 2, 99, None, m("1.00"))],
    )
    assert [tuple(r) for r in check_primary_key(shop).collect()] == [("shop_orders", 1, 2)]
    assert sorted(tuple(r) for r in check_allowed_values(shop).collect()) == [
        ("customers", "segment", "consumer", 1),
        ("shop_orders", "order_status", "completed", 1),
    ]
    assert sorted(tuple(r) for r in check_foreign_key(shop).collect()) == [
        ("order_items", "product_id", 99, 2),
        ("shop_orders", "customer_id", 77, 1),
    ]
    nulls = {(r.table_name, r.column_name): r.null_count for r in check_not_null(shop).collect()}
    assert nulls[("customers", "customer_name")] == 1 and nulls[("order_items", "quantity")] == 1
