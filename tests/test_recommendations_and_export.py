"""Product recommendations, and tables exported for a database."""

from __future__ import annotations

import pytest
from salescope.plans import recommendations
from salescope.plans.database_export import export_for_database
from salescope.plans.recommendations import recommend_products
from tests.conftest import d, m, make_tables


def test_customers_get_new_products_of_their_taste(spark):
    # Two tastes: even customers buy even products, odd ones odd products; each leaves out one in five. Customer 100 owns all but two.
    sales = [(c, p) for c in range(40) for p in range(20) if c % 2 == p % 2 and (c // 2 + p // 2) % 5]
    sales += [(100, p) for p in range(18)] + [(None, 1), (1, None)]
    rows = recommend_products(spark.createDataFrame(sales * 2, "customer_id bigint, product_id bigint"), n=3, groups=2).collect()
    got = {c: [r["product_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["customer_id"] == c] for c in {r["customer_id"] for r in rows}}
    assert set(got) == {*range(40), 100}
    assert set(got.pop(100)) == {18, 19}
    for customer, products in got.items():
        assert len(set(products)) == 3 and not {(customer, p) for p in products} & set(sales)
        assert [p % 2 for p in products[:2]] == [customer % 2] * 2


def test_without_sales_there_are_no_recommendations(spark):
    assert recommend_products(spark.createDataFrame([], "customer_id bigint, product_id bigint")).collect() == []


# Made-up names that are hard to write as CSV.
NAMES = ["", " a, b ", 'say "hi"', '"', "two\nlines", "dos\r\nlines", "bare\rreturn", "\\", 'back\\"slash', "Žofie 東京 😀", "NULL", "'", "\t", "#1", ","]


@pytest.fixture()
def shop(spark):
    return make_tables(
        spark,
        categories=[(1, "Toys"), (2, "Unused")],
        products=[(1, "Ball", 1, m("1234567.50"), m("0.00")), (2, "Lost", 9, m("5.00"), m("2.00"))],
        customers=[(i, name, name, None, None, d("2024-01-09"), None) for i, name in enumerate(NAMES)],
        shop_orders=[(1, 1, d("2024-02-01"), "Completed", None), (2, 99, d("2024-02-01"), "Completed", "TX")],
        order_items=[(1, 1, 1, 2, m("5.00")), (2, 1, 2, 1, m("5.00")), (3, 2, 1, 1, m("5.00")), (4, 7, 8, 1, m("5.00"))],
    )
