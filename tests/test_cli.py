"""The command line runs reports, loads tables and answers SQL."""

from __future__ import annotations

from salescope.__main__ import main
from tests import edge_fixture as fx
from tests.conftest import make_tables


def test_sql_over_catalog_tables(spark, capsys):
    tables = make_tables(spark, fx.CATEGORIES, fx.PRODUCTS, fx.CUSTOMERS, fx.ORDERS, fx.ITEMS)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    assert main(["sql", "--tables", "catalog:", "SELECT count(*) AS n FROM shop_orders WHERE order_status = 'Completed'"]) == 0
    assert capsys.readouterr().out.splitlines() == ["n", "5"]
