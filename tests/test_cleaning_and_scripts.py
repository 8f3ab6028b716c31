"""Cleaning raw extracts, and running scripts of SQL statements."""

from __future__ import annotations

from salescope.plans.cleaning import clean_shop_tables, judge_rows
from salescope.plans.loading import load_shop_tables, validated_tables
from salescope.plans.reports import run_sql_script
from tests.conftest import d, m, make_tables


def test_clean_tables_pass_a_validated_load(spark, scratch):
    raw = make_tables(
        spark,
        categories=[(1, "Toys"), (1, "Toys")],
        products=[(1, "Ball", 1, m("5.00"), m("2.00")), (2, None, 1, m("5.00"), m("2.00"))],
        customers=[(1, "Ann", None, None, None, d("2024-01-01"), " consumer "), (1, "Ann", None, None, None, d("2024-01-01"), "Consumer"), (2, "Bo", None, None, None, d("2024-01-01"), "VIP")],
        shop_orders=[(1, 1, d("2024-02-01"), "COMPLETED", "TX"), (2, 1, d("2024-02-01"), None, "TX"), (3, 1, d("2024-02-01"), "Returned", "TX"), (3, 1, d("2024-02-02"), "Returned", "TX")],
        order_items=[(1, 1, 1, 2, m("5.00"))],
    )
    counts = {tuple(row) for row in clean_shop_tables(raw, f"{scratch}/clean").collect()}
    assert counts == {("categories", 2, 1, 0, 1), ("products", 2, 0, 1, 1), ("customers", 3, 1, 1, 1), ("shop_orders", 4, 0, 2, 2), ("order_items", 1, 0, 0, 1)}
    stored = validated_tables(spark, f"{scratch}/clean")
    assert {row["order_status"] for row in stored.shop_orders.collect()} == {"Completed", None}
    assert all(row["violations"] == 0 for row in load_shop_tables(stored, f"{scratch}/loaded").collect())
    faulty = spark.read.parquet(f"{scratch}/clean/faulty/*/shop_orders.parquet")
    assert [row["reasons"] for row in faulty.collect()] == [["order_id is shared by different rows"]] * 2


def test_rows_are_moved_once_to_find_shared_keys(spark, capsys):
    rows = [(1, "Ann", None, "Lima", None, d("2024-01-01"), None), (1, "Ann", None, None, "Lima", d("2024-01-01"), None), (2, "Bo", None, None, None, d("2024-01-01"), None)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = judge_rows(make_tables(spark, customers=rows).customers, "customers")
        judged.explain()
        assert capsys.readouterr().out.count("hashpartitioning") == 1
        assert {row["customer_id"]: row["reasons"] for row in judged.collect()} == {1: ["customer_id is shared by different rows"], 2: []}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_script_runs_every_statement(spark, scratch):
    tables = make_tables(spark, categories=[(n, f"c{n}") for n in range(50)])
    script = "SELECT * FROM categories; -- not; here\n;SELECT ';' AS mark /* ; */; SELECT nothing_there FROM products;\nCREATE OR REPLACE TEMP VIEW few AS SELECT * FROM categories WHERE category_id < 3; SELECT count(*) AS n FROM few;;"
    rows = run_sql_script(tables, script, scratch).collect()
    assert [(row["statement_no"], row["status"], row["row_count"]) for row in rows] == [(1, "ok", 50), (2, "ok", 1), (3, "failed", None), (4, "ok", 0), (5, "ok", 1)]
    assert rows[2]["error"] and spark.read.parquet(f"{scratch}/statement_5").first()["n"] == 3
