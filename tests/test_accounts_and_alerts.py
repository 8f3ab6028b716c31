"""Accounts of one person, churn alerts on a stream, and reports as single files."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest

from salescope.model import SCHEMAS
from salescope.operators.facts import completed_order_sales
from salescope.plans.accounts import email_links, merge_customer_accounts
from salescope.plans.reports import BUSINESS_REPORTS, export_spreadsheets, run_reports, run_sql_script
from salescope.sources.tables import read_shop_tables
from salescope.streaming import churn_alerts_result, start_churn_alerts
from tests.conftest import d


def one_slip(a: str, b: str) -> bool:
    """Whether two emails are equal or differ in one character that is no digit."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    differing = b[at : at + 1] + (a[at : at + 1] if len(a) == len(b) else "")
    return a == b or (len(b) - len(a) < 2 and a[at + (len(a) == len(b)) :] == b[at + 1 :] and not any(c in "0123456789" for c in differing))


def test_accounts_against_every_pair(spark):
    draw = random.Random(4)  # emails made up for the test
    emails = {i: draw.choice([None, "", *["".join(draw.choice("aAbé1 2") for _ in range(draw.randint(1, 6))) for _ in range(9)]]) for i in range(250)}
    person = {i: i for i in emails}
    for _ in emails:
        before = dict(person)
        for a, b in itertools.combinations(emails, 2):
            if emails[a] is not None and emails[b] is not None and one_slip(emails[a].lower(), emails[b].lower()):
                person[a] = person[b] = min(person[a], person[b])
        if before == person:
            break
    rows = [(i, "same name", email, None, None, d("2024-01-01"), None) for i, email in emails.items()]
    found = merge_customer_accounts(spark.createDataFrame(rows + rows[:9], SCHEMAS["customers"])).collect()
    members = list(person.values())
    assert {row.customer_id: (row.person_id, row.accounts) for row in found} == {i: (p, members.count(p)) for i, p in person.items()}
    assert len(found) == len(emails)


def test_shortened_emails_are_moved_once_and_sent_to_no_other_task(spark, capsys):
    emails = spark.createDataFrame([("ana@a.example", 1), ("anna@a.example", 2)], "email string, account bigint")  # made up for the test
    links = email_links(emails)
    links.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("hashpartitioning(rest") == 1
    assert [tuple(row) for row in links.collect()] == [(2, 1)]


def test_alerts_are_corrected_and_survive_a_stop(spark, scratch):
    # Orders made up for the test: customer 1 seems idle until a late order arrives, customer 2 comes back, customer 9 is unknown.
    customers = spark.createDataFrame([(i, f"c{i}", None, None, None, d("2024-01-01"), None) for i in (1, 2, 3)], SCHEMAS["customers"])
    batches = [
        [(1, 1, d("2024-01-01"), "Completed", None), (2, 2, d("2024-01-01"), "Completed", None), (3, 9, d("2024-01-01"), "Completed", None)],
        [(4, 3, d("2024-03-31"), "Returned", None)],  # 90 days later: nobody is idle yet
        [(5, 3, d("2024-04-01"), "Cancelled", None)],  # 91 days
        [(6, 1, d("2024-02-20"), "Completed", None), (7, 2, d("2024-04-05"), "Completed", None), (7, 2, d("2024-04-05"), "Completed", None)],
        [(8, 3, d("2024-07-05"), None, None)],
    ]
    away, back = (d("2024-01-01"), d("2024-04-01"), None), (d("2024-01-01"), d("2024-04-01"), d("2024-04-05"))
    expected = [set(), set(), {(1, *away), (2, *away)}, {(2, *back)}, {(2, *back), (1, d("2024-02-20"), d("2024-05-21"), None), (2, d("2024-04-05"), d("2024-07-05"), None)}]
    for number, (rows, alerts) in enumerate(zip(batches, expected)):
        spark.createDataFrame(rows, SCHEMAS["shop_orders"]).coalesce(1).write.parquet(f"{scratch}/in/part={number}")
        stream = spark.readStream.schema(SCHEMAS["shop_orders"]).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        start_churn_alerts(stream, f"{scratch}/checkpoint", f"{scratch}/out").awaitTermination()
        found = churn_alerts_result(spark, f"{scratch}/out", customers).drop("customer_name")
        assert {tuple(row) for row in found.collect()} == alerts and found.count() == len(alerts)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_shop_tables(spark, str(data_dir / "sf0.001"))


def test_one_file_a_report_and_failures_keep_theirs(spark, tables, scratch):
    texts = spark.createDataFrame([("a, \"b\"\nc", None), ("", " é ")], "first string, second string")  # made to need quotes
    reports = {"texts": lambda _: texts, "order_status_mix": BUSINESS_REPORTS["order_status_mix"]}
    fields = {tuple(row) for row in export_spreadsheets(tables, scratch, reports).where("report = 'texts'").collect()}
    assert fields == {("texts", 1, "first", "a, \"b\"\nc"), ("texts", 1, "second", None), ("texts", 2, "first", ""), ("texts", 2, "second", " é ")}
    assert sorted(path.name for path in Path(scratch).iterdir() if not path.name.startswith(".")) == ["order_status_mix.csv", "texts.csv"]
    before = Path(scratch, "texts.csv").read_bytes()
    failing = lambda _: texts.selectExpr("first", "raise_error('made to fail') AS second")
    assert {row.report for row in export_spreadsheets(tables, scratch, {"texts": failing, "order_status_mix": reports["order_status_mix"]}).collect()} == {"order_status_mix"}
    assert Path(scratch, "texts.csv").read_bytes() == before


def test_answers_with_columns_of_one_name(spark, tables, scratch):
    done = run_sql_script(tables, "SELECT *, 1 AS order_id_2 FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id", scratch).first()
    assert done.status == "ok" and done.row_count > 0
    names = spark.read.parquet(f"{scratch}/statement_1").columns
    assert len({name.lower() for name in names}) == len(names) and {"order_id", "order_id_2"} < set(names)


def test_reports_persist_neither_orders_nor_lines(spark, tables, scratch):
    persisted = []

    def look(_):
        scans = [str(rdd) for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()]
        persisted.extend((tables.distinct().table(name).storageLevel.useMemory, name) for name in ("shop_orders", "order_items"))
        assert scans
        return spark.range(1)

    assert run_reports(tables, scratch, {"look": look}).first().status == "ok"
    assert persisted == [(False, "shop_orders"), (False, "order_items")]


def test_spreadsheets_share_the_sales(spark, tables, scratch):
    shared = []
    look = lambda given: shared.append(completed_order_sales(given).storageLevel.useMemory) or spark.range(1)
    assert export_spreadsheets(tables, scratch, {"look": look}).count() == 1
    assert shared == [True] and not completed_order_sales(tables).storageLevel.useMemory
