"""Physical plans stay on the JVM, never pair all rows, prune columns and push filters into the scan."""

from __future__ import annotations

import pytest

from salescope import jobs
from salescope.plans.products import product_return_rate, return_rate_by_category
from salescope.reference_sql import reference_sql_names
from tests.conftest import m


@pytest.fixture()
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if not n.startswith(("streaming_", "load_", "reload_", "export_", "run_"))])
def test_no_python_evaluation_or_cartesian_product(spark, data_dir, plan_of, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert operator not in plan


def test_status_filter_reaches_the_scan_and_columns_are_pruned(spark, data_dir, plan_of):
    plan = plan_of(jobs.distinct_buyers_by_month(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Completed)]" in plan
    assert "ReadSchema: struct<customer_id:bigint,order_date:date,order_status:string>" in plan


def test_top_k_per_group_limits_rows_before_the_shuffle(spark, data_dir, plan_of):
    plan = plan_of(jobs.top_customers_by_segment(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_lines_are_rolled_up_per_product_before_the_product_shuffle(spark, data_dir, plan_of):
    plan = plan_of(jobs.category_margin(spark, str(data_dir / "sf0.001")))
    # A partial sum keyed by product id runs in every map task, ahead of the exchange on product id.
    steps = plan.split("\n(")
    partial = [i for i, s in enumerate(steps) if s.split(")")[0].strip().isdigit() and "HashAggregate" in s and "Keys [1]: [product_id" in s and "partial_sum" in s]
    exchange = [i for i, s in enumerate(steps) if "Exchange" in s.split("\n")[0] and "hashpartitioning(product_id" in s]
    assert partial and exchange and min(partial) < min(exchange)
