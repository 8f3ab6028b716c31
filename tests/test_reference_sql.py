"""Every job with reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from salescope import jobs
from salescope.model import TABLE_NAMES
from salescope.reference_sql import reference_sql, reference_sql_names


def canonical(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "shipments", "product_costs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, duck, tables_dir, name):
    expected = duck.execute(reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, tables_dir).collect()
    assert len(got) == len(expected)
    assert canonical(got) == canonical(expected)


def test_every_reference_sql_has_a_job():
    assert all(hasattr(jobs, name) for name in reference_sql_names())


# Reports whose sort keys leave no ties, so their row order is fixed.
ORDERED = [
    "monthly_revenue", "quarterly_aov", "yoy_revenue_growth", "monthly_revenue_growth", "new_vs_repeat_revenue",
    "customer_acquisition", "churn_risk", "revenue_by_state", "order_status_mix", "customer_rfm", "top_customers",
    "top_products", "top_products_by_units", "category_margin", "product_margin", "revenue_share_by_category",
    "category_revenue_by_month", "return_rate_by_category", "return_rate_by_state", "orders_per_customer",
    "repeat_buyers_by_segment", "aov_by_segment", "churn_risk_by_segment", "cohort_retention", "distinct_buyers_by_month",
    "customers_revenue_above", "product_return_rate", "discount_depth_by_month", "category_margin_by_quarter",
    "cohort_revenue", "revenue_by_customer_state", "top_customers_by_segment", "preview_report",
]
