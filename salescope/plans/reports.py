"""The twelve business reports as a named set, and the jobs that run, preview and query them."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.model import ShopTables
from salescope.operators.facts import completed_order_sales, product_sales
from salescope.plans.customers import churn_risk, customer_acquisition, customer_rfm, repeat_purchase_rate, top_customers
from salescope.plans.orders import order_status_mix
from salescope.plans.products import category_margin, top_products
from salescope.plans.revenue import monthly_revenue, quarterly_aov, revenue_by_state, yoy_revenue_growth
from salescope.sources.sinks import export_csv, export_csv_file, read_csv_export

# The twelve business reports, in the order they are run and exported.
BUSINESS_REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "monthly_revenue": monthly_revenue,
    "top_customers": top_customers,
    "top_products": top_products,
    "category_margin": category_margin,
    "repeat_purchase_rate": repeat_purchase_rate,
    "quarterly_aov": quarterly_aov,
    "customer_acquisition": customer_acquisition,
    "churn_risk": churn_risk,
    "revenue_by_state": revenue_by_state,
    "order_status_mix": order_status_mix,
    "customer_rfm": customer_rfm,
    "yoy_revenue_growth": yoy_revenue_growth,
}

# Reports with a row per customer; all others stay short however many customers there are.
LONG_REPORTS = ("churn_risk", "customer_rfm")

FIELDS_SCHEMA = "report string, record_no bigint, column_name string, value string"
MANIFEST_SCHEMA = "report string, status string, row_count bigint, error string"


@contextmanager
def _shared_sales(tables: ShopTables) -> Iterator[ShopTables]:
    """The distinct ``tables`` while what most reports compute from them is persisted, so that orders and lines are brought together once, not for each report."""
    shared = tables.distinct()
    persisted = [shared.categories, shared.products, completed_order_sales(shared), product_sales(shared)]
    try:
        for df in persisted:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        yield shared
    finally:
        for df in persisted:
            df.unpersist()


def run_reports(
    tables: ShopTables,
    out_dir: str,
    reports: dict[str, Callable[[ShopTables], DataFrame]] | None = None,
    parallelism: int = 4,
    single_files: Collection[str] = tuple(name for name in BUSINESS_REPORTS if name not in LONG_REPORTS),
) -> DataFrame:
    """Run each report, export it as CSV to ``<out_dir>/<report>`` and return a manifest.

    What the reports share is persisted once (memory, spilling to disk; lost blocks are recomputed from lineage): the
    completed order sales, the product sales and the two catalogue tables, but neither orders nor lines, the largest
    tables. Spark substitutes them wherever a report's plan contains them. Up to
    ``parallelism`` reports are submitted at once, so small reports do not leave executors idle.
    A report that fails (while planning, running or writing) is marked ``failed`` with its
    error, its earlier export is left as it was, and the other reports still run; success is reported
    only for a report whose export was written and read back. Manifest rows keep report order.
    The reports in ``single_files`` come as one part file each, ready for a spreadsheet: by default those that stay short.
    """
    reports = BUSINESS_REPORTS if reports is None else reports
    spark = tables.categories.sparkSession

    def run_one(name: str, report: Callable[[ShopTables], DataFrame], shared: ShopTables) -> tuple:
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            export_csv(report(shared), path, single_file=name in single_files)
            return (name, "ok", read_csv_export(spark, path).count(), None)
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            return (name, "failed", None, f"{type(exc).__name__}: {message}")

    with _shared_sales(tables) as shared, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        # Fill the shared caches once, so concurrent reports read them instead of racing to build them.
        for sales in (completed_order_sales(shared), product_sales(shared)):
            sales.write.format("noop").mode("overwrite").save()
        futures = [pool.submit(run_one, name, report, shared) for name, report in reports.items()]
        manifest = [f.result() for f in futures]
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def export_spreadsheets(
    tables: ShopTables,
    out_dir: str,
    reports: dict[str, Callable[[ShopTables], DataFrame]] | None = None,
) -> DataFrame:
    """Write each short report as one CSV file, ``<out_dir>/<report>.csv``, and return all fields as read back.

    By default these are the business reports whose length doesn't grow with the number of customers. A file takes the place of
    the previous one in a single step, once it is complete; a report that fails keeps its previous file and doesn't stop
    the others, whose fields alone are returned: ``report``, ``record_no`` (from 1, in the report's order), ``column_name`` and ``value``.
    """
    if reports is None:
        reports = {name: report for name, report in BUSINESS_REPORTS.items() if name not in LONG_REPORTS}
    spark, read = tables.categories.sparkSession, [tables.categories.sparkSession.createDataFrame([], FIELDS_SCHEMA)]
    written = []
    with _shared_sales(tables) as shared:
        for name, report in reports.items():
            path = f"{out_dir.rstrip('/')}/{name}.csv"
            try:
                export_csv_file(report(shared), path)
            except Exception as fault:
                logging.getLogger(__name__).warning("report %s failed and keeps its previous file: %s", name, fault)
                continue
            written.append((name, path))
    for name, path in written:
        rows = read_csv_export(spark, path)
        # One file of a few rows is read by one task, which numbers them as they stand.
        numbered = rows.coalesce(1).select((F.monotonically_increasing_id() + 1).alias("record_no"), "*")
        fields = numbered.unpivot("record_no", rows.columns, "column_name", "value")
        read.append(fields.select(F.lit(name).alias("report"), "record_no", "column_name", "value"))
    return reduce(DataFrame.unionByName, read)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Export ``report`` as CSV to ``path`` (replacing the previous export) and read it back as text."""
    export_csv(report, path)
    return read_csv_export(report.sparkSession, path)


def preview_result(report: DataFrame, order_by: list | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``report`` with ``total_rows``, the report's full row count.

    Rows follow ``order_by`` when given, else the report's own sort. Only ``n`` rows are ever
    taken; the count is a scalar aggregate, so the full result is never collected.
    """
    total = report.agg(F.count(F.lit(1))).scalar()
    ordered = report.orderBy(*order_by) if order_by else report
    return ordered.limit(n).withColumn("total_rows", total.cast("bigint"))


# One statement: anything but a semicolon, where quoted texts and comments count as one sign.
_STATEMENT = re.compile(r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|[^;])+""", re.DOTALL)
_COMMENT_OR_SPACE = re.compile(r"(?:--[^\n]*|/\*.*?\*/|\s)*", re.DOTALL)

SCRIPT_SCHEMA = "statement_no int, status string, row_count bigint, error string"


def distinct_names(names: list[str]) -> list[str]:
    """``names`` with a number after each that an earlier one equals, upper and lower case alike."""
    given, taken = [], set()
    for name in names:
        number, free = 1, name
        while free.lower() in taken or (number > 1 and free in names):
            number += 1
            free = f"{name}_{number}"
        taken.add(free.lower())
        given.append(free)
    return given


def run_sql_script(tables: ShopTables, script: str, out_dir: str) -> DataFrame:
    """Run the statements of a SQL script over the five tables, in order, and write every row of each answer.

    Answers go to ``<out_dir>/statement_<n>`` as Parquet, in place of those of an earlier run. Returns one row per
    statement: ``status`` is ``ok`` or ``failed``, ``row_count`` the rows read back from the written answer. A
    failed statement doesn't stop those after it. A statement without columns, such as one that makes a view, has no answer to write.
    Columns that share a name, as in ``SELECT *`` over a join, are numbered from the second on: ``order_id``, ``order_id_2``.
    """
    spark = tables.categories.sparkSession
    statements = [part for part in _STATEMENT.findall(script) if not _COMMENT_OR_SPACE.fullmatch(part)]
    done = []
    for number, statement in enumerate(statements, 1):
        path = f"{out_dir.rstrip('/')}/statement_{number}"
        try:
            answer, rows = adhoc_sql(tables, statement), 0
            if answer.columns:
                answer = answer.toDF(*distinct_names(answer.columns))
                answer.write.mode("overwrite").parquet(path)
                rows = spark.read.schema(answer.schema).parquet(path).count()
            done.append((number, "ok", rows, None))
        except Exception as fault:
            done.append((number, "failed", None, str(fault).strip() or type(fault).__name__))
    return spark.createDataFrame(done, SCRIPT_SCHEMA)


def adhoc_sql(tables: ShopTables, sql: str) -> DataFrame:
    """Answer the user's own SQL (Spark dialect) over the five tables registered under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables.categories.sparkSession.sql(sql)
