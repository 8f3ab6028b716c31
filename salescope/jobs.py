"""One function per job, each taking ``(spark, tables_path)`` and returning a DataFrame.

``tables_path`` is the folder holding ``<table>.parquet`` for the five shop tables. The
functions read the tables under their declared schemas and hand them to the library's
DataFrame functions. Jobs that write (stored tables, CSV exports, streaming state) place
their output under the shared checkpoint folder of the session, in a location fixed by the
input path, so a rerun replaces its own earlier output.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import facts, joins, prepare, quality, sampling
from salescope.plans import baskets, buyer_sketches, cleaning, customers, database_export, forecasts, loading, orders, products, reports, revenue, revenue_forecast as category_forecast, segmentation, sequences
from salescope.session import checkpoint_root
from salescope.sources.sinks import table_row_counts as _table_row_counts
from salescope.sources.tables import read_shop_tables, scan_table, table_path
from salescope.streaming import churn_alerts_result, monthly_revenue_result, start_churn_alerts, start_monthly_revenue, start_status_mix, status_mix_result, stream_path, stream_table


def output_dir(spark: SparkSession, tables_path: str, kind: str) -> str:
    """The output folder of job ``kind`` for the tables at ``tables_path``, under the shared checkpoint folder."""
    digest = hashlib.sha1(tables_path.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/salescope/{kind}/{digest}"


def _t(spark: SparkSession, tables_path: str):
    return read_shop_tables(spark, tables_path)


# Business reports.
def monthly_revenue(spark: SparkSession, tables_path: str) -> DataFrame:
    """Revenue and distinct completed orders per calendar month with sales lines, oldest first."""
    return revenue.monthly_revenue(_t(spark, tables_path))


def top_customers(spark: SparkSession, tables_path: str) -> DataFrame:
    """The ten customers with the highest completed revenue; ties by smaller id; unknown ids excluded."""
    return customers.top_customers(_t(spark, tables_path))


def top_products(spark: SparkSession, tables_path: str) -> DataFrame:
    """The ten products with the highest completed revenue (ranked by revenue only), with units and category."""
    return products.top_products(_t(spark, tables_path))


def category_margin(spark: SparkSession, tables_path: str) -> DataFrame:
    """Revenue, cost, gross profit and margin per category name (shared names merge), most profitable first."""
    return products.category_margin(_t(spark, tables_path))


def repeat_purchase_rate(spark: SparkSession, tables_path: str) -> DataFrame:
    """One row: customers with a completed order, those with more than one, and their percentage."""
    return customers.repeat_purchase_rate(_t(spark, tables_path))


def quarterly_aov(spark: SparkSession, tables_path: str) -> DataFrame:
    """Average completed order value (revenue / distinct orders) per quarter like ``2024-Q1``, oldest first."""
    return revenue.quarterly_aov(_t(spark, tables_path))


def customer_acquisition(spark: SparkSession, tables_path: str) -> DataFrame:
    """Distinct customer rows per signup month (null dates form one row), oldest first."""
    return customers.customer_acquisition(_t(spark, tables_path))


def churn_risk(spark: SparkSession, tables_path: str) -> DataFrame:
    """Known customers whose last completed order is more than 90 days before the as-of date."""
    return customers.churn_risk(_t(spark, tables_path))


def revenue_by_state(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed revenue and distinct orders per shipping state (null is a group), highest revenue first."""
    return revenue.revenue_by_state(_t(spark, tables_path))


def order_status_mix(spark: SparkSession, tables_path: str) -> DataFrame:
    """Distinct orders per status as stored (null is a status) and each status's share, most frequent first."""
    return orders.order_status_mix(_t(spark, tables_path))


def customer_rfm(spark: SparkSession, tables_path: str) -> DataFrame:
    """Recency (days), frequency (distinct orders) and monetary value per buying customer, highest value first."""
    return customers.customer_rfm(_t(spark, tables_path))


def yoy_revenue_growth(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed revenue per year and its percentage change from the previous year present."""
    return revenue.yoy_revenue_growth(_t(spark, tables_path))


# Further revenue, order, customer and product reports.
def monthly_revenue_growth(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed revenue per month and its percentage change from the previous month present."""
    return revenue.monthly_revenue_growth(_t(spark, tables_path))


def new_vs_repeat_revenue(spark: SparkSession, tables_path: str) -> DataFrame:
    """Monthly completed revenue from customers' first completed orders and from their later ones."""
    return revenue.new_vs_repeat_revenue(_t(spark, tables_path))


def order_summary(spark: SparkSession, tables_path: str) -> DataFrame:
    """One row: distinct orders, date range, completed orders and revenue, orders without lines."""
    return revenue.order_summary(_t(spark, tables_path))


def approx_order_value_quantiles(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimated median and 90th percentile of completed order value per quarter."""
    return revenue.approx_order_value_quantiles(_t(spark, tables_path))


def order_totals(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per completed order id with lines: ``line_count`` and ``order_revenue`` (exact, two decimals)."""
    return facts.order_totals(_t(spark, tables_path))


def completed_orders(spark: SparkSession, tables_path: str) -> DataFrame:
    """Every distinct order row whose status is exactly ``Completed``."""
    return orders.completed_order_rows(_t(spark, tables_path))


def as_of_date(spark: SparkSession, tables_path: str) -> DataFrame:
    """One row: the latest order date over all orders, whatever their status."""
    return orders.as_of_date(_t(spark, tables_path))


def return_rate_by_state(spark: SparkSession, tables_path: str) -> DataFrame:
    """Cancellation and return rates of distinct orders per shipping state, most orders first."""
    return orders.return_rate_by_state(_t(spark, tables_path))


def orders_per_customer(spark: SparkSession, tables_path: str) -> DataFrame:
    """Distinct orders of any status per customer id (known or not), most orders first."""
    return orders.orders_per_customer(_t(spark, tables_path))


def last_order_by_status(spark: SparkSession, tables_path: str) -> DataFrame:
    """Latest order date per customer id and status as stored."""
    return orders.last_order_by_status(_t(spark, tables_path))


def distinct_buyers_by_month(spark: SparkSession, tables_path: str) -> DataFrame:
    """Exact number of distinct customers with a completed order per month, oldest first."""
    return orders.distinct_buyers_by_month(_t(spark, tables_path))


def approx_buyers_by_month(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimated distinct buyers per month of completed orders, from a HyperLogLog++ sketch."""
    return orders.approx_buyers_by_month(_t(spark, tables_path))


def top_customers_by_segment(spark: SparkSession, tables_path: str) -> DataFrame:
    """The three highest-revenue customers within each segment as stored (null is a segment)."""
    return customers.top_customers_by_segment(_t(spark, tables_path))


def customers_revenue_above(spark: SparkSession, tables_path: str) -> DataFrame:
    """Customer ids (known or not) whose completed revenue exceeds 10,000.00 strictly, highest first."""
    return customers.customers_revenue_above(_t(spark, tables_path))


def repeat_buyer_flags(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per customer id with completed orders: how many, and 1 when more than one."""
    return customers.repeat_buyer_flags(_t(spark, tables_path))


def repeat_buyers_by_segment(spark: SparkSession, tables_path: str) -> DataFrame:
    """Buyers, repeat buyers and their percentage per customer segment as stored."""
    return customers.repeat_buyers_by_segment(_t(spark, tables_path))


def aov_by_segment(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed revenue, distinct orders and average order value per customer segment."""
    return customers.aov_by_segment(_t(spark, tables_path))


def churn_risk_by_segment(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per segment: buyers, buyers idle more than 90 days, and their percentage."""
    return customers.churn_risk_by_segment(_t(spark, tables_path))


def customer_last_order(spark: SparkSession, tables_path: str) -> DataFrame:
    """Each known customer's latest completed order date, with the name."""
    return customers.customer_last_order(_t(spark, tables_path))


def days_to_first_order(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per known buyer: signup date, first completed order date and the days between them."""
    return customers.days_to_first_order(_t(spark, tables_path))


def customer_summary(spark: SparkSession, tables_path: str) -> DataFrame:
    """One wide row per customer id: order counts by status, dates, lifetime revenue, churn flag."""
    return customers.customer_summary(_t(spark, tables_path))


def cohort_retention(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per signup-month cohort and months since signup: cohort size and customers buying that month."""
    return customers.cohort_retention(_t(spark, tables_path))


def top_products_by_units(spark: SparkSession, tables_path: str) -> DataFrame:
    """The ten products with the most units sold in completed orders."""
    return products.top_products_by_units(_t(spark, tables_path))


def product_margin(spark: SparkSession, tables_path: str) -> DataFrame:
    """Revenue, cost, gross profit and margin per sold product, least profitable first."""
    return products.product_margin(_t(spark, tables_path))


def revenue_share_by_category(spark: SparkSession, tables_path: str) -> DataFrame:
    """Each category name's completed revenue and its share of the revenue of all known categories."""
    return products.revenue_share_by_category(_t(spark, tables_path))


def category_revenue_by_month(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed units and revenue per month and category name, the seasonality view."""
    return products.category_revenue_by_month(_t(spark, tables_path))


def return_rate_by_category(spark: SparkSession, tables_path: str) -> DataFrame:
    """Cancellation and return rates of orders (any status) per category name."""
    return products.return_rate_by_category(_t(spark, tables_path))


def revenue_by_customer_state(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed revenue and distinct orders per buyer's home state and shipping state."""
    return customers.revenue_by_customer_state(_t(spark, tables_path))


def rfm_scores(spark: SparkSession, tables_path: str) -> DataFrame:
    """Quintile scores 1 to 5 for recency, frequency and monetary value of each buying customer."""
    return segmentation.rfm_scores(_t(spark, tables_path))


def rfm_segments(spark: SparkSession, tables_path: str) -> DataFrame:
    """Buyers per named RFM segment with their revenue and its share of all buyers' revenue."""
    return segmentation.rfm_segments(_t(spark, tables_path))


def campaign_lift(spark: SparkSession, tables_path: str) -> DataFrame:
    """Test groups A/B/C (60/20/20, seed 42): the last 90 days up to the as-of date against the 90 before."""
    return segmentation.campaign_lift(_t(spark, tables_path))


def campaign_lift_by_segment(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per segment and test group A/B/C: mean revenue change per customer with a 95% interval."""
    return segmentation.campaign_lift_by_segment(_t(spark, tables_path))


def cohort_revenue(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed revenue per signup-month cohort and months since signup, and per cohort customer."""
    return customers.cohort_revenue(_t(spark, tables_path))


def segment_migration(spark: SparkSession, tables_path: str) -> DataFrame:
    """Buyers moving from each RFM segment to each segment between consecutive quarter ends."""
    return segmentation.segment_migration(_t(spark, tables_path))


def repeat_interval(spark: SparkSession, tables_path: str) -> DataFrame:
    """Days between consecutive completed order days, per buyer with at least two such days."""
    return customers.repeat_interval(_t(spark, tables_path))


def category_margin_by_quarter(spark: SparkSession, tables_path: str) -> DataFrame:
    """Revenue, cost, gross profit and margin per quarter and category name, oldest quarter first."""
    return products.category_margin_by_quarter(_t(spark, tables_path))


def product_return_rate(spark: SparkSession, tables_path: str) -> DataFrame:
    """Cancellation and return rates per product with at least 20 orders (any status)."""
    return products.product_return_rate(_t(spark, tables_path))


def discount_depth_by_month(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per month of completed orders: lines sold below list price, their share, and the overall discount."""
    return products.discount_depth_by_month(_t(spark, tables_path))


# Line-level joins and projections.
def order_lines(spark: SparkSession, tables_path: str) -> DataFrame:
    """Distinct order headers joined to their distinct lines, any status."""
    return joins.order_lines(_t(spark, tables_path))


def customer_lines(spark: SparkSession, tables_path: str) -> DataFrame:
    """Customers to their orders to the order lines, with name and segment on each line."""
    return joins.customer_lines(_t(spark, tables_path))


def product_lines(spark: SparkSession, tables_path: str) -> DataFrame:
    """Order lines with their order, product (list price, cost) and category, any status."""
    return joins.product_lines(_t(spark, tables_path))


def project_line_amounts(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per line of a known product: revenue at the sale price, cost at the current cost, profit."""
    return joins.project_line_amounts(_t(spark, tables_path))


def lines_with_list_price(spark: SparkSession, tables_path: str) -> DataFrame:
    """Each distinct line with its product's current list price and the discount given at sale."""
    return joins.lines_with_list_price(_t(spark, tables_path))


# Data quality.
def check_primary_key(spark: SparkSession, tables_path: str) -> DataFrame:
    """Key values occurring in more than one row of each table (repeated rows counted each time)."""
    return quality.check_primary_key(_t(spark, tables_path))


def check_not_null(spark: SparkSession, tables_path: str) -> DataFrame:
    """Nulls in every required column of every table, zero counts included."""
    return quality.check_not_null(_t(spark, tables_path))


def check_allowed_values(spark: SparkSession, tables_path: str) -> DataFrame:
    """Segment and order status values outside their allowed lists."""
    return quality.check_allowed_values(_t(spark, tables_path))


def check_foreign_key(spark: SparkSession, tables_path: str) -> DataFrame:
    """Child rows whose reference has no parent row, for the four declared references."""
    return quality.check_foreign_key(_t(spark, tables_path))


# Reports with tables beside the five, and as of earlier dates.
def customers_at_month_end(spark: SparkSession, tables_path: str) -> DataFrame:
    """Churn risk and RFM values per buyer at the end of the month before the latest order."""
    return customers.customers_as_of(_t(spark, tables_path))


def fulfilment_time(spark: SparkSession, tables_path: str) -> DataFrame:
    """Mean days from order to shipment and to delivery per month and shipping state."""
    return orders.fulfilment_time(scan_table(spark, tables_path, "shop_orders"), spark.read.parquet(table_path(tables_path, "shipments")))


def margin_at_sale_cost(spark: SparkSession, tables_path: str) -> DataFrame:
    """Margin per quarter and category at the cost in force on each order date, beside today's cost."""
    return products.margin_at_sale_cost(_t(spark, tables_path), spark.read.parquet(table_path(tables_path, "product_costs")))


def products_bought_together(spark: SparkSession, tables_path: str) -> DataFrame:
    """Pairs of products that share at least five completed orders and do so more often than chance."""
    return baskets.products_bought_together(_t(spark, tables_path))


def sales_cube(spark: SparkSession, tables_path: str) -> DataFrame:
    """Completed sales by month, shipping state, segment and category, with all subtotals."""
    return baskets.sales_cube(_t(spark, tables_path))


def buyers_in_any_period(spark: SparkSession, tables_path: str) -> DataFrame:
    """Store a sketch of each month's buyers, and estimate the distinct buyers of every range of months from the sketches."""
    path = f"{output_dir(spark, tables_path, 'buyer-sketches')}/months"
    buyer_sketches.store_buyer_sketches(scan_table(spark, tables_path, "shop_orders"), path)
    return buyer_sketches.buyers_in_any_period(spark, path)


def purchase_forecast(spark: SparkSession, tables_path: str) -> DataFrame:
    """How likely each buyer was to buy in the last 90 days of the data, by their orders before; what they did then tells how good the forecast is."""
    shop_orders = scan_table(spark, tables_path, "shop_orders")
    latest = facts.as_of_date_table(shop_orders).first()["as_of_date"]
    if latest is None:
        return spark.createDataFrame([], "customer_id bigint, score double")
    return forecasts.purchase_forecast(shop_orders, latest - timedelta(days=90))


def revenue_forecast(spark: SparkSession, tables_path: str) -> DataFrame:
    """Each category's expected revenue in the last twelve months of the data, by the sales before; what was sold then tells how good the forecast is."""
    tables = _t(spark, tables_path)
    first_month = facts.as_of_date_table(tables.shop_orders).select(F.trunc(F.add_months("as_of_date", -11), "month")).first()[0]
    if first_month is None:
        return spark.createDataFrame([], "category_name string, month string, revenue_forecast double")
    return category_forecast.revenue_forecast(tables, first_month)


def purchase_sequences(spark: SparkSession, tables_path: str) -> DataFrame:
    """Paths of three products that at least 50 customers bought on three days, one after another."""
    return sequences.purchase_sequences(_t(spark, tables_path))


# Table preparation and sampling.
def fill_missing_emails(spark: SparkSession, tables_path: str) -> DataFrame:
    """Per distinct customer row: the stored email, or one derived from name and id; ``derived`` flags the latter."""
    return prepare.fill_missing_emails(scan_table(spark, tables_path, "customers"))


def number_customers_by_signup(spark: SparkSession, tables_path: str) -> DataFrame:
    """Number distinct customer rows 1..N in signup order (nulls last), then id, then the other columns."""
    return prepare.number_by_signup(scan_table(spark, tables_path, "customers"))


def assign_test_group(spark: SparkSession, tables_path: str) -> DataFrame:
    """Campaign groups A/B/C with weights 60/20/20, seed 42, one label per customer id."""
    ids = scan_table(spark, tables_path, "customers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return sampling.assign_weighted_label(ids, "customer_id", {"A": 60, "B": 20, "C": 20}, seed=42, name="test_group")


def weighted_customer_sample(spark: SparkSession, tables_path: str) -> DataFrame:
    """1,000 draws of customer ids with replacement, weighted by distinct completed orders, seed 42."""
    weights = customers.completed_order_counts(_t(spark, tables_path)).select("customer_id", F.col("n").alias("weight"))
    return sampling.weighted_sample(weights, "customer_id", "weight", n=1000, seed=42).select("draw_id", "customer_id")


def sample_orders_per_customer(spark: SparkSession, tables_path: str) -> DataFrame:
    """Up to three distinct completed orders per customer, chosen repeatably with seed 42."""
    completed = facts.completed_orders(scan_table(spark, tables_path, "shop_orders"))
    return sampling.sample_per_group(completed, "customer_id", "order_id", k=3, seed=42)


# Loading, export and running.
def scan_shop_orders(spark: SparkSession, tables_path: str) -> DataFrame:
    """Every row of shop_orders as stored, repeats included, under the declared columns and types."""
    return scan_table(spark, tables_path, "shop_orders")


def table_row_counts(spark: SparkSession, tables_path: str) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (repeats and rows with nulls counted)."""
    return _table_row_counts(_t(spark, tables_path))


def load_shop_tables(spark: SparkSession, tables_path: str) -> DataFrame:
    """Validate the five raw tables and, only when every check finds nothing, replace all five stored tables."""
    return loading.load_shop_tables(_t(spark, tables_path), output_dir(spark, tables_path, "loaded"))


def reload_tables(spark: SparkSession, tables_path: str) -> DataFrame:
    """Drop and rewrite the five stored tables from the inputs as given; report stored row counts."""
    return loading.reload_tables(_t(spark, tables_path), output_dir(spark, tables_path, "stored"))


def store_distinct_tables(spark: SparkSession, tables_path: str) -> DataFrame:
    """Store the five tables without repeated rows; per table the rows given and the rows stored."""
    return loading.store_distinct_tables(_t(spark, tables_path), output_dir(spark, tables_path, "distinct"))


def clean_shop_tables(spark: SparkSession, tables_path: str) -> DataFrame:
    """Store the five tables without repeats, misspellings and faulty rows; counts per table."""
    return cleaning.clean_shop_tables(_t(spark, tables_path), output_dir(spark, tables_path, "clean"))


def export_for_database(spark: SparkSession, tables_path: str) -> DataFrame:
    """Clean the five tables, set rows without their parent row aside and write the rest as CSV; counts per table."""
    store = output_dir(spark, tables_path, "clean-for-database")
    cleaning.clean_shop_tables(_t(spark, tables_path), store)
    return database_export.export_for_database(loading.validated_tables(spark, store), output_dir(spark, tables_path, "database-files"))


def bucketed_order_tables(spark: SparkSession, tables_path: str) -> DataFrame:
    """Store orders and lines by order id, in as many buckets as the session has shuffle partitions; return the order totals, joined without a shuffle."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return facts.order_totals(loading.bucketed_order_tables(_t(spark, tables_path), output_dir(spark, tables_path, "bucketed"), buckets))


def export_report_csv(spark: SparkSession, tables_path: str) -> DataFrame:
    """Export the customer RFM report as CSV and return the export read back as text."""
    path = f"{output_dir(spark, tables_path, 'exports')}/customer_rfm"
    return reports.export_report(customers.customer_rfm(_t(spark, tables_path)), path)


def run_all_reports(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the twelve business reports, export each as CSV to its own folder and return a manifest."""
    return reports.run_reports(_t(spark, tables_path), output_dir(spark, tables_path, "reports"))


def export_spreadsheet_files(spark: SparkSession, tables_path: str) -> DataFrame:
    """Export each short business report as one CSV file named after it, and return all their fields as read back."""
    return reports.export_spreadsheets(_t(spark, tables_path), output_dir(spark, tables_path, "spreadsheets"))


def preview_report(spark: SparkSession, tables_path: str) -> DataFrame:
    """The first five rows of the monthly revenue report with ``total_rows``, its full row count."""
    return reports.preview_result(revenue.monthly_revenue(_t(spark, tables_path)), ["month"], n=5)


# A sample statement for the SQL entry point: completed revenue per customer segment and year.
# The raw tables hold repeated rows, which would count twice.
SAMPLE_SQL = """
SELECT c.segment, year(o.order_date) AS year, sum(i.quantity * i.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Completed'
GROUP BY c.segment, year(o.order_date)
"""


def adhoc_sql(spark: SparkSession, tables_path: str, sql: str = SAMPLE_SQL) -> DataFrame:
    """Answer the user's own SQL (Spark dialect) over the five tables registered under their names."""
    return reports.adhoc_sql(_t(spark, tables_path), sql)


# A sample script: a comment and a quoted semicolon end no statement, and a failed one stops no other.
SAMPLE_SCRIPT = """SELECT * FROM shop_orders; /* all; uncut */ SELECT customer_id, ';' AS mark FROM customers;
SELECT no_such_column FROM products; SELECT order_status, COUNT(*) AS n FROM shop_orders GROUP BY order_status"""


def run_sql_script(spark: SparkSession, tables_path: str, script: str = SAMPLE_SCRIPT) -> DataFrame:
    """Run a script of SQL statements over the five tables and write every row of each answer; one row per statement."""
    return reports.run_sql_script(_t(spark, tables_path), script, output_dir(spark, tables_path, "script"))


# Streaming. Each micro-batch takes up to this many new files per table, oldest first.
FILES_PER_TRIGGER = 64


def streaming_monthly_revenue(spark: SparkSession, tables_path: str) -> DataFrame:
    """Stream both tables' files through the incremental report until all are processed; return the report."""
    root = output_dir(spark, tables_path, "streaming-monthly-revenue-v2")
    query = start_monthly_revenue(
        stream_table(spark, stream_path(tables_path, "shop_orders"), "shop_orders", files_per_trigger=FILES_PER_TRIGGER),
        stream_table(spark, stream_path(tables_path, "order_items"), "order_items", files_per_trigger=FILES_PER_TRIGGER),
        checkpoint=f"{root}/checkpoint",
        output=f"{root}/output",
    )
    query.awaitTermination()
    return monthly_revenue_result(spark, f"{root}/output")


def streaming_order_status_mix(spark: SparkSession, tables_path: str) -> DataFrame:
    """The current status mix: distinct orders per status and each status's share."""
    root = output_dir(spark, tables_path, "streaming-status-mix-v1")
    query = start_status_mix(
        stream_table(spark, stream_path(tables_path, "shop_orders"), "shop_orders", files_per_trigger=FILES_PER_TRIGGER),
        checkpoint=f"{root}/checkpoint",
        output=f"{root}/output",
    )
    query.awaitTermination()
    return status_mix_result(spark, f"{root}/output")


def churn_alerts(spark: SparkSession, tables_path: str) -> DataFrame:
    """Idle spells of more than 90 days, kept current while orders arrive, with the day each customer came back."""
    root = output_dir(spark, tables_path, "streaming-churn-alerts-v1")
    orders = stream_table(spark, stream_path(tables_path, "shop_orders"), "shop_orders", files_per_trigger=FILES_PER_TRIGGER)
    start_churn_alerts(orders, checkpoint=f"{root}/checkpoint", output=f"{root}/output").awaitTermination()
    return churn_alerts_result(spark, f"{root}/output", scan_table(spark, tables_path, "customers"))
