"""Customer reports: rankings, repeat purchase, acquisition, churn, RFM, cohorts.

Per-customer figures are aggregated before customer names are attached, so the join sees
one row per customer. The aggregation is partial first, so a reseller account that places a
large share of all orders does not load one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import days_between, month_label, month_start
from salescope.functions.money import MONEY, money, percent, rounded_quotient
from salescope.model import CANCELLED, COMPLETED, RETURNED, ShopTables
from salescope.operators.facts import as_of_date, completed_order_sales, completed_orders, order_line_totals, orders_until
from salescope.operators.ranking import top_k_per_group


def customer_sales(tables: ShopTables) -> DataFrame:
    """Per customer id with sales lines: exact ``revenue``, distinct ``orders``, ``last_order_date``."""
    return completed_order_sales(tables).groupBy("customer_id").agg(
        F.sum("order_revenue").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.max("order_date").alias("last_order_date"),
    )


def completed_order_counts(tables: ShopTables) -> DataFrame:
    """Per customer id with a completed order (lines or not): distinct completed rows ``n``."""
    return completed_orders(tables.distinct().shop_orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))


def last_completed_order(tables: ShopTables) -> DataFrame:
    """Per customer id: the latest completed order date (lines or not)."""
    return completed_orders(tables.distinct().shop_orders).groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))


def _customers(tables: ShopTables, *cols: str) -> DataFrame:
    return tables.distinct().customers.select("customer_id", *cols)


def top_customers(tables: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest completed revenue; ties by smaller id; unknown ids excluded."""
    return (
        customer_sales(tables)
        .join(_customers(tables, "customer_name", "segment"), "customer_id")
        .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_id"))
        .limit(n)
        .select(
            "customer_id",
            "customer_name",
            "segment",
            money("revenue").alias("lifetime_revenue"),
            F.col("orders").cast("bigint").alias("total_orders"),
        )
    )


def top_customers_by_segment(tables: ShopTables, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue customers within each segment as stored (null is a segment)."""
    ranked = top_k_per_group(
        customer_sales(tables).join(_customers(tables, "customer_name", "segment"), "customer_id"),
        ["segment"],
        [F.desc_nulls_last("revenue"), F.asc("customer_id")],
        k,
        rank_name="rank_in_segment",
    )
    return ranked.orderBy("segment", "rank_in_segment").select(
        "segment",
        F.col("rank_in_segment").cast("int"),
        "customer_id",
        "customer_name",
        money("revenue").alias("lifetime_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
    )


def customers_revenue_above(tables: ShopTables, bound: str = "10000.00") -> DataFrame:
    """Customer ids (known or not) whose completed revenue exceeds ``bound`` strictly, highest first."""
    revenue = completed_order_sales(tables).groupBy("customer_id").agg(F.sum("order_revenue").alias("revenue"))
    return (
        revenue.where(F.col("revenue") > F.lit(bound).cast(MONEY))
        .orderBy(F.desc("revenue"), F.asc("customer_id"))
        .select("customer_id", F.col("revenue").cast(MONEY).alias("revenue"))
    )


def repeat_purchase_rate(tables: ShopTables) -> DataFrame:
    """One row: customers with a completed order, those with more than one, and their percentage."""
    counts = completed_order_counts(tables)
    return counts.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeat"),
    ).select(
        F.col("total").cast("bigint").alias("total_customers_with_orders"),
        F.col("repeat").cast("bigint").alias("repeat_customers"),
        percent(F.col("repeat"), F.col("total")).alias("repeat_purchase_rate_pct"),
    )


def repeat_buyer_flags(tables: ShopTables) -> DataFrame:
    """Per customer id with completed orders: how many, and 1 when more than one."""
    return completed_order_counts(tables).select(
        "customer_id",
        F.col("n").cast("bigint").alias("completed_orders"),
        F.when(F.col("n") > 1, 1).otherwise(0).cast("int").alias("is_repeat"),
    )


def repeat_buyers_by_segment(tables: ShopTables) -> DataFrame:
    """Buyers, repeat buyers and their percentage per customer segment as stored."""
    return (
        completed_order_counts(tables)
        .join(_customers(tables, "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("n") > 1, 1)).alias("repeat_buyers"))
        .orderBy(F.desc("buyers"), F.asc("segment"))
        .select(
            "segment",
            F.col("buyers").cast("bigint"),
            F.col("repeat_buyers").cast("bigint"),
            percent(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_pct"),
        )
    )


def aov_by_segment(tables: ShopTables) -> DataFrame:
    """Completed revenue, distinct orders and average order value per customer segment."""
    sales = completed_order_sales(tables).join(_customers(tables, "segment"), "customer_id")
    return (
        sales.groupBy("segment")
        .agg(F.sum("order_revenue").alias("revenue_exact"), F.countDistinct("order_id").alias("orders_count"))
        .orderBy(F.desc_nulls_last("revenue_exact"), F.asc("segment"))
        .select(
            "segment",
            money("revenue_exact").alias("revenue"),
            F.col("orders_count").cast("bigint"),
            rounded_quotient(F.col("revenue_exact"), F.col("orders_count")).alias("avg_order_value"),
        )
    )


def customer_acquisition(tables: ShopTables) -> DataFrame:
    """Distinct customer rows per signup month (null dates form one row), oldest first."""
    return (
        tables.distinct()
        .customers.groupBy(month_start("signup_date").alias("period"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"))
        .orderBy(F.asc_nulls_first("period"))
        .select(month_label("period").alias("signup_month"), "new_customers")
    )


def churn_risk(tables: ShopTables, days: int = 90, as_of: date | Column | None = None) -> DataFrame:
    """Known customers whose last completed order is more than ``days`` before the as-of date.

    The as-of date is the latest order date of any status (a scalar subquery, computed once), or
    ``as_of``, after which orders are ignored. Longest idle first.
    """
    tables, today = orders_until(tables, as_of)
    idle = days_between(today, F.col("last_order_date"))
    return (
        last_completed_order(tables)
        .withColumn("days_since_last_order", idle)
        .where(F.col("days_since_last_order") > days)
        .join(_customers(tables, "customer_name"), "customer_id")
        .orderBy(F.desc("days_since_last_order"), F.asc("customer_id"))
        .select("customer_id", "customer_name", "last_order_date", "days_since_last_order")
    )


def churn_risk_by_segment(tables: ShopTables, days: int = 90, as_of: date | Column | None = None) -> DataFrame:
    """Per segment: buyers, buyers idle more than ``days``, and their percentage."""
    tables, today = orders_until(tables, as_of)
    idle = days_between(today, F.col("last_order_date"))
    return (
        last_completed_order(tables)
        .join(_customers(tables, "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(idle > days, 1)).alias("at_risk"))
        .orderBy(F.desc("at_risk"), F.asc("segment"))
        .select(
            "segment",
            F.col("buyers").cast("bigint"),
            F.col("at_risk").cast("bigint"),
            percent(F.col("at_risk"), F.col("buyers")).alias("at_risk_pct"),
        )
    )


def customer_last_order(tables: ShopTables) -> DataFrame:
    """Each known customer's latest completed order date, with the name."""
    return last_completed_order(tables).join(_customers(tables, "customer_name"), "customer_id").select("customer_id", "customer_name", "last_order_date")


def rfm_rows(tables: ShopTables, as_of: date | Column | None = None) -> DataFrame:
    """The RFM table in no particular order (the base of :func:`customer_rfm` and of scoring)."""
    tables, today = orders_until(tables, as_of)
    recency = days_between(today, F.col("last_order_date"))
    return (
        customer_sales(tables)
        .join(_customers(tables, "customer_name"), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            recency.alias("recency_days"),
            F.col("orders").cast("bigint").alias("frequency"),
            money("revenue").alias("monetary"),
        )
    )


def customer_rfm(tables: ShopTables, as_of: date | Column | None = None) -> DataFrame:
    """Recency (days), frequency (distinct orders) and monetary value per buying customer, highest value first."""
    return rfm_rows(tables, as_of).orderBy(F.desc_nulls_last("monetary"), F.asc("customer_id"))


def customers_as_of(tables: ShopTables, as_of: date | Column | None = None, days: int = 90) -> DataFrame:
    """Churn risk and RFM values per buyer at ``as_of``, by default the end of the month before the latest order.

    Buyers whose completed orders have no lines have a last order but no recency or monetary value.
    """
    day = F.last_day(F.add_months(as_of_date(tables.shop_orders), -1)) if as_of is None else as_of
    tables, day = orders_until(tables, day)
    idle = days_between(day, F.col("last_order_date"))
    rfm = rfm_rows(tables, day).drop("customer_name")
    return (
        last_completed_order(tables)
        .join(_customers(tables, "customer_name"), "customer_id")
        .join(rfm, "customer_id", "left")
        .select(
            day.alias("as_of"),
            "customer_id",
            "customer_name",
            idle.alias("days_since_last_order"),
            (idle > days).alias("at_risk"),
            "recency_days",
            F.coalesce("frequency", F.lit(0).cast("bigint")).alias("frequency"),
            "monetary",
        )
    )


def days_to_first_order(tables: ShopTables) -> DataFrame:
    """Per known buyer: signup date, first completed order date and the days between them."""
    first = completed_orders(tables.distinct().shop_orders).groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return first.join(_customers(tables, "signup_date"), "customer_id").select(
        "customer_id",
        "signup_date",
        "first_order_date",
        days_between(F.col("first_order_date"), F.col("signup_date")).alias("days_to_first_order"),
    )


def customer_summary(tables: ShopTables, days: int = 90, as_of: date | Column | None = None) -> DataFrame:
    """One wide row per customer id: order counts by status, dates, lifetime revenue, churn flag.

    Orders take on the totals of their lines first, so one grouping per customer gives every column.
    """
    tables, today = orders_until(tables, as_of)
    t = tables.distinct()
    status = F.col("order_status")
    per_customer = t.shop_orders.join(order_line_totals(t.order_items), "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.count(F.when(status == COMPLETED, 1)).alias("completed_orders"),
        F.count(F.when(status == CANCELLED, 1)).alias("cancelled_orders"),
        F.count(F.when(status == RETURNED, 1)).alias("returned_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max(F.when(status == COMPLETED, F.col("order_date"))).alias("last_completed_date"),
        F.sum(F.when(status == COMPLETED, F.col("order_revenue"))).alias("revenue"),
    )
    idle = days_between(today, F.col("last_completed_date"))
    zero = F.lit(0).cast("bigint")
    return (
        t.customers.select("customer_id")
        .distinct()
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("orders_total").cast("bigint"), zero).alias("orders_total"),
            F.coalesce(F.col("completed_orders").cast("bigint"), zero).alias("completed_orders"),
            F.coalesce(F.col("cancelled_orders").cast("bigint"), zero).alias("cancelled_orders"),
            F.coalesce(F.col("returned_orders").cast("bigint"), zero).alias("returned_orders"),
            "first_order_date",
            "last_completed_date",
            F.coalesce(money("revenue"), F.lit(0).cast(MONEY)).alias("lifetime_revenue"),
            F.when(F.col("last_completed_date").isNotNull(), idle > days).alias("is_churned"),
        )
    )


def cohort_retention(tables: ShopTables) -> DataFrame:
    """Per signup-month cohort and months since signup: cohort size and customers buying that month.

    Both sides are reduced to distinct (customer, month) pairs before the join, so a customer
    contributes at most one row per active month however many orders it places.
    """
    t = tables.distinct()
    cohorts = t.customers.where(F.col("signup_date").isNotNull()).select("customer_id", month_start("signup_date").alias("cohort")).distinct()
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = completed_orders(t.shop_orders).select("customer_id", month_start("order_date").alias("active_month")).distinct()

    def month_index(c):
        return F.year(c) * 12 + F.month(c)

    months_since = (month_index(F.col("active_month")) - month_index(F.col("cohort"))).cast("int")
    return (
        cohorts.join(active, "customer_id")
        .groupBy("cohort", months_since.alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort")
        .orderBy("cohort", "months_since_signup")
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since_signup",
            F.col("cohort_size").cast("bigint"),
            F.col("active_customers").cast("bigint"),
        )
    )


def revenue_by_customer_state(tables: ShopTables) -> DataFrame:
    """Completed revenue and distinct orders per buyer's home state and shipping state.

    Rows where the two differ show orders shipped away from home (gifts, offices, moves).
    Only known customers count; null states form their own groups. Highest revenue first.
    """
    sales = completed_order_sales(tables).join(_customers(tables, F.col("state").alias("home_state")), "customer_id")
    return (
        sales.groupBy("home_state", "ship_state")
        .agg(F.sum("order_revenue").alias("revenue_exact"), F.countDistinct("order_id").alias("orders_count"))
        .orderBy(F.desc_nulls_last("revenue_exact"), F.asc("home_state"), F.asc("ship_state"))
        .select("home_state", "ship_state", money("revenue_exact").alias("revenue"), F.col("orders_count").cast("bigint"))
    )


def repeat_interval(tables: ShopTables) -> DataFrame:
    """Days between consecutive completed order days, per buyer with at least two such days.

    Orders are first reduced to distinct (customer, order day) pairs, so the per-customer
    window below holds at most one row per calendar day of the data, however many orders a
    reseller places. ``mean_gap_days`` is (last - first) / (order days - 1), exact to cents;
    ``median_gap_days`` is the median gap (the mean of the two middle gaps for an even count).
    """
    days = completed_orders(tables.distinct().shop_orders).select("customer_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", days_between(F.col("order_date"), previous))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.median("gap").alias("median_gap"),
    )
    return per_customer.where(F.col("order_days") >= 2).select(
        "customer_id",
        F.col("order_days").cast("bigint"),
        "first_order_date",
        "last_order_date",
        rounded_quotient(days_between(F.col("last_order_date"), F.col("first_order_date")), F.col("order_days") - 1).alias("mean_gap_days"),
        F.col("median_gap").cast("decimal(38,1)").alias("median_gap_days"),
    )


def cohort_revenue(tables: ShopTables) -> DataFrame:
    """Completed revenue per signup-month cohort and months since signup, and per cohort customer.

    The revenue counterpart of :func:`cohort_retention`: sales are summed per (customer, order
    month) before meeting the cohorts, so the join sees one row per customer and active month.
    ``revenue_per_customer`` divides by the whole cohort, buyers or not.
    """
    t = tables.distinct()
    cohorts = t.customers.where(F.col("signup_date").isNotNull()).select("customer_id", month_start("signup_date").alias("cohort")).distinct()
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = completed_order_sales(t).groupBy("customer_id", month_start("order_date").alias("active_month")).agg(F.sum("order_revenue").alias("revenue"))

    def month_index(c):
        return F.year(c) * 12 + F.month(c)

    months_since = (month_index(F.col("active_month")) - month_index(F.col("cohort"))).cast("int")
    return (
        cohorts.join(monthly, "customer_id")
        .groupBy("cohort", months_since.alias("months_since_signup"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(sizes, "cohort")
        .orderBy("cohort", "months_since_signup")
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since_signup",
            F.col("cohort_size").cast("bigint"),
            money("revenue").alias("revenue"),
            rounded_quotient(F.col("revenue"), F.col("cohort_size")).alias("revenue_per_customer"),
        )
    )
