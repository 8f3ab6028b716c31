"""Customer segmentation: RFM scores and named segments, their quarterly migration, campaign groups.

Scores come from quintile boundaries computed with Spark's mergeable quantile sketch, so no
task sorts all customers; per-customer windows hold at most one row per quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import days_between, quarter_label, quarter_start
from salescope.functions.money import MONEY, money, percent, rounded_quotient
from salescope.model import ShopTables
from salescope.operators.facts import as_of_date, completed_order_sales
from salescope.operators.sampling import assign_weighted_label
from salescope.plans.customers import rfm_rows
from salescope.session import checkpoint_root


def rfm_scores(tables: ShopTables, accuracy: int = 10000) -> DataFrame:
    """Quintile scores 1 to 5 for recency, frequency and monetary value of each buying customer.

    Builds on :func:`~salescope.plans.customers.customer_rfm`. The quintile boundaries (20th to 80th percentile of each
    measure over all buyers) come from one distributed pass of Spark's mergeable quantile
    sketch; only those twelve numbers reach the Spark driver, and scoring is then a narrow
    projection, so no task ever sorts all customers. A score is 1 plus the number of
    boundaries the value exceeds; recency is reversed so that recent buyers score 5. The measures are
    computed once, into the shared checkpoint folder, for boundaries and scores alike.
    ``rfm_cell`` concatenates the three digits (e.g. ``545``). A null monetary value scores null.
    """
    checkpoint_root(tables.categories.sparkSession)
    rfm = rfm_rows(tables).checkpoint(eager=True)
    cuts = [0.2, 0.4, 0.6, 0.8]
    measures = {"recency_days": "r", "frequency": "f", "monetary": "m"}
    bounds = rfm.agg(*[F.percentile_approx(col, cuts, accuracy).alias(key) for col, key in measures.items()]).first()

    def exceeded(col: str, key: str) -> Column:
        values = [b for b in (bounds[key] or []) if b is not None]
        count = sum((F.when(F.col(col) > F.lit(b), 1).otherwise(0) for b in values), F.lit(0))
        return F.when(F.col(col).isNotNull(), count)

    r = (F.lit(5) - exceeded("recency_days", "r")).cast("int")
    f = (F.lit(1) + exceeded("frequency", "f")).cast("int")
    m = (F.lit(1) + exceeded("monetary", "m")).cast("int")
    return rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
    ).withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


# Named customer segments from RFM scores, checked in this order; the first rule that holds names
# the segment, and buyers matching none "need attention".
RFM_SEGMENT_RULES: list[tuple[str, str]] = [
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal", "f_score >= 4"),
    ("New", "r_score = 5 AND f_score = 1"),
    ("Promising", "r_score >= 4 AND f_score <= 2"),
    ("At risk", "r_score <= 2 AND f_score >= 3"),
    ("Lost", "r_score = 1 AND f_score <= 2"),
]


def rfm_segments(tables: ShopTables, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Buyers per named RFM segment with their revenue and its share of all buyers' revenue.

    Segments come from :func:`rfm_scores` through ``rules`` (first match wins, default
    :data:`RFM_SEGMENT_RULES`); the share is computed over the grouped rows, one per segment.
    """
    segment = _segment_expression(RFM_SEGMENT_RULES if rules is None else rules)
    grouped = (
        rfm_scores(tables)
        .groupBy(segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        grouped.withColumn("revenue_share_pct", percent(F.col("revenue"), total))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("segment"))
        .select("segment", F.col("customers").cast("bigint"), money("revenue").alias("revenue"), "revenue_share_pct")
    )


def _segment_expression(rules: list[tuple[str, str]]) -> Column:
    segment = None
    for name, condition in rules:
        segment = F.when(F.expr(condition), F.lit(name)) if segment is None else segment.when(F.expr(condition), F.lit(name))
    return F.lit("Needs attention") if segment is None else segment.otherwise(F.lit("Needs attention"))


def quarterly_rfm_segments(tables: ShopTables, accuracy: int = 10000, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each buyer's RFM segment at the end of every quarter from its first completed sale on.

    At a quarter's last day: recency is the days since the buyer's latest order so far,
    frequency the orders so far (distinct per quarter, summed), monetary the revenue so far.
    Scores use that quarter's own quintile boundaries (one sketch per quarter). A buyer has one
    row per quarter, so the cumulative window per buyer holds at most one row per quarter of
    the data, and the boundaries table one row per quarter.
    """
    sales = completed_order_sales(tables)
    per_quarter = sales.groupBy("customer_id", quarter_start("order_date").alias("quarter")).agg(
        F.sum("order_revenue").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.max("order_date").alias("last_order"),
    )
    last_quarter = per_quarter.agg(F.max("quarter")).scalar()
    first = per_quarter.groupBy("customer_id").agg(F.min("quarter").alias("first_quarter"))
    grid = first.select(
        "customer_id", F.explode(F.sequence(F.col("first_quarter"), last_quarter, F.expr("INTERVAL 3 MONTHS"))).alias("quarter")
    )
    upto = Window.partitionBy("customer_id").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    snapshots = (
        grid.join(per_quarter, ["customer_id", "quarter"], "left")
        .withColumn("quarter_end", F.date_sub(F.add_months(F.col("quarter"), 3), 1))
        .select(
            "customer_id",
            "quarter",
            days_between(F.col("quarter_end"), F.max("last_order").over(upto)).alias("recency_days"),
            F.sum(F.coalesce(F.col("orders"), F.lit(0))).over(upto).alias("frequency"),
            F.sum("revenue").over(upto).alias("monetary"),
        )
    )
    cuts = [0.2, 0.4, 0.6, 0.8]
    bounds = snapshots.groupBy("quarter").agg(
        F.percentile_approx("recency_days", cuts, accuracy).alias("r_bounds"),
        F.percentile_approx("frequency", cuts, accuracy).alias("f_bounds"),
        F.percentile_approx("monetary", cuts, accuracy).alias("m_bounds"),
    )

    def exceeded(col: str, boundaries: str) -> Column:
        return F.when(F.col(col).isNotNull(), F.size(F.filter(F.col(boundaries), lambda b: F.col(col) > b)))

    scored = snapshots.join(bounds, "quarter").select(
        "customer_id",
        "quarter",
        (F.lit(5) - exceeded("recency_days", "r_bounds")).alias("r_score"),
        (F.lit(1) + exceeded("frequency", "f_bounds")).alias("f_score"),
        (F.lit(1) + exceeded("monetary", "m_bounds")).alias("m_score"),
    )
    return scored.select("customer_id", "quarter", _segment_expression(RFM_SEGMENT_RULES if rules is None else rules).alias("segment"))


def segment_migration(tables: ShopTables) -> DataFrame:
    """Buyers moving from each RFM segment to each segment between consecutive quarter ends.

    Shows whether campaigns turn at-risk buyers back into loyal ones. Every buyer with a
    snapshot at one quarter end also has one at the next, so each quarter's rows total its buyers.
    """
    # A buyer's snapshots are consecutive quarters, so the next row of its window is the next quarter.
    following = Window.partitionBy("customer_id").orderBy("quarter")
    return (
        quarterly_rfm_segments(tables)
        .select(
            "quarter",
            F.add_months(F.col("quarter"), 3).alias("next_quarter"),
            F.col("segment").alias("from_segment"),
            F.lead("segment").over(following).alias("to_segment"),
        )
        .where(F.col("to_segment").isNotNull())
        .groupBy("quarter", "next_quarter", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy("quarter", "from_segment", "to_segment")
        .select(
            quarter_label("quarter").alias("quarter"),
            quarter_label("next_quarter").alias("next_quarter"),
            "from_segment",
            "to_segment",
            "customers",
        )
    )


CAMPAIGN_GROUPS: dict[str, int] = {"A": 60, "B": 20, "C": 20}


def campaign_lift(
    tables: ShopTables,
    campaign_date: str | None = None,
    days: int = 90,
    weights: dict[str, int] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Completed revenue per campaign test group in the ``days`` before and from ``campaign_date``.

    Customers get their group from :func:`~salescope.operators.sampling.assign_weighted_label`
    (the same labels as the test-group job for the same weights and seed). Without a date, the
    last ``days`` days up to the as-of date are compared with the ``days`` before them. Sales are
    summed per (customer, window) before meeting the labels, so a reseller account is one row per
    window. ``change_pct`` compares revenue per group member after with before.
    """
    t = tables.distinct()
    ids = t.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    groups = assign_weighted_label(ids, "customer_id", CAMPAIGN_GROUPS if weights is None else weights, seed=seed, name="test_group")
    sizes = groups.groupBy("test_group").agg(F.count(F.lit(1)).alias("customers"))
    start = F.to_date(F.lit(campaign_date)) if campaign_date else F.date_add(as_of_date(tables.shop_orders), 1 - days)
    date = F.col("order_date")
    window = F.when((date >= F.date_sub(start, days)) & (date < start), F.lit("before")).when((date >= start) & (date < F.date_add(start, days)), F.lit("after"))
    per_customer = (
        completed_order_sales(t)
        .withColumn("window", window)
        .where(F.col("window").isNotNull())
        .groupBy("customer_id", "window")
        .agg(F.sum("order_revenue").alias("revenue"))
    )
    by_group = (
        per_customer.join(groups, "customer_id")
        .groupBy("test_group")
        .agg(
            F.count(F.when(F.col("window") == "before", 1)).alias("buyers_before"),
            F.count(F.when(F.col("window") == "after", 1)).alias("buyers_after"),
            F.sum(F.when(F.col("window") == "before", F.col("revenue"))).alias("revenue_before"),
            F.sum(F.when(F.col("window") == "after", F.col("revenue"))).alias("revenue_after"),
        )
    )
    zero = F.lit(0).cast(MONEY)
    before = F.coalesce(F.col("revenue_before"), zero)
    after = F.coalesce(F.col("revenue_after"), zero)
    return (
        sizes.join(by_group, "test_group", "left")
        .orderBy("test_group")
        .select(
            "test_group",
            F.col("customers").cast("bigint"),
            F.coalesce(F.col("buyers_before"), F.lit(0)).cast("bigint").alias("buyers_before"),
            F.coalesce(F.col("buyers_after"), F.lit(0)).cast("bigint").alias("buyers_after"),
            money(before).alias("revenue_before"),
            money(after).alias("revenue_after"),
            percent(after - before, before).alias("change_pct"),
        )
    )


def campaign_lift_by_segment(
    tables: ShopTables,
    campaign_date: str | None = None,
    days: int = 90,
    weights: dict[str, int] | None = None,
    seed: int = 42,
) -> DataFrame:
    """Per customer segment and test group: the mean change in revenue per customer, with a 95% interval.

    Windows and groups as :func:`campaign_lift`. Each member's change is its revenue after minus
    before (zero for members who bought in neither window). The mean is exact to cents; the
    interval is mean +/- 1.96 standard errors from the members' sums and sums of squares, so the
    work is a plain aggregation whatever the group size. Null bounds for groups of one member.
    """
    t = tables.distinct()
    ids = t.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    groups = assign_weighted_label(ids, "customer_id", CAMPAIGN_GROUPS if weights is None else weights, seed=seed, name="test_group")
    segments = t.customers.select("customer_id", "segment").distinct()
    start = F.to_date(F.lit(campaign_date)) if campaign_date else F.date_add(as_of_date(tables.shop_orders), 1 - days)
    date = F.col("order_date")
    before = (date >= F.date_sub(start, days)) & (date < start)
    after = (date >= start) & (date < F.date_add(start, days))
    changes = (
        completed_order_sales(t)
        .where(before | after)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(before, F.col("order_revenue"))).alias("revenue_before"),
            F.sum(F.when(after, F.col("order_revenue"))).alias("revenue_after"),
        )
    )
    zero = F.lit(0).cast(MONEY)
    members = (
        groups.join(segments, "customer_id")
        .join(changes, "customer_id", "left")
        .withColumn("change", F.coalesce(F.col("revenue_after"), zero) - F.coalesce(F.col("revenue_before"), zero))
    )
    n, total = F.col("customers"), F.col("total_change")
    mean_double = total.cast("double") / n
    half_width = F.lit(1.96) * F.sqrt(F.col("variance") / n)
    return (
        members.groupBy("segment", "test_group")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.coalesce(F.col("revenue_before"), zero)).alias("revenue_before"),
            F.sum(F.coalesce(F.col("revenue_after"), zero)).alias("revenue_after"),
            F.sum("change").alias("total_change"),
            F.var_samp(F.col("change").cast("double")).alias("variance"),
        )
        .orderBy("segment", "test_group")
        .select(
            "segment",
            "test_group",
            F.col("customers").cast("bigint"),
            money("revenue_before").alias("revenue_before"),
            money("revenue_after").alias("revenue_after"),
            rounded_quotient(total, n).alias("mean_change"),
            F.when(n > 1, F.round(mean_double - half_width, 2)).alias("ci95_low"),
            F.when(n > 1, F.round(mean_double + half_width, 2)).alias("ci95_high"),
        )
    )
