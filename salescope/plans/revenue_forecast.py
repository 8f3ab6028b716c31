"""Each category's revenue in the coming year, from its share, the seasons and the growth of all sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import month_label
from salescope.model import ShopTables
from salescope.operators.facts import orders_until
from salescope.plans.products import category_revenue_by_month

#: How much a category's share in each of the last years counts, the latest first.
SHARE_WEIGHTS = (0.5, 0.3, 0.2)
#: Seasons are the mean of up to this many last years.
SEASON_YEARS = 4


def revenue_forecast(tables: ShopTables, first_month: date) -> DataFrame:
    """Expected revenue of each category in each of the twelve months from ``first_month`` (its first day) on: ``category_name``, ``month``, ``revenue_forecast``.

    The revenue of the last twelve months, grown as it grew from the year before, is shared out over categories by their shares in
    the last three years and over months by their shares of the last four. Single categories are too noisy for a trend
    of their own. Orders from ``first_month`` on are never read. With under two years of sales no growth is assumed.

    The sales are summed up per category and month first; all else works on those few rows.
    """
    start = F.lit(first_month)
    sales = category_revenue_by_month(orders_until(tables, first_month - timedelta(days=1))[0])
    back = F.months_between(start, F.to_date("month", "yyyy-MM")).cast("int") - 1
    sales = sales.select("category_name", F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"), F.floor(back / 12).alias("year"), (11 - back % 12).alias("place"), (back + 1).alias("age"))
    years = sales.groupBy("year").agg(F.sum("revenue").alias("total"), F.max("age").alias("age"))
    # The oldest year counts only if its sales cover all of it; the last one always does.
    whole = years.where(((F.col("age") == 12 * (F.col("year") + 1)) | (F.col("year") == 0)) & (F.col("total") > 0)).select("year", "total")
    total = lambda year: F.max(F.when(F.col("year") == year, F.col("total")))
    expected = whole.agg((total(0) * F.coalesce(total(0) / total(1), F.lit(1.0))).alias("expected")).select(F.coalesce("expected", F.lit(0.0))).scalar()

    by_year = sales.join(whole, "year")
    weight = F.element_at(F.array(*map(F.lit, SHARE_WEIGHTS)), (F.col("year") + 1).cast("int"))
    weights = whole.where(F.col("year") < len(SHARE_WEIGHTS)).agg(F.sum(weight)).scalar()
    shares = by_year.where(F.col("year") < len(SHARE_WEIGHTS)).groupBy("category_name").agg((F.sum(F.col("revenue") / F.col("total") * weight)).alias("part"))
    n_years = whole.where(F.col("year") < SEASON_YEARS).agg(F.count(F.lit(1))).scalar()
    seasons = by_year.where(F.col("year") < SEASON_YEARS).groupBy("place").agg(F.sum(F.col("revenue") / F.col("total")).alias("season"))

    months = sales.select("category_name").distinct().select("category_name", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("place"))
    placed = months.join(shares, "category_name", "left").join(seasons, "place", "left")
    forecast = expected * F.coalesce(F.col("part") / weights, F.lit(0.0)) * F.coalesce(F.col("season") / n_years, F.lit(0.0))
    return placed.select("category_name", month_label(F.add_months(start, F.col("place"))).alias("month"), F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("revenue_forecast"))
