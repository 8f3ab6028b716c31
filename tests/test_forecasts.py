"""The purchase forecast against what followed, and buyer sketches against exact counts."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salescope.plans.buyer_sketches import buyers_in_any_period, store_buyer_sketches
from salescope.plans.forecasts import purchase_forecast
from salescope.sources.tables import scan_table
from tests.conftest import d


@pytest.fixture(scope="module")
def shop_orders(spark, data_dir):
    return scan_table(spark, str(data_dir / "sf0.01"), "shop_orders")


def share_in_order(scored, column):
    """The share of pairs of a buyer and a non-buyer in which the buyer ranks higher; ties count half."""
    rows = scored.toPandas()
    ranks, buyers = rows[column].rank(), rows["bought"] == 1
    return (ranks[buyers].sum() - buyers.sum() * (buyers.sum() + 1) / 2) / (buyers.sum() * (~buyers).sum())


def test_forecast_beats_the_last_order_and_reads_nothing_later(spark, shop_orders):
    as_of = shop_orders.agg(F.max("order_date")).first()[0] - timedelta(days=90)
    forecast = purchase_forecast(shop_orders, as_of)
    completed = shop_orders.where("order_status = 'Completed'")
    later = completed.where(F.col("order_date") > F.lit(as_of)).select("customer_id", F.lit(1).alias("bought")).distinct()
    last = completed.where(F.col("order_date") <= F.lit(as_of)).groupBy("customer_id").agg(F.datediff(F.max("order_date"), F.lit(d("2018-01-01"))).alias("last"))
    judged = last.join(forecast, "customer_id", "left").join(later, "customer_id", "left").fillna(0, ["bought"])
    assert judged.where("score IS NULL OR score < 0 OR score > 1").isEmpty() and judged.count() == forecast.count()
    assert share_in_order(judged, "score") > share_in_order(judged, "last") + 0.02
    # Orders after the date are dropped or made up: no score moves.
    changed = shop_orders.where(F.col("order_date") <= F.lit(as_of)).unionByName(shop_orders.limit(50).withColumn("order_date", F.lit(as_of + timedelta(days=3))))
    scores = lambda df: {row.customer_id: pytest.approx(row.score, abs=1e-9) for row in df.collect()}
    assert scores(purchase_forecast(changed, as_of)) == {row.customer_id: row.score for row in forecast.collect()}


def test_forecast_without_lessons(spark, shop_orders):
    first = shop_orders.agg(F.min("order_date")).first()[0]
    assert {row.score for row in purchase_forecast(shop_orders, first + timedelta(days=5)).collect()} <= {0.0}
    assert purchase_forecast(shop_orders, first - timedelta(days=1)).isEmpty()


def test_buyers_of_every_range(spark, shop_orders, scratch):
    store_buyer_sketches(shop_orders, scratch)
    months = shop_orders.where("order_status = 'Completed'").select(F.date_format("order_date", "yyyy-MM").alias("month"), "customer_id").distinct().toPandas()
    found = {(row.from_month, row.to_month): row.buyers_estimate for row in buyers_in_any_period(spark, scratch).collect()}
    names = sorted(months["month"].unique())
    assert found.keys() == {(a, b) for a in names for b in names if a <= b}
    for (first, last), estimate in list(found.items())[::97]:
        exact = months[(months["month"] >= first) & (months["month"] <= last)]["customer_id"].nunique()
        assert abs(estimate - exact) <= max(1, 0.02 * exact)
    files = lambda: {path: path.stat().st_mtime_ns for path in Path(scratch).rglob("*.parquet")}
    before = files()
    store_buyer_sketches(shop_orders.where("order_date >= '2024-03-01' AND order_date < '2024-04-01'"), scratch)
    changed = before.items() ^ files().items()
    assert changed and all("month=2024-03-01" in str(path) for path, _ in changed)
