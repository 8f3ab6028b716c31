"""Numbering, labels and samples: exact where exact, repeatable, and independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.functions.dates import quarter_label
from salescope.operators.facts import completed_order_sales
from salescope.operators.prepare import flatten_catalog, number_by_signup
from salescope.operators.sampling import assign_surrogate_keys, assign_weighted_label, sample_per_group, weighted_sample
from salescope.plans import customers as customer_reports
from salescope.sources.tables import read_shop_tables, scan_table


def test_surrogate_keys_are_gap_free_and_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    numbered = assign_surrogate_keys(df, ["k"], "seq").collect()
    assert sorted(r.seq for r in numbered) == list(range(1, 5001))
    assert all(r.seq == r.k + 1 for r in numbered)


def test_numbering_by_signup_does_not_depend_on_partitioning(spark, data_dir):
    customers = scan_table(spark, str(data_dir / "odd"), "customers")
    first = {tuple(r) for r in number_by_signup(customers).collect()}
    second = {tuple(r) for r in number_by_signup(customers.repartition(7, "email")).collect()}
    assert first == second
    distinct_rows = customers.dropDuplicates().count()
    assert sorted(seq for seq, _, _ in first) == list(range(1, distinct_rows + 1))


def test_weighted_labels_are_repeatable_and_keep_their_weights(spark, data_dir):
    ids = scan_table(spark, str(data_dir / "sf0.1"), "customers").select("customer_id").distinct()
    weights = {"A": 60, "B": 20, "C": 20}
    labels = {r.customer_id: r.label for r in assign_weighted_label(ids, "customer_id", weights, seed=42).collect()}
    again = {r.customer_id: r.label for r in assign_weighted_label(ids.repartition(5), "customer_id", weights, seed=42).collect()}
    assert labels == again
    assert len(labels) >= 10000
    shares = Counter(labels.values())
    for label, weight in weights.items():
        assert abs(100 * shares[label] / len(labels) - weight) <= 2
    other_seed = {r.customer_id: r.label for r in assign_weighted_label(ids, "customer_id", weights, seed=7).collect()}
    assert other_seed != labels


def test_test_groups_give_one_label_per_customer(spark, data_dir):
    rows = jobs.assign_test_group(spark, str(data_dir / "odd")).collect()
    assert len(rows) == len({r.customer_id for r in rows})
    assert {r.test_group for r in rows} <= {"A", "B", "C"}


def test_weighted_sample_follows_the_weights(spark, data_dir):
    tables = read_shop_tables(spark, str(data_dir / "sf0.01"))
    weights = customer_reports.completed_order_counts(tables).select("customer_id", F.col("n").alias("weight"))
    n = 1000
    draws = weighted_sample(weights, "customer_id", "weight", n=n, seed=42).collect()
    assert sorted(r.draw_id for r in draws) == list(range(1, n + 1))
    w = {r.customer_id: r.weight for r in weights.collect()}
    total = sum(w.values())
    assert all(w[r.customer_id] > 0 for r in draws)
    # Any set of customers: the heaviest one, and customers with one completed order.
    for members in ({max(w, key=w.get)}, {c for c, x in w.items() if x == 1}):
        p = sum(w[c] for c in members) / total
        share = sum(1 for r in draws if r.customer_id in members) / n
        assert abs(share - p) <= 4.5 * math.sqrt(p * (1 - p) / n)
    again = weighted_sample(weights.repartition(3), "customer_id", "weight", n=n, seed=42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, draws))


def test_weighted_sample_of_no_weight_is_empty(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "customer_id bigint, weight bigint")
    assert weighted_sample(df, "customer_id", "weight", n=10).count() == 0


def test_sample_per_group_takes_min_k_and_is_repeatable(spark):
    # Group 0 holds a third of all rows, the rest are small.
    df = spark.range(0, 3000).select(F.when(F.col("id") < 1000, 0).otherwise(F.col("id") % 400 + 1).alias("g"), F.col("id").alias("k"))
    picked = sample_per_group(df, "g", "k", k=3, seed=42).collect()
    sizes = Counter(r.g for r in df.collect())
    got = Counter(r.g for r in picked)
    assert got == Counter({g: min(3, n) for g, n in sizes.items()})
    again = sample_per_group(df.repartition(11), "g", "k", k=3, seed=42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, picked))


def test_sample_orders_per_customer_counts(spark, data_dir):
    path = str(data_dir / "odd")
    picked = jobs.sample_orders_per_customer(spark, path).collect()
    completed = scan_table(spark, path, "shop_orders").where("order_status = 'Completed'").select("customer_id", "order_id").distinct().collect()
    per_customer = Counter(r.customer_id for r in completed)
    assert Counter(r.customer_id for r in picked) == Counter({c: min(3, n) for c, n in per_customer.items()})
    assert {(r.customer_id, r.order_id) for r in picked} <= {(r.customer_id, r.order_id) for r in completed}


def test_flatten_catalog_numbers_names_and_positions(spark):
    catalog = spark.createDataFrame(
        [("Tools ", ["Saw", "Hammer"]), ("Garden", ["Rake"]), ("Empty", []), ("tools", ["Ä-Drill", "x", "y"])],
        "category_name string, products array<string>",
    )
    got = [tuple(r) for r in flatten_catalog(catalog).orderBy("category_id", "position").collect()]
    assert got == [
        (2, "Garden", 1, "Rake"),
        (3, "Tools ", 1, "Saw"),
        (3, "Tools ", 2, "Hammer"),
        (4, "tools", 1, "Ä-Drill"),
        (4, "tools", 2, "x"),
        (4, "tools", 3, "y"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_buyers_within_five_percent(spark, data_dir, folder):
    path = str(data_dir / folder)
    approx = {r.month: r.buyers_estimate for r in jobs.approx_buyers_by_month(spark, path).collect()}
    exact = {r.month: r.buyers for r in jobs.distinct_buyers_by_month(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    path = str(data_dir / "sf0.01")
    got = {r.quarter: r for r in jobs.approx_order_value_quantiles(spark, path).collect()}
    tables = read_shop_tables(spark, path)
    sales = completed_order_sales(tables)
    values = sales.groupBy("order_id").agg(F.sum("order_revenue").alias("v")).where("v is not null")
    quarters = sales.select("order_id", quarter_label("order_date").alias("quarter")).distinct()
    per_quarter = {}
    for r in quarters.join(values, "order_id").collect():
        per_quarter.setdefault(r.quarter, []).append(r.v)
    assert got.keys() == per_quarter.keys()
    for quarter, vals in per_quarter.items():
        vals.sort()
        n = len(vals)
        for q, value in ((0.5, got[quarter].median_value), (0.9, got[quarter].p90_value)):
            assert value in vals
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_flatten_catalog_accepts_a_map_of_categories(spark):
    catalog = spark.createDataFrame([({"Tools": ["Saw", "Hammer"], "Garden": ["Rake"]},)], "products map<string, array<string>>")
    got = [tuple(r) for r in flatten_catalog(catalog).orderBy("category_id", "position").collect()]
    assert got == [(1, "Garden", 1, "Rake"), (2, "Tools", 1, "Saw"), (2, "Tools", 2, "Hammer")]
