"""Reports added on top of the core set: RFM scores."""

from __future__ import annotations

from collections import Counter

from salescope import jobs


def test_rfm_scores_are_monotone_quintiles(spark, data_dir):
    rows = jobs.rfm_scores(spark, str(data_dir / "sf0.01")).collect()
    assert rows and all(r.rfm_cell == f"{r.r_score}{r.f_score}{r.m_score}" for r in rows if r.m_score is not None)
    for score in ("r_score", "f_score", "m_score"):
        assert {getattr(r, score) for r in rows} <= {1, 2, 3, 4, 5, None}
    by_recency = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_recency, by_recency[1:]))
    priced = sorted((r for r in rows if r.monetary is not None), key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(priced, priced[1:]))
    by_frequency = sorted(rows, key=lambda r: r.frequency)
    assert all(a.f_score <= b.f_score for a, b in zip(by_frequency, by_frequency[1:]))
    # Monetary values are nearly all distinct, so each quintile holds about a fifth of the buyers.
    shares = Counter(r.m_score for r in priced)
    assert all(abs(shares[k] / len(priced) - 0.2) <= 0.02 for k in range(1, 6))


def test_rfm_segments_cover_every_buyer(spark, data_dir):
    path = str(data_dir / "sf0.01")
    segments = jobs.rfm_segments(spark, path).collect()
    scores = jobs.rfm_scores(spark, path).collect()
    assert sum(r.customers for r in segments) == len(scores)
    assert sum(r.revenue for r in segments if r.revenue is not None) == sum(r.monetary for r in scores if r.monetary is not None)
    assert {r.segment for r in segments} <= {"Champions", "Loyal", "New", "Promising", "At risk", "Lost", "Needs attention"}
    champions = sum(1 for r in scores if r.r_score >= 4 and r.f_score >= 4 and r.m_score is not None and r.m_score >= 4)
    assert {r.segment: r.customers for r in segments}.get("Champions", 0) == champions


def brute_force_migration(data_dir, folder):
    """Quarter-end RFM segments and their migrations, recomputed with pandas row by row."""
    import math

    import pandas as pd

    path = data_dir / folder
    orders = pd.read_parquet(path / "shop_orders.parquet").drop_duplicates()
    items = pd.read_parquet(path / "order_items.parquet").drop_duplicates()
    completed = orders[orders.order_status == "Completed"]
    items = items.assign(rev=[None if pd.isna(q) or p is None else int(q) * p for q, p in zip(items.quantity, items.unit_price)])
    per_order = items.groupby("order_id").rev.apply(lambda s: sum(s.dropna()) if s.notna().any() else None).rename("rev").reset_index()
    sales = completed.merge(per_order, on="order_id")
    sales["quarter"] = pd.to_datetime(sales.order_date).dt.to_period("Q")
    per_q = {}
    for (c, q), g in sales.groupby(["customer_id", "quarter"]):
        revs = [r for r in g.rev if r is not None and not pd.isna(r)]
        per_q[(c, q)] = (sum(revs) if revs else None, g.order_id.nunique(), max(g.order_date))
    last_q = sales.quarter.max()
    snaps = {}
    for c in sales.customer_id.unique():
        quarters = sorted(q for cc, q in per_q if cc == c)
        q, money, freq, last = quarters[0], None, 0, None
        while q <= last_q:
            if (c, q) in per_q:
                rev, n, d = per_q[(c, q)]
                freq += n
                last = d if last is None else max(last, d)
                money = rev if money is None else (money if rev is None else money + rev)
            end = q.end_time.date()
            snaps[(c, q)] = ((end - last).days, freq, money)
            q += 1
    segments = {}
    for q in sorted({q for _, q in snaps}):
        rows = {c: v for (c, qq), v in snaps.items() if qq == q}

        def bounds(values):
            values = sorted(v for v in values if v is not None)
            return [values[max(0, math.ceil(p * len(values)) - 1)] for p in (0.2, 0.4, 0.6, 0.8)]

        rb, fb, mb = (bounds([v[i] for v in rows.values()]) for i in range(3))
        for c, (r, f, m) in rows.items():
            rs, fs = 5 - sum(r > b for b in rb), 1 + sum(f > b for b in fb)
            ms = None if m is None else 1 + sum(m > b for b in mb)
            if ms is not None and rs >= 4 and fs >= 4 and ms >= 4:
                name = "Champions"
            elif fs >= 4:
                name = "Loyal"
            elif rs == 5 and fs == 1:
                name = "New"
            elif rs >= 4 and fs <= 2:
                name = "Promising"
            elif rs <= 2 and fs >= 3:
                name = "At risk"
            elif rs == 1 and fs <= 2:
                name = "Lost"
            else:
                name = "Needs attention"
            segments[(c, q)] = name
    moves = Counter()
    for (c, q), name in segments.items():
        if (c, q + 1) in segments:
            moves[(str(q).replace("Q", "-Q"), str(q + 1).replace("Q", "-Q"), name, segments[(c, q + 1)])] += 1
    return moves


def test_segment_migration_matches_brute_force(spark, data_dir):
    got = {(r.quarter, r.next_quarter, r.from_segment, r.to_segment): r.customers for r in jobs.segment_migration(spark, str(data_dir / "sf0.01")).collect()}
    assert got == dict(brute_force_migration(data_dir, "sf0.01"))


def test_rfm_scores_match_exact_quintiles(spark, data_dir):
    import math

    path = str(data_dir / "odd")
    rows = jobs.customer_rfm(spark, path).collect()

    def bounds(values):
        values = sorted(v for v in values if v is not None)
        return [values[max(0, math.ceil(p * len(values)) - 1)] for p in (0.2, 0.4, 0.6, 0.8)]

    rb, fb, mb = bounds([r.recency_days for r in rows]), bounds([r.frequency for r in rows]), bounds([r.monetary for r in rows])
    expected = {
        r.customer_id: (
            5 - sum(r.recency_days > b for b in rb),
            1 + sum(r.frequency > b for b in fb),
            None if r.monetary is None else 1 + sum(r.monetary > b for b in mb),
        )
        for r in rows
    }
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in jobs.rfm_scores(spark, path).collect()}
    assert got == expected


def test_campaign_lift_matches_brute_force(spark, data_dir):
    from datetime import timedelta
    from decimal import Decimal

    import pandas as pd

    path = data_dir / "odd"
    labels = {r.customer_id: r.test_group for r in jobs.assign_test_group(spark, str(path)).collect()}
    orders = pd.read_parquet(path / "shop_orders.parquet").drop_duplicates()
    items = pd.read_parquet(path / "order_items.parquet").drop_duplicates()
    as_of = orders.order_date.max()
    start = as_of - timedelta(days=89)
    lines = orders[orders.order_status == "Completed"].merge(items, on="order_id")
    totals = {g: {"before": Decimal(0), "after": Decimal(0), "buyers_before": set(), "buyers_after": set()} for g in "ABC"}
    for row in lines.itertuples():
        if row.customer_id not in labels:
            continue
        if start - timedelta(days=90) <= row.order_date < start:
            window = "before"
        elif start <= row.order_date < start + timedelta(days=90):
            window = "after"
        else:
            continue
        group = totals[labels[row.customer_id]]
        group["buyers_" + window].add(row.customer_id)
        if not pd.isna(row.quantity) and row.unit_price is not None:
            group[window] += int(row.quantity) * row.unit_price
    got = {r.test_group: r for r in jobs.campaign_lift(spark, str(path)).collect()}
    for g, t in totals.items():
        assert got[g].customers == sum(1 for v in labels.values() if v == g)
        assert (got[g].buyers_before, got[g].buyers_after) == (len(t["buyers_before"]), len(t["buyers_after"]))
        assert (got[g].revenue_before, got[g].revenue_after) == (t["before"], t["after"])


def test_campaign_lift_by_segment_matches_brute_force(spark, data_dir):
    import math
    from datetime import timedelta
    from decimal import Decimal

    import pandas as pd

    path = data_dir / "sf0.01"
    labels = {r.customer_id: r.test_group for r in jobs.assign_test_group(spark, str(path)).collect()}
    customers = pd.read_parquet(path / "customers.parquet").drop_duplicates()
    orders = pd.read_parquet(path / "shop_orders.parquet").drop_duplicates()
    items = pd.read_parquet(path / "order_items.parquet").drop_duplicates()
    start = orders.order_date.max() - timedelta(days=89)
    lines = orders[orders.order_status == "Completed"].merge(items, on="order_id")
    change = {}
    for row in lines.itertuples():
        if pd.isna(row.quantity) or row.unit_price is None:
            continue
        value = int(row.quantity) * row.unit_price
        if start - timedelta(days=90) <= row.order_date < start:
            change[row.customer_id] = change.get(row.customer_id, Decimal(0)) - value
        elif start <= row.order_date < start + timedelta(days=90):
            change[row.customer_id] = change.get(row.customer_id, Decimal(0)) + value
    groups = {}
    for row in customers[["customer_id", "segment"]].drop_duplicates().itertuples():
        key = (None if pd.isna(row.segment) else row.segment, labels[row.customer_id])
        groups.setdefault(key, []).append(change.get(row.customer_id, Decimal(0)))
    got = {(r.segment, r.test_group): r for r in jobs.campaign_lift_by_segment(spark, str(path)).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        n = len(values)
        mean = sum(values) / n
        assert got[key].customers == n
        assert got[key].mean_change == mean.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        if n > 1:
            sd = math.sqrt(sum((float(v) - float(mean)) ** 2 for v in values) / (n - 1))
            assert abs(got[key].ci95_low - (float(mean) - 1.96 * sd / math.sqrt(n))) <= 0.011
            assert abs(got[key].ci95_high - (float(mean) + 1.96 * sd / math.sqrt(n))) <= 0.011
