"""Streamed reports equal the batch reports after every row arrives, across a stop and restart."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from salescope.model import SCHEMAS
from salescope.plans.orders import order_status_mix
from salescope.plans.revenue import monthly_revenue
from salescope.sources.tables import read_shop_tables
from salescope.streaming import monthly_revenue_result, start_monthly_revenue, start_status_mix, status_mix_result, stream_table


def write_chunks(df, folder: str, start: int, parts: int) -> None:
    """Write ``df`` as ``parts`` separate files named so they sort after earlier chunks."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=start)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk-{start + i:03d}")


def test_status_mix_survives_restart_and_drops_repeats_seen_before_the_stop(spark, data_dir, scratch):
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(str(data_dir / "odd" / "shop_orders.parquet"))
    first, second = orders.randomSplit([0.5, 0.5], seed=3)
    incoming, checkpoint, output = f"{scratch}/in", f"{scratch}/cp", f"{scratch}/out"
    write_chunks(first, incoming, 0, 2)
    start_status_mix(stream_table(spark, f"{incoming}/*/*.parquet", "shop_orders", files_per_trigger=1), checkpoint, output).awaitTermination()
    # The second half arrives after a stop, together with copies of rows already counted.
    write_chunks(second.unionByName(first.limit(200)), incoming, 10, 2)
    start_status_mix(stream_table(spark, f"{incoming}/*/*.parquet", "shop_orders", files_per_trigger=1), checkpoint, output).awaitTermination()
    expected = [tuple(r) for r in order_status_mix(read_shop_tables(spark, str(data_dir / "odd"))).collect()]
    assert sorted(map(tuple, status_mix_result(spark, output).collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("compact_every", [100, 2])
def test_monthly_revenue_survives_restart_with_lines_before_their_orders(spark, data_dir, scratch, compact_every):
    path = str(data_dir / "odd")
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{path}/shop_orders.parquet")
    items = spark.read.schema(SCHEMAS["order_items"]).parquet(f"{path}/order_items.parquet")
    o1, o2 = orders.randomSplit([0.6, 0.4], seed=5)
    i1, i2 = items.randomSplit([0.3, 0.7], seed=6)
    o_in, i_in, checkpoint, output = f"{scratch}/orders", f"{scratch}/items", f"{scratch}/cp", f"{scratch}/out"

    def run():
        start_monthly_revenue(
            stream_table(spark, f"{o_in}/*/*.parquet", "shop_orders", files_per_trigger=1),
            stream_table(spark, f"{i_in}/*/*.parquet", "order_items", files_per_trigger=1),
            checkpoint,
            output,
            compact_every=compact_every,
        ).awaitTermination()

    write_chunks(o1, o_in, 0, 2)
    write_chunks(i2, i_in, 0, 3)
    run()
    # After the restart: the remaining orders, the early lines, and repeats of rows seen before.
    write_chunks(o2.unionByName(o1.limit(300)), o_in, 10, 2)
    write_chunks(i1.unionByName(i2.limit(300)), i_in, 10, 2)
    run()
    expected = [tuple(r) for r in monthly_revenue(read_shop_tables(spark, path)).collect()]
    assert [tuple(r) for r in monthly_revenue_result(spark, output).collect()] == expected
    if compact_every == 2:
        last = max(Path(output).glob("compact-*"), key=lambda folder: int(folder.name.partition("-")[2]))
        batches = {path.name for path in last.glob("pairs/*/batch_id=*")}
        assert len(batches) <= 3, "all earlier batches became one"


def test_a_batch_writes_few_files_and_later_lines_add_to_their_order(spark, scratch):
    orders = [(n, n % 7, date(2024, 1 + n % 12, 5), "Completed", "TX") for n in range(240)]
    items = [(n, n, 1, 2, Decimal("1.50")) for n in range(240)]
    run = lambda: start_monthly_revenue(*(stream_table(spark, f"{scratch}/{name}/*", name) for name in ("shop_orders", "order_items")), f"{scratch}/cp", f"{scratch}/out").awaitTermination()
    add = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{scratch}/{name}")
    add("shop_orders", orders)
    add("order_items", items)
    run()
    assert len(list(Path(scratch).glob("out/pairs/*/*/*.parquet"))) <= 12 + 8, "not one file per task and month"
    add("order_items", [items[0], (999, 0, 1, 1, Decimal("4.00")), (1000, 12, 1, 1, None)])
    run()
    result = [tuple(row) for row in monthly_revenue_result(spark, f"{scratch}/out").collect()]
    assert result == [("2024-01", Decimal("64.00"), 20)] + [(f"2024-{month:02d}", Decimal("60.00"), 20) for month in range(2, 13)]
