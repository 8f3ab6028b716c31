"""Blocks of candidate pairs in large buckets of near copies."""

from __future__ import annotations

from itertools import combinations

from salescope.llm.near import _blocks


def test_blocks_hold_every_open_pair_and_few_rows(spark):
    # Bucket 1: 400 classes, all of one component but the last; bucket 2: three components; bucket 3 is connected.
    component = {(1, i): 0 if i < 399 else i for i in range(400)} | {(2, i): i % 3 for i in range(70)} | {(3, i): 5 for i in range(30)}
    keys = {key: n for n, key in enumerate(component)}
    sizes = {1: 400, 2: 70, 3: 30}
    members = spark.createDataFrame([(band, keys[band, i], sizes[band]) for band, i in component], "band bigint, set_key bigint, members bigint")
    found = spark.createDataFrame([(keys[key], 1000 * key[0] + own) for key, own in component.items()], "set_key bigint, component bigint")
    rows = _blocks(members, found, size=20).collect()

    assert {row["band"] for row in rows} == {1, 2}
    assert sum(row["band"] == 1 for row in rows) <= 400 + 20
    blocks: dict[tuple, list] = {}
    for row in rows:
        blocks.setdefault((row["band"], row["asking"], row["asked"]), []).append(row)
    compared = {frozenset((a["set_key"], b["set_key"])) for block in blocks.values() for a in block if a["asks"] for b in block if a["component"] != b["component"]}
    open_pairs = {frozenset((keys[a], keys[b])) for a, b in combinations(component, 2) if a[0] == b[0] and component[a] != component[b]}
    assert compared == open_pairs
