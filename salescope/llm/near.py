"""Near-duplicate documents: SetSketch registers, banded, estimated by likelihood, verified on full sets.

A document is the set of its word shingles. Each register keeps a set's smallest hash on an
exponential scale, cut to a whole number: registers merge by maximum, and two sets agree in one
with a probability close to their similarity. Documents whose sets are equal form one class, so a group of
exact copies is one row from then on.

Classes that agree in all registers of a band share a bucket. Pairs are tested in two steps:

1. in every bucket each class is tested with one leader, the class with the most neighbours;
2. what is then still in different components in one bucket is tested in blocks, so that
   no candidate pair stays untested unless its classes are connected already.

So a large group of similar texts costs a row per text, and only its outliers are compared widely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.tables import durable, texts_of
from salescope.llm.words import SPACED_LOWER, hashed_words, join_hashes, mix, text_batches, window_hashes
from salescope.operators.joins import join_small

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
BASE = 1.02
_SCALE = 32.0  # no exponential minimum of 32-bit hashes exceeds it, so registers start at 1
_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
BLOCK = 2000
#: How far below the wanted similarity an estimate may lie: over four standard deviations.
MARGIN = 0.13


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; a shorter text is one shingle, an empty one none."""
    words, bounds = hashed_words(texts, SPACED_LOWER)
    windows = window_hashes(words, size)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            yield np.unique(windows[start : end - size + 1])
        elif end > start:
            whole = words[start : start + 1] + np.uint64(end - start)
            for i in range(start + 1, end):
                whole = join_hashes(whole, words[i : i + 1])
            yield whole
        else:
            yield words[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set: exponentially spaced, truncated minima."""
    low, short = np.full(REGISTERS, 2**32 - 1, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(low, (short[at : at + 512, None] * _FACTORS).min(0), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2**32)
    return np.maximum(np.floor(1 - np.log(smallest / _SCALE) / np.log(BASE)), 0).astype("<u2")


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets, given registers (one pair a row) and set sizes."""
    more, less = (a > b).sum(-1)[:, None], (a < b).sum(-1)[:, None]
    share_a, share_b = (size_a / (size_a + size_b))[:, None], (size_b / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = chance(share_a - share_b * grid), chance(share_b - share_a * grid)
    likelihood = more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(np.maximum(1 - above - below, 1e-9))
    return grid[0, likelihood.argmax(1)]


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the full sets are similar enough; counts, so without rounding."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


_PROFILE = "doc_id bigint, n_shingles bigint, set_key bigint, registers binary"


def _profiles(size: int, with_sets: bool):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 23):
            n, keys, registers, sets = [], [], [], []
            for shingles in shingle_sets(batch["text"], size):
                n.append(len(shingles))
                keys.append(mix(mix(shingles + np.uint64(7)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0])
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
                if with_sets:
                    sets.append(shingles.tobytes())
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(registers, pa.binary())] + [pa.array(sets, pa.binary())] * with_sets
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "registers", "shingles"][: len(columns)])

    return profile


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _links_with_leader(percent: int):
    """Pairs (``a``, ``b``) with both sides' registers and sets: those that are similar enough."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [pc.divide(pc.binary_length(batch[name]), 8).to_numpy(zero_copy_only=False) for name in ("shingles_a", "shingles_b")]
            likely = estimate_similarity(_registers(batch["registers_a"]), _registers(batch["registers_b"]), *sizes) >= percent / 100 - MARGIN if batch.num_rows else []
            found = [i for i in np.flatnonzero(likely).tolist() if _similar(*(np.frombuffer(batch[name][i].as_py(), "<u8") for name in ("shingles_a", "shingles_b")), percent)]
            yield batch.select(["a", "b"]).take(pa.array(found, pa.int64()))

    return test


def _links_in_block(percent: int):
    """Links between components within one block of a bucket: no more than connect it."""

    def test(table: pa.Table) -> pa.Table:
        keys, asks, registers = table["set_key"].to_pylist(), table["asks"].to_numpy(), _registers(table["registers"])
        sets = [np.frombuffer(own, "<u8") for own in table["shingles"].to_pylist()]
        sizes, found = np.array([len(own) for own in sets]), []
        _, component = np.unique(table["component"].to_numpy(), return_inverse=True)
        for i in np.flatnonzero(asks):
            others = np.flatnonzero(component != component[i])
            if not len(others):
                break
            likeness = estimate_similarity(registers[others], registers[i][None, :], sizes[others], sizes[i : i + 1])
            for j in others[np.argsort(-likeness, kind="stable")][: int((likeness >= percent / 100 - MARGIN).sum())]:
                if component[i] != component[j] and _similar(sets[i], sets[j], percent):
                    found.append((keys[i], keys[j]))
                    component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return test


def _blocks(members: DataFrame, found: DataFrame, size: int = BLOCK) -> DataFrame:
    """The classes to compare in each block (``band``, ``asking``, ``asked``) of the buckets that hold several components.

    All classes outside a bucket's largest component ask, and are dealt into blocks by themselves, so a bucket of very many
    near copies with few outsiders is copied once for these, not once for each of its own blocks.
    """
    placed = members.where("members > 2").join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    largest = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks_of = lambda n: F.ceil(n / size).cast("int")
    apart = placed.join(largest, "band").select(
        "band", "set_key", "component", (F.col("component") != F.col("main.component")).alias("asks"), blocks_of(F.col("n") - F.col("main.n")).alias("n_asking"), blocks_of(F.col("n")).alias("n_asked")
    )
    own = lambda blocks: F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    asked = apart.select("band", "set_key", "component", every("n_asking").alias("asking"), own("n_asked").alias("asked"), F.lit(False).alias("asks"))
    asking = apart.where("asks").select("band", "set_key", "component", own("n_asking").alias("asking"), every("n_asked").alias("asked"), "asks")
    return asked.unionByName(asking).groupBy("band", "asking", "asked", "set_key", "component").agg(F.max("asks").alias("asks"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links of similar documents reach.

    Two documents are linked if their sets of ``shingle``-word shingles have a Jaccard similarity of
    ``percent`` or more. Words lie between ASCII white space, A-Z lower-cased. A null or empty
    text has no shingles and is linked with nothing. Rows that repeat an id stay; they
    share a component only if their texts do.
    """
    profiled = durable(texts_of(docs).mapInArrow(_profiles(shingle, False), _PROFILE))
    classes = durable(profiled.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "registers")).alias("one")).select("set_key", "one.doc_id", "one.registers"))
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + 2 * ROWS * i, 2 * ROWS)) for i in range(BANDS)])
    bands = classes.select("set_key", F.explode(keys).alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = durable(bands.join(shared, "band"))
    if members.isEmpty():
        return _with_components(profiled, members.select(F.col("set_key").alias("a"), F.col("set_key").alias("b")))

    # Full sets, for classes that share a bucket only. Classes without any id are read from all rows without one.
    wanted = durable(classes.join(members.select("set_key").distinct(), "set_key").select("doc_id").distinct())
    sources = join_small(texts_of(docs), wanted, "doc_id")
    if not wanted.where("doc_id IS NULL").isEmpty():
        sources = sources.unionByName(texts_of(docs).where("doc_id IS NULL"))
    sets = durable(sources.mapInArrow(_profiles(shingle, True), _PROFILE + ", shingles binary").where("n_shingles > 0").dropDuplicates(["set_key"]).select("set_key", "registers", "shingles"))

    neighbours = members.groupBy("set_key").agg(F.sum("members").alias("neighbours"))
    leaders = members.join(neighbours, "set_key").groupBy("band").agg(F.max(F.struct("neighbours", "set_key"))["set_key"].alias("a"))
    pairs = members.join(leaders, "band").where("a != set_key").select("a", F.col("set_key").alias("b")).distinct()
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("shingles").alias(f"shingles_{name}"))
    links = durable(pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_links_with_leader(percent), "a bigint, b bigint"))
    found = connected_components(links).withColumnRenamed("node", "set_key")

    more = _blocks(members, found).join(sets, "set_key").groupBy("band", "asking", "asked").applyInArrow(_links_in_block(percent), "a bigint, b bigint")
    return _with_components(profiled, links.unionByName(more))


def _with_components(profiled: DataFrame, links: DataFrame) -> DataFrame:
    """Each document with the smallest id among the documents of its component."""
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    placed = durable(profiled.drop("registers").join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", component))
    first = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
