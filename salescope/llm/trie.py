"""The prefix trie of conversations: which of them begin alike, how far, and what a cache of their beginnings would save.

A conversation is the sequence of its turns, each a 64-bit hash of role and text. Spark deals the sequences, in their order,
into shards of bounded size. Within a shard they are rows of padded matrices: numpy sorts the rows, changes from one row to
the next, accumulated over the columns, mark where nodes start, and ``reduceat`` sums up every depth.

All that a node reports is a sum over its rows, given how far each row agrees with the rows beside it. Nodes that reach
over the border of a shard therefore come out in parts, which Spark adds up; there are at most as many as one path a border.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.tables import durable
from salescope.llm.wordids import ranges
from salescope.llm.words import mix
from salescope.operators.joins import join_small

SHARD_TURNS = 1 << 18
#: Columns of a matrix; longer conversations go on in further matrices that hold only them.
_COLUMNS = 16
_PADDING = np.iinfo(np.int64).min
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_FOUND = f"{_NODE}, node bigint, parent bigint, shard int, ends string"


class _Sequences:
    """Rows of turn ids of uneven length, looked at through padded matrices."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.ids, self.starts, self.lengths = np.append(ids, _PADDING), starts, lengths

    def matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        places = column + np.arange(_COLUMNS)
        inside = places < self.lengths[rows, None]
        return self.ids[np.where(inside, self.starts[rows, None] + places, -1)]

    def sorted_rows(self, rows: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """``rows`` in the order of their ids, the shorter first where one begins another, then by ``ties``."""
        order = rows[np.argsort(ties[rows], kind="stable")]
        for column in range(int(self.lengths[rows].max(initial=0)) // _COLUMNS * _COLUMNS, -1, -_COLUMNS):
            is_longer = self.lengths[order] > column
            longer = order[is_longer]
            order = np.concatenate([order[~is_longer], longer[np.lexsort(self.matrix(longer, column).T[::-1])]])
        return order

    def common(self, order: np.ndarray) -> np.ndarray:
        """With how many turns each row but the last begins like the next one."""
        pairs, column, same = np.arange(len(order) - 1), 0, np.zeros(max(len(order) - 1, 0), np.int64)
        shorter = np.minimum(self.lengths[order[:-1]], self.lengths[order[1:]])
        while len(pairs):
            changed = self.matrix(order[pairs], column) != self.matrix(order[pairs + 1], column)
            same[pairs] += _COLUMNS - np.logical_or.accumulate(changed, 1).sum(1)
            column += _COLUMNS
            pairs = pairs[(same[pairs] == column) & (shorter[pairs] > column)]
        return np.minimum(same, shorter)


def _prefix_keys(ids: np.ndarray) -> np.ndarray:
    """A hash of every beginning of a sequence, the empty one first."""
    powers = np.cumprod(np.full(len(ids), 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.astype(np.uint64)) * powers)]) + np.arange(len(ids) + 1).astype(np.uint64)).view(np.int64)


def shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard. ``side`` is 0 for its rows, -1 for the row before them and 1 for the one after."""
    side, conv = table["side"].to_numpy(), table["conv_id"].to_numpy()
    ids, words = table["ids"].combine_chunks(), table["words"].combine_chunks()
    counts = ids.value_lengths().to_numpy().astype(np.int64)
    sequences, n_words = _Sequences(ids.flatten().to_numpy(), np.cumsum(counts) - counts, counts), words.flatten().to_numpy()
    order = sequences.sorted_rows(np.flatnonzero(side == 0), conv)
    common = sequences.common(np.concatenate([np.flatnonzero(side < 0), order, np.flatnonzero(side > 0)]))
    # Agreement with the row before and after; -1 at the ends of the whole table, where even the root starts or ends.
    before = common[: len(order)] if (side < 0).any() else np.concatenate([[-1], common[: len(order) - 1]])
    after = np.concatenate([before[1:], common[-1:] if (side > 0).any() else [-1]])
    conv, lengths = conv[order], sequences.lengths[order]
    sums = np.concatenate([[0], np.cumsum(n_words)])
    first = sequences.starts[order]

    # One element for each row and depth, depth by depth.
    rows, depth = np.repeat(np.arange(len(order)), lengths + 1), ranges(np.zeros(len(order), np.int64), lengths + 1)
    by_depth = np.argsort(depth, kind="stable")
    rows, depth = rows[by_depth], depth[by_depth]
    starts = np.flatnonzero((depth > before[rows]) | (rows == 0))
    total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
    repeated = np.where(before[rows] >= depth, sums[first[rows] + np.maximum(before[rows], 0)] - sums[first[rows] + np.maximum(depth - 1, 0)], 0)
    node_depth, top, bottom = depth[starts], rows[starts], rows[np.append(starts[1:], len(rows)) - 1]
    n_convs, smallest = total(np.ones(len(rows))), np.minimum.reduceat(conv[rows], starts)
    # Each node's parent: the node one depth up that holds its first row.
    node_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
    place = np.zeros(len(rows), np.int64)
    place[by_depth] = node_of
    row_starts = np.cumsum(lengths + 1) - lengths - 1
    parent = place[row_starts[top] + np.maximum(node_depth - 1, 0)]

    keys, part = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
    for row, reach in ((0, before[0]), (len(order) - 1, after[-1])):
        path = _prefix_keys(sequences.ids[first[row] : first[row] + lengths[row]])[: reach + 1]
        nodes = place[row_starts[row] : row_starts[row] + len(path)]
        keys[nodes], part[nodes] = path, True
    ends = _ends(conv, lengths, top, bottom, node_depth)
    empty = hashlib.sha256().hexdigest()
    up_known = (node_depth > 0) & ~part[parent]
    columns = {
        "conv_id": smallest, "depth": node_depth, "parent_conv_id": pa.array(smallest[parent], mask=~up_known), "n_convs": n_convs,
        "n_children": total((lengths[rows] > depth) & (before[rows] <= depth)), "n_leaves": total(after[rows] < lengths[rows]), "saved_tokens": total(repeated),
        "ends_sha256": pa.array([None if p else hashlib.sha256(e.encode()).hexdigest() if e else empty for p, e in zip(part, ends)], pa.string()),
        "node": pa.array(keys, mask=~part), "parent": pa.array(keys[parent], mask=(node_depth == 0) | up_known),
        "shard": pa.array(np.full(len(starts), table["shard"][0].as_py()), pa.int32()), "ends": pa.array([e if p else None for p, e in zip(part, ends)], pa.string()),
    }
    return pa.table(columns)


def _ends(conv: np.ndarray, lengths: np.ndarray, top: np.ndarray, bottom: np.ndarray, depth: np.ndarray) -> list[str]:
    """For each node the conversations that end there, in decimal, joined by commas. They are its first rows."""
    # Lengths never shrink within rows that begin alike, so the rows that end at a node are those up to the last of its depth.
    done = np.cumsum(np.concatenate([[1], (np.diff(lengths) != 0)])) if len(lengths) else lengths
    run_ends = np.searchsorted(done, done[top], "right")
    names = conv.astype(str).tolist()
    return [",".join(names[a : min(b, z + 1)]) if lengths[a] == d else "" for a, b, z, d in zip(top.tolist(), run_ends.tolist(), bottom.tolist(), depth.tolist())]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ``ends``, parts in a row: they are read as a stream, however many there are."""
    node, digest, filled = None, None, False
    for batch in batches:
        done = []
        for own, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if own != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest, filled = own, hashlib.sha256(), False
            digest.update(((","if filled and text else "") + text).encode())
            filled |= bool(text)
        yield pa.record_batch([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "digest"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "digest"])


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow one another by ``turn``, null first, ties by a hash; null roles and texts count as empty. ``ids`` may name
    conversations (``conv_id``) that have no turn. Rows without a ``conv_id`` are left out, repeated rows are turns of their own.
    A node's columns: ``conv_id``, the smallest of the conversations that begin so; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, nodes without children in its subtree; ``saved_tokens``, the words
    that needn't be read again if each beginning in its subtree is read once; ``ends_sha256``, a digest of the conversations that end there.
    """
    text = F.coalesce("text", F.lit(""))
    turn_id = F.greatest(F.xxhash64(F.coalesce("role", F.lit("")), text), F.lit(int(_PADDING) + 1))
    read = turns.select("conv_id", F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words")).alias("at"))
    if ids is not None:
        read = read.unionByName(ids.select("conv_id", F.lit(None).cast(read.schema["at"].dataType).alias("at")))
    lists = read.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list("at")).alias("at"))
    rows = durable(lists.select("conv_id", F.col("at.id").alias("ids"), F.col("at.words").alias("words")))
    size = rows.agg(F.sum(F.size("ids") + 1).alias("size")).first()["size"] or 0
    shards = durable(rows.repartitionByRange(max(1, math.ceil(size / shard_turns)), "ids", "conv_id").select("*", F.spark_partition_id().alias("shard")))
    # One row a shard: its first and last sequences, which the shards beside it get to see.
    beside = shards.groupBy("shard").agg(F.min(F.struct("ids", "conv_id", "words")).alias("first"), F.max(F.struct("ids", "conv_id", "words")).alias("last"))
    in_order = Window.orderBy("shard")
    beside = beside.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    neighbours = beside.select("shard", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("row")), F.struct(F.lit(1).alias("side"), F.col("after").alias("row")))).alias("at")).where("at.row IS NOT NULL")
    dealt = shards.withColumn("side", F.lit(0)).unionByName(neighbours.select("at.row.conv_id", "at.row.ids", "at.row.words", "shard", "at.side"))
    found = durable(dealt.groupBy("shard").applyInArrow(shard_nodes, _FOUND))

    parts = found.where(F.col("node").isNotNull())
    digests = parts.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(_digests, "node bigint, digest string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = parts.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), F.first("parent_conv_id", True).alias("parent_conv_id"), *sums)
    whole = durable(whole.join(digests.withColumnRenamed("digest", "ends_sha256"), "node"))
    names = [field.split()[0] for field in _NODE.split(", ")]
    nodes = found.where(F.col("node").isNull()).select(*names, "parent").unionByName(whole.select(*names, "parent"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("_up"))
    return join_small(nodes, parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_up")).select(*names)
