"""Substring dedup: words inside passages that also stand elsewhere are removed.

Only some positions are hashed at first: those whose place in the text, modulo a period, lies in a
difference cover. For any two places one shift below the period moves both onto such positions, so
two equal windows always share an anchor there. Windows around anchors that occur twice are then
hashed in full, which extends the anchor to the whole passage.

Documents are dealt into slices of bounded size. A slice names each hash once, so a passage that
stands in every document gives one row a slice, not one a document. The text is shuffled once: every
step reads that same exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.tables import texts_of
from salescope.llm.words import SPACED, hashed_words, window_hashes, window_starts

#: Perfect difference sets: every shift below the period is a difference of two members. Period: members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
SLICE_BYTES = 1 << 24


def _period(window: int) -> int:
    """The longest period that leaves anchors of two fifths of the window at least."""
    return max(p for p in COVERS if window - p + 1 >= 0.4 * window)


class _Slice:
    """The words of some texts as hashes, with their anchors and windows."""

    def __init__(self, texts: pa.ChunkedArray, window: int):
        self.window, self.period = window, _period(window)
        self.words, self.bounds = hashed_words(texts.cast(pa.large_string()).combine_chunks(), SPACED)
        self.whole = window_starts(self.bounds, window)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the words at cover positions, each with the words up to the anchor's length."""
        length = self.window - self.period + 1
        place = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        chosen = np.flatnonzero(np.isin(np.arange(self.period), COVERS[self.period])[place % self.period] & window_starts(self.bounds, length))
        return chosen, window_hashes(self.words, length)[chosen]

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the whole windows among ``starts``, a mask over all words."""
        chosen = np.flatnonzero(starts & self.whole)
        return chosen, window_hashes(self.words, self.window)[chosen]


def _twice(hashes: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once here, or also in another slice."""
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return (times > 1)[which] | np.isin(hashes, elsewhere)


def _spread(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """True from ``before`` places ahead of each start to ``after`` places behind it, exclusive."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(starts - before, 0), 1)
    np.add.at(change, np.minimum(starts + after, size), -1)
    return np.cumsum(change[:-1]) > 0


def _keys(table: pa.Table) -> np.ndarray:
    return table["key"].to_numpy().view(np.uint64) if table.num_rows else np.zeros(0, np.uint64)


def _rows(table: pa.Table, hashes: np.ndarray) -> pa.Table:
    keys = np.unique(hashes).view(np.int64)
    return pa.table({"slice": pa.array(np.full(len(keys), table["slice"][0].as_py() if table.num_rows else 0), pa.int64()), "key": keys})


def _in_other_slices(keys: DataFrame) -> DataFrame:
    """The (slice, key) rows whose key several slices name."""
    return keys.withColumn("slices", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("slices > 1").select("slice", "key")


def drop_repeated_passages(docs: DataFrame, window: int = 35, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one blank.

    A word goes if any ``window`` consecutive words of its document that hold it also stand
    elsewhere, in the same document or another. All copies go, none is spared, and windows are
    judged on the texts as given. Words lie between ASCII white space. Null texts have no words;
    repeated rows count as documents of their own.
    """
    texts = texts_of(docs)
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    n_slices = max(1, math.ceil(size / slice_bytes))
    sliced = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(n_slices)))

    def anchors(table: pa.Table) -> pa.Table:
        return _rows(table, _Slice(table["text"], window).anchors()[1])

    def candidates(table: pa.Table, shared: pa.Table) -> pa.Table:
        own = _Slice(table["text"], window)
        places, hashes = own.anchors()
        around = _spread(places[_twice(hashes, _keys(shared))], own.period - 1, 1, len(own.words))
        return _rows(table, own.windows(around)[1])

    def remove(table: pa.Table, shared: pa.Table) -> pa.Table:
        own = _Slice(table["text"], window)
        places, hashes = own.windows(own.whole)
        gone = _spread(places[_twice(hashes, _keys(shared))], 0, window, len(own.words))
        removed, kept = np.zeros(table.num_rows, np.int64), []
        for i, text in enumerate(table["text"]):
            words, drop = (text.as_py() or "").encode("utf-8", "surrogatepass").split(), gone[own.bounds[i] : own.bounds[i + 1]]
            removed[i] = drop.sum()
            kept.append(b" ".join([word for word, out in zip(words, drop.tolist()) if not out] if removed[i] else words))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(own.bounds), "n_removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    key = "slice bigint, key bigint"
    shared_anchors = _in_other_slices(sliced.groupBy("slice").applyInArrow(anchors, key))
    found = sliced.groupBy("slice").cogroup(shared_anchors.groupBy("slice")).applyInArrow(candidates, key)
    return sliced.groupBy("slice").cogroup(_in_other_slices(found).groupBy("slice")).applyInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
