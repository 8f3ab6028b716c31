"""Quality rules: statistics of whole texts, fixed limits, and an isolation forest over the statistics.

Junk differs from prose in how its statistics combine, so few random splits set it apart: the
mean path length over many random trees is short. The share of clean labelled documents that may
be turned away sets the path length below which a document is rejected. Every labelled document counts:
each tree draws its rows from all of them, and all of them settle its depths and the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import durable, labelled_documents, texts_of
from salescope.operators.sampling import assign_surrogate_keys

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
UPPER, DIGITS, SPACES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\t\n\v\f\r "
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_distinct_words", "n_lines", "n_upper", "n_digits", "n_punctuation"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, n, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            n += start + 3 - max(start, end)
            end = start + 3
    return n


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` and ``MORE_COUNTS`` of one text; null counts as empty. Words lie between ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, without = data.split(), lambda signs: len(data) - len(data.translate(None, signs))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), len(set(words)), len(lines), without(UPPER), without(DIGITS), without(PUNCTUATION))


def _counts(texts: pa.Array) -> np.ndarray:
    return np.array([text_counts(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS + MORE_COUNTS))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch["doc_id"], *map(pa.array, _counts(batch["text"]).T)], ["doc_id", *COUNTS, *MORE_COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document with its counts (``COUNTS``, ``MORE_COUNTS``) over the whole text."""
    return texts_of(docs).mapInArrow(_counted, "doc_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS + MORE_COUNTS))


def ratios(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: the counts (columns as in ``COUNTS`` and ``MORE_COUNTS``) relative to words, lines or characters."""
    words, chars, symbols, dup_lines, repeats, distinct, lines, upper, digits, punctuation = np.maximum(counts, 0).astype(float).T
    per_word, per_line, per_char = np.maximum(words, 1), np.maximum(lines, 1), np.maximum(chars, 1)
    return np.column_stack([chars / per_word, symbols / per_word, dup_lines / per_line, repeats / per_word, np.log1p(words) * (1 - distinct / per_word), upper / per_char, digits / per_char, punctuation / per_word])


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Random trees as arrays: inner nodes have a column and a split value, leaves the depth they stand for."""

    column: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    rows: int

    @classmethod
    def fit(cls, data: np.ndarray, trees: int = 200, rows: int = 256, seed: int = 7) -> IsolationForest:
        """Each tree draws its rows from ``data``."""
        draw, rows = np.random.default_rng(seed), min(rows, len(data))
        return cls.grow([data[draw.choice(len(data), rows, replace=False)] for _ in range(trees)], rows, seed)

    @classmethod
    def grow(cls, samples: list[np.ndarray], rows: int, seed: int = 7) -> IsolationForest:
        """One tree for each of ``samples``, which have about ``rows`` rows each."""
        draw, trees = np.random.default_rng(seed), len(samples)
        limit = int(np.ceil(np.log2(max(rows, 2))))
        size = 2 ** (limit + 1)
        column, value, child, depth = np.zeros((trees, size), np.int64), np.full((trees, size), np.inf), np.zeros((trees, size), np.int64), np.zeros((trees, size))
        for tree, sample in enumerate(samples):
            free, waiting = 1, [(0, sample, 0)]
            while waiting:
                node, own, level = waiting.pop()
                splits = np.flatnonzero(own.max(0) > own.min(0)) if len(own) else []
                if level == limit or not len(splits):
                    depth[tree, node], child[tree, node] = level + _mean_path(len(own)), node
                    continue
                by = draw.choice(splits)
                at = draw.uniform(own[:, by].min(), own[:, by].max())
                column[tree, node], value[tree, node], child[tree, node] = by, at, free
                right = own[:, by] > at
                waiting += [(free, own[~right], level + 1), (free + 1, own[right], level + 1)]
                free += 2
        return cls(column, value, child, depth, rows)

    def leaves(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of every row."""
        each = np.arange(len(data))
        for column, value, child in zip(self.column, self.value, self.child):
            node = np.zeros(len(data), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = child[node] + (data[each, column[node]] > value[node])
            yield node

    def settle(self, held: np.ndarray) -> IsolationForest:
        """The same trees, with leaves as deep as their share of all rows tells; ``held`` has the rows of each tree's leaves."""
        depth = np.zeros_like(self.depth)
        for tree, child in enumerate(self.child):
            waiting = [(0, 0)]
            while waiting:
                node, level = waiting.pop()
                if child[node] == node:
                    depth[tree, node] = level + _mean_path(self.rows * held[tree, node] / max(held[tree].sum(), 1))
                else:
                    waiting += [(child[node], level + 1), (child[node] + 1, level + 1)]
        return replace(self, depth=depth)

    def anomaly(self, data: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the mean path, the higher."""
        total = np.zeros(len(data))
        for depth, leaf in zip(self.depth, self.leaves(data)):
            total += depth[leaf]
        return 2 ** (-total / len(self.column) / max(float(_mean_path(self.rows)), 1e-9))


def fit_forest(counts: np.ndarray, good: np.ndarray, max_good_rejected: float = 0.005, junk_share: float = 0.05) -> tuple[IsolationForest, float] | None:
    """A forest and the anomaly above which a document is rejected, from rows in memory; None without enough clean rows.

    One half of the clean rows grows the trees, with what junk there is, thinned to ``junk_share`` so that it stays
    rare; on the other half the threshold is set.
    """
    data, half = ratios(counts), np.arange(len(good)) % 2 == 0
    clean, junk = np.flatnonzero(half & good), np.concatenate([np.flatnonzero(half & ~good), np.flatnonzero(~half & ~good)])
    held = ~half & good
    if len(clean) < 20 or held.sum() < 20:
        return None
    forest = IsolationForest.fit(data[np.concatenate([clean, junk[: max(1, int(junk_share * len(clean)))]])])
    return forest, float(np.quantile(forest.anomaly(data[held]), 1 - max_good_rejected))


def _numbers(batch: pa.RecordBatch, names: list[str] = COUNTS + MORE_COUNTS) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in names])


def fit_forest_to_table(counted: DataFrame, labels: DataFrame, max_good_rejected: float = 0.005, junk_share: float = 0.05, trees: int = 200, rows: int = 256) -> tuple[IsolationForest, float] | None:
    """As :func:`fit_forest`, from every document of ``counted`` that ``labels`` covers, however many there are.

    Each tree draws about ``rows`` of all documents it may learn from, which is what isolates junk. How deep its leaves are
    follows from all of these, and the threshold from all clean documents that were held back.
    """
    known = durable(counted.join(labelled_documents(labels, "quality"), "doc_id").where("n_words >= 50").dropDuplicates(["doc_id"]).withColumns({"clean": F.col("label") == 1, "held": F.pmod("draw", F.lit(2)) == 1}))
    clean, junk, held = known.agg(F.expr("count_if(clean AND NOT held)"), F.expr("count_if(NOT clean)"), F.expr("count_if(clean AND held)")).first()
    if clean < 20 or held < 20:
        return None
    thinned = min(1.0, max(1.0, junk_share * clean) / max(junk, 1))
    learned, rows = known.where("NOT (clean AND held)"), min(rows, clean)
    share = F.when(F.col("clean"), 1.0).otherwise(thinned) * rows / (clean + thinned * junk)
    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.pmod(F.xxhash64(tree, "draw"), F.lit(1 << 40)) < share * (1 << 40))
    # About ``trees`` times ``rows`` rows, whatever the size of the table.
    sample = np.array(learned.select(F.explode(drawn).alias("tree"), "doc_id", *COUNTS, *MORE_COUNTS).orderBy("tree", "doc_id").collect(), np.int64).reshape(-1, 2 + len(COUNTS + MORE_COUNTS))
    forest = IsolationForest.grow([ratios(sample[sample[:, 0] == tree, 2:]) for tree in range(trees)], rows)
    size = forest.depth.shape[1]

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, trees * size), np.int64)
        for batch in batches:
            good = batch["clean"].to_numpy(zero_copy_only=False).astype(bool)
            for tree, leaf in enumerate(forest.leaves(ratios(_numbers(batch)))):
                for kind, own in enumerate((leaf[good], leaf[~good])):
                    found[kind, tree * size : (tree + 1) * size] += np.bincount(own, minlength=size)
        places = np.flatnonzero(found.any(0))
        yield pa.record_batch([pa.array(places), *map(pa.array, found[:, places])], ["place", "clean", "junk"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(forest.anomaly(ratios(_numbers(batch))))], ["doc_id", "anomaly"])

    leaves = np.zeros(trees * size)
    for place, good, bad in learned.mapInArrow(count_leaves, "place bigint, clean bigint, junk bigint").groupBy("place").agg(F.sum("clean"), F.sum("junk")).collect():
        leaves[place] = good + thinned * bad
    forest = forest.settle(leaves.reshape(trees, size))
    below, part = divmod((held - 1) * (1 - max_good_rejected), 1)
    ranked = assign_surrogate_keys(known.where("clean AND held").mapInArrow(score, "doc_id bigint, anomaly double"), ["anomaly", "doc_id"], "place")
    around = [row["anomaly"] for row in ranked.where(F.col("place").isin(int(below) + 1, int(below) + 2)).orderBy("place").collect()]
    return forest, float(around[0] + part * (around[-1] - around[0]))


def _judge(counts: np.ndarray, fitted: tuple[IsolationForest, float] | None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Whether the base rules fail, the anomaly if there is a forest, and whether a text is kept."""
    failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
    anomaly = fitted[0].anomaly(ratios(counts)) if fitted else None
    return failed, anomaly, ~failed & (anomaly <= fitted[1]) if fitted else ~failed


def keep_good_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text ``quality_verdicts`` keeps, with all columns; ids may be null or repeated."""
    fitted = fit_forest_to_table(text_statistics(docs), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(_counts(batch["text"]), fitted)[2]))

    return docs.mapInArrow(keep, docs.schema)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated 3-word windows.
    The forest is fitted on all documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers; without usable labels only the base rules decide and ``anomaly``
    is null. Null and empty texts have no words, so they fail. Repeated rows stay repeated.
    """
    counted = durable(text_statistics(docs))
    fitted = fit_forest_to_table(counted, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, anomaly, kept = _judge(_numbers(batch), fitted)
            scores = pa.array(anomaly) if fitted else pa.nulls(len(failed), pa.float64())
            yield pa.record_batch([*[batch[name] for name in ["doc_id", *COUNTS]], pa.array(failed), scores, pa.array(kept)], ["doc_id", *COUNTS, "base_failed", "anomaly", "kept"])

    return counted.mapInArrow(judge, "doc_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS) + ", base_failed boolean, anomaly double, kept boolean")
