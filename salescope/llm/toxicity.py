"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each text is the set of its words, word pairs and pairs with one word between them, hashed to
``BITS`` bits. Every coordinate has its own learning rate, and the L1 penalty keeps all but the
telling ones at exactly zero, so the weights are few and travel to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import labelled_sample, texts_of
from salescope.llm.words import ALPHANUMERIC_LOWER, hashed_words, join_hashes, text_batches

BITS = 20


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text (by its place) that each belongs to; a feature may repeat."""
    words, bounds = hashed_words(texts, ALPHANUMERIC_LOWER)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    shift, features, owners = np.uint64(64 - BITS), [words >> np.uint64(64 - BITS)], [owner]
    for gap in (1, 2):
        if len(words) > gap:
            same = owner[gap:] == owner[:-gap]
            features.append(join_hashes(words[:-gap] + np.uint64(gap), words[gap:])[same] >> shift)
            owners.append(owner[gap:][same])
    return np.concatenate(features).astype(np.int64), np.concatenate(owners)


def fit_ftrl(rows: list[tuple[np.ndarray, int]], alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, epochs: int = 8) -> tuple[np.ndarray, np.ndarray, float]:
    """Coordinates with a weight, their weights, and the bias (which has no L1 penalty), from (features, 0 or 1) rows, shuffled repeatably for each epoch.

    With ``l1`` not below ``epochs``, a feature that only one text has never gets a weight.
    """
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    penalty = np.full(2**BITS + 1, l1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) > penalty[at], (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0)

    for epoch in range(epochs):
        for row in np.random.default_rng(epoch).permutation(len(rows)):
            features, label = rows[row]
            at = np.append(features, 2**BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return used, w[used], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 16384) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights from at most ``sample_rows`` documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    Executors turn the texts into features; one task then learns from that bounded sample, in a
    fixed order. Without labelled rows every weight is 0 and every score 0.5.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            features, owners = text_features(batch["text"])
            order = np.argsort(owners, kind="stable")
            cuts = np.searchsorted(owners[order], np.arange(1, batch.num_rows))
            own = [np.unique(x).astype("<u4").tobytes() for x in np.split(features[order], cuts)]
            yield pa.record_batch([batch["doc_id"], batch["label"], batch["draw"], pa.array(own, pa.binary())], ["doc_id", "label", "draw", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((draw, doc_id, features, label) for batch in batches for doc_id, label, draw, features in zip(*(column.to_pylist() for column in batch.columns)))
        used, weights, bias = fit_ftrl([(np.frombuffer(features, "<u4").astype(np.int64), label) for _, _, features, label in rows])
        yield pa.record_batch([pa.array([*used.tolist(), 2**BITS], pa.int64()), pa.array([*weights.tolist(), bias], pa.float64())], ["feature", "weight"])

    known = labelled_sample(labels, "toxic", sample_rows)  # bounded by the parameter, so it may be broadcast
    featured = texts_of(docs).join(F.broadcast(known), "doc_id").mapInArrow(featurize, "doc_id bigint, label int, draw bigint, features binary")
    model = featured.repartition(1).mapInArrow(learn, "feature bigint, weight double").toPandas().sort_values("feature")
    if model.empty:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    return model["feature"].to_numpy()[:-1], model["weight"].to_numpy()[:-1], float(model["weight"].iloc[-1])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every whole text; null counts as empty, which gets the bias alone."""
    used, weights, bias = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(2**BITS)
        dense[used] = weights
        for batch in text_batches(batches):
            features, owners = text_features(batch["text"])
            telling = dense[features] != 0
            both = np.unique(owners[telling] << BITS | features[telling])  # a feature counts once a text
            sums = np.bincount(both >> BITS, dense[both & (2**BITS - 1)], batch.num_rows) + bias
            yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(score, "doc_id bigint, score double")
