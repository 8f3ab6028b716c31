"""Documents dealt into slices that follow one another in the order of their ids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import texts_of

SLICE_BYTES = 1 << 24


def id_slices(docs: DataFrame, with_next: bool = False, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``slice``, ``doc_id``, ``text`` and ``extra``: slices of about ``slice_bytes`` of text, ascending by id.

    With ``with_next`` each slice also gets the documents that its last one is followed by, marked
    ``extra``: those of the next slice's first id, and for the last slice those of the very first.
    Only one id a slice comes to the driver. Rows without an id stand before all others.
    """
    texts = texts_of(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    n = max(1, math.ceil(size / slice_bytes))
    cuts = texts.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.0], max(10_000, 10 * n)).alias("cuts")).first()
    # The cuts are ids that occur, so each is the first id of its slice.
    firsts = np.unique([cuts["first"] or 0, *((cuts["cuts"] or []) if n > 1 else [])]).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            own = np.searchsorted(firsts, ids, "right") - 1
            yield pa.record_batch([pa.array(own, pa.int64()), *batch.columns, pa.array(np.zeros(len(ids), bool))], ["slice", "doc_id", "text", "extra"])
            leading = np.flatnonzero(firsts[own] == ids) if with_next else []
            if len(leading):
                yield pa.record_batch([pa.array((own[leading] - 1) % len(firsts), pa.int64()), *batch.take(pa.array(leading)).columns, pa.array(np.ones(len(leading), bool))], ["slice", "doc_id", "text", "extra"])

    return texts.mapInArrow(deal, "slice bigint, doc_id bigint, text string, extra boolean")


def sorted_rows(table: pa.Table) -> pa.Table:
    """A slice's rows by id, ties by text, the ``extra`` ones last."""
    return table.sort_by([("extra", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])


def original_ids(ids: np.ndarray | pa.ChunkedArray) -> pa.Array:
    """Ids as they were before rows without one were placed."""
    ids = np.asarray(ids, np.int64)
    return pa.array(ids, mask=ids == -(2**63))
