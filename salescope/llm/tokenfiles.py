"""Token files: a corpus as compressed token ids, in the order of document ids.

A token file folder holds Parquet parts. Each row is a slice of consecutive documents: their ids,
their lengths in tokens, and their token ids as one stream cut into blocks of ``BLOCK_IDS``. Blocks are
coded on their own, each with the CRC-32 of its ids, so a damaged one is noticed and costs no other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.idcoder import BLOCK_IDS, decode_blocks, encode_blocks
from salescope.llm.tables import durable, texts_of
from salescope.llm.wordids import Vocabulary, byte_level, split_words, tokenizer_file
from salescope.llm.words import text_batches
from salescope.operators.joins import join_small

END_ID = 0
SLICE_BYTES = 1 << 23


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


_BLOCKS = pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("code", pa.binary())]))


def pack_ids(ids: np.ndarray) -> list[dict]:
    """A stream of ids as coded blocks; the last is filled up with zeros, which ``n`` leaves out."""
    rows = np.zeros((-(-len(ids) // BLOCK_IDS), BLOCK_IDS), np.int64)
    rows.reshape(-1)[: len(ids)] = ids
    counts = [min(BLOCK_IDS, len(ids) - at) for at in range(0, len(ids), BLOCK_IDS)]
    return [{"n": n, "crc32": checksum(row[:n]), "code": code} for n, row, code in zip(counts, rows, encode_blocks(rows) if len(rows) else [])]


def unpack_ids(blocks: list[dict]) -> np.ndarray:
    """The ids of coded blocks; raises on a block whose checksum doesn't fit."""
    if not blocks:
        return np.zeros(0, np.int64)
    rows = decode_blocks([block["code"] for block in blocks], BLOCK_IDS)
    for row, block in zip(rows, blocks):
        if checksum(row[: block["n"]]) != block["crc32"]:
            raise ValueError("a block of token ids is damaged")
    return np.concatenate([row[: block["n"]] for row, block in zip(rows, blocks)])


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids (unsigned 16-bit) of all texts in a row, each text closed by ``END_ID``, and how many each has."""
    words = split_words(texts)
    ids, counts, _ = vocabulary.ids_of(words.distinct)
    # Each word's ids as a piece of bytes, and one more piece for the end of a text.
    borders = np.concatenate([[0], np.cumsum(np.append(counts, 1))]) * 2
    pieces = pa.Array.from_buffers(pa.large_binary(), len(counts) + 1, [None, pa.py_buffer(borders), pa.py_buffer(np.append(ids, END_ID).astype("<u2"))])
    places = np.insert(words.places.astype(np.int64), words.bounds[1:], len(counts))
    n_ids = np.append(counts, 1)[places]
    ends = np.cumsum(n_ids)[words.bounds[1:] + np.arange(len(texts))]
    return np.frombuffer(pieces.take(pa.array(places)).buffers()[2], "<u2", int(n_ids.sum())), np.diff(ends, prepend=0)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, slice_bytes: int = SLICE_BYTES) -> None:
    """Encode every whole text, end each document with ``END_ID``, and write all ids to the new folder ``path``.

    Null texts count as empty: they have the end id alone. Rows that repeat an id stand in an order fixed by their texts, rows
    without an id before all others. Documents are sorted in ranges of ids, and each range is read as a stream and cut into slices by the
    bytes of its texts: a run of very long ones makes more slices, not larger ones.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level(vocabulary or tokenizer_file("byte_bpe_50k.json"))
        number = TaskContext.get().partitionId() << 32
        for batch in text_batches(batches, slice_bytes):
            ids, lengths = encode_texts(batch["text"], tokenizer)
            yield pa.record_batch([
                pa.array([number]), pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([pack_ids(ids)], _BLOCKS),
            ], ["slice", "doc_ids", "lengths", "blocks"])
            number += 1

    texts = texts_of(docs)
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    dealt = texts.repartitionByRange(max(1, math.ceil(size / (2 * slice_bytes))), *order).sortWithinPartitions(*order)
    packed = dealt.mapInArrow(pack, "slice bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<struct<n: int, crc32: bigint, code: binary>>")
    packed.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit), decoded from ``path``."""
    files = spark.read.parquet(path)
    # One row a slice: offsets come from the stored lengths, no id is decoded for them.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("slice", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("size"))
    starts = durable(sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths = unpack_ids(batch["blocks"][i].as_py()), np.array(batch["lengths"][i].as_py(), np.int64)
                ends = np.cumsum(lengths)
                own = [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.record_batch([pa.array(np.full(len(own), batch["slice"][i].as_py())), batch["doc_ids"][i].values, pa.array(ends - lengths), pa.array(lengths), pa.array(own, pa.binary())], ["slice", "doc_id", "offset", "n_tokens", "ids"])

    decoded = files.mapInArrow(unpack, "slice bigint, doc_id bigint, offset bigint, n_tokens bigint, ids binary")
    return join_small(decoded, starts, "slice").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
