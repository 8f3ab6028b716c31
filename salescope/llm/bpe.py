"""Byte-level BPE by a local rank file: texts to token ids, and ids back to bytes.

Long texts are encoded in chunks cut where the split pattern always has a border (after a
letter or digit that a blank or line feed follows), so the ids equal those of the whole text
while the library never sees more than a bounded piece, blank-free runs excepted.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.tables import texts_of

#: Contractions, then words, numbers and other signs with one blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
_SAFE = re.compile(r"\w(?=[ \n])")


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names; it has to lie there on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """The encoding of a rank file: lines of a token's bytes in base64 and its rank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters whose ids, one after another, are those of the whole."""
    at = 0
    while len(text) - at > size and (border := _SAFE.search(text, at + size)):
        yield text[at : border.end()]
        at = border.end()
    yield text[at:] if at else text


def encode_text(encoding, text: str) -> np.ndarray:
    return np.concatenate([encoding.encode_to_numpy(chunk) for chunk in safe_chunks(text)]).astype("<u4")


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    A null or empty text has no ids. Rows are not merged: a repeated document gives repeated rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks or rank_file())
        for batch in batches:
            ids = [encode_text(encoding, text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    return texts_of(docs).mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of ``encode_documents`` with ``decoded``, the bytes that their ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks or rank_file())
        for batch in batches:
            decoded = [encoding.decode_bytes(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")
