"""Aligning the tokens of two tokenizers: which of them cover the same bytes, and how often in the corpus.

Places where tokens of both end cut a text into groups. Every token points to the farthest-right token of the other
tokenizer that it overlaps; doubling these pointers takes each to the last token of its group, which labels the group.
Neither tokenizer has tokens over the borders of words, so this is done once for each distinct word of a batch.

Documents are worked on in chunks. A chunk keeps the id pairs linked in each of its documents, in numpy arrays, and
gives out each pair once with the number of its documents that link it. Spark sums these over all chunks, and each chunk
gets back the sums of its own pairs, so no table of all pairs goes to any one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import durable, texts_of
from salescope.llm.wordids import WordIds, byte_level, piece_level, ranges, split_words, tokenizer_file
from salescope.llm.words import text_batches

#: An id pair as one number: the first tokenizer's id times this, plus the second's.
_PAIR = 1 << 20
_CHUNK_BYTES = 1 << 22
_CHUNK = (
    "chunk bigint, doc_ids array<bigint>, counts binary, groups array<string>, "
    "pairs array<bigint>, documents array<int>, starts binary, linked binary, times binary"
)


def group_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two tokenizers, numbered from 0 in the order of the text.

    Given are the ends of their tokens in bytes, ascending; both cover the same bytes.
    """
    n = len(a_ends)
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + n
    # Of two tokens that end together the second tokenizer's is the last: it points to itself.
    points = np.concatenate([to_b + n, np.where(a_ends[to_a] > b_ends, to_a, own) if n else own])
    while not np.array_equal(further := points[points], points):
        points = further
    label = np.cumsum(points[n:] == own) - 1
    last = label[points - n]
    return last[:n], last[n:]


def _runs(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, ascending, with the sum of their weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(weights[order], first)


class _AlignedWords:
    """For distinct words: their tokens, groups and links, and their groups as text."""

    def __init__(self, a: WordIds, b: WordIds, a_widths: np.ndarray, b_widths: np.ndarray):
        self.exact = a.exact & b.exact
        words = np.arange(len(self.exact))
        a_keep, b_keep = np.repeat(self.exact, a.counts), np.repeat(self.exact, b.counts)
        a_ids, b_ids = a.ids[a_keep], b.ids[b_keep]
        self.n_a, self.n_b = np.where(self.exact, a.counts, 0), np.where(self.exact, b.counts, 0)
        a_groups, b_groups = group_tokens(np.cumsum(a_widths[a_ids]), np.cumsum(b_widths[b_ids]))
        n_groups = int(b_groups[-1]) + 1 if len(b_groups) else 0
        word_of = np.zeros(n_groups, np.int64)
        word_of[b_groups] = np.repeat(words, self.n_b)
        self.n_groups = np.bincount(word_of, minlength=len(words))
        # Distinct ids of each group with how often they stand in it, so that long groups of few ids stay small.
        a_keys, a_times = _runs(a_groups * _PAIR + a_ids, np.ones(len(a_ids), np.int64))
        b_keys, b_times = _runs(b_groups * _PAIR + b_ids, np.ones(len(b_ids), np.int64))
        b_counts = np.bincount(b_keys // _PAIR, minlength=n_groups)
        partners = b_counts[a_keys // _PAIR]
        to_b = ranges((np.cumsum(b_counts) - b_counts)[a_keys // _PAIR], partners)
        pair = np.repeat(a_keys % _PAIR, partners) * _PAIR + b_keys[to_b] % _PAIR
        times = np.repeat(a_times, partners) * b_times[to_b]
        self.pairs, place = np.unique(pair, return_inverse=True)
        keys, self.times = _runs(np.repeat(word_of[a_keys // _PAIR], partners) * max(len(self.pairs), 1) + place, times)
        self.linked = keys % max(len(self.pairs), 1)
        self.n_linked = np.bincount(keys // max(len(self.pairs), 1), minlength=len(words))
        self.first_linked = np.cumsum(self.n_linked) - self.n_linked
        self.n_links = np.zeros(len(words), np.int64)
        np.add.at(self.n_links, keys // max(len(self.pairs), 1), self.times)
        lists = [_joined(ids, groups, n_groups) for ids, groups in ((a_ids, a_groups), (b_ids, b_groups))]
        group_texts = pc.binary_join_element_wise(*lists, "|")
        bounds = np.concatenate([[0], np.cumsum(self.n_groups)]).astype(np.int32)
        self.texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), group_texts), ";")


def _joined(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> pa.Array:
    """The ids of each group in decimal, joined by commas."""
    bounds = np.searchsorted(groups, np.arange(n_groups + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids).cast(pa.string())), ",")


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each two of ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def align_texts(texts: pa.Array, first: str, second: str) -> dict:
    """The tokens, groups and links of each text and the pairs linked in it; arguments name the tokenizers' files."""
    a, b = byte_level(first), piece_level(second)
    filled = texts.cast(pa.large_string()).fill_null("")
    led = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), filled, pa.scalar(" ", pa.large_string()))
    distinct, places, bounds = split_words(led)
    words = _AlignedWords(a.ids_of(distinct), b.ids_of(distinct), a.widths, b.widths)
    whole = (_per_text(~words.exact[places], bounds) == 0) & (pc.binary_length(filled).to_numpy() > 0)
    used = np.repeat(whole, np.diff(bounds))
    places, bounds = places[used], np.concatenate([[0], np.cumsum(np.diff(bounds) * whole)])
    digests = []
    for start, end, is_whole in zip(bounds, bounds[1:], whole):
        digest = hashlib.sha256()
        for at in range(start, end, 1 << 16):  # long texts in parts
            part = words.texts.take(pa.array(places[at : min(at + (1 << 16), end)])).to_pylist()
            digest.update(((";" if at > start else "") + ";".join(part)).encode())
        digests.append(digest.hexdigest() if is_whole else "")
    # Words of each text, each once, then the pairs linked in them.
    n_words, n_pairs = max(len(distinct), 1), max(len(words.pairs), 1)
    word_keys, word_times = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * n_words + places, return_counts=True)
    word, linked = word_keys % n_words, words.n_linked[word_keys % n_words]
    to = ranges(words.first_linked[word], linked)
    keys, times = _runs(np.repeat(word_keys // n_words, linked) * n_pairs + words.linked[to], np.repeat(word_times, linked) * words.times[to])
    found, n_documents = np.unique(keys % n_pairs, return_counts=True)
    return {
        "counts": np.stack([_per_text(each[places], bounds) for each in (words.n_a, words.n_b, words.n_groups, words.n_links)]),
        "groups": digests,
        "pairs": words.pairs[found],
        "documents": n_documents,
        "starts": np.searchsorted(keys // n_pairs, np.arange(len(texts) + 1)),
        "linked": np.searchsorted(found, keys % n_pairs).astype(np.int32),
        "times": times,
    }


def align_tokenizers(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Each document's tokens under both tokenizers, their groups, and how usual the links in them are.

    ``first`` is a byte-level vocabulary of the tokenizers library, ``second`` a sentencepiece model; both encode a blank
    and the text. Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in one group),
    ``n_best`` (links whose id pair is linked in as many documents as any pair of its first id), ``count_sum`` (documents that link
    the id pair, summed over links) and ``groups_sha256``, a digest of all groups. Null and empty texts, and texts that a
    tokenizer doesn't give back, count nothing and have an empty digest. Repeated rows count as documents of their own.
    """
    first, second = first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in text_batches(batches, _CHUNK_BYTES):
            found = align_texts(batch["text"], first, second)
            row = {"chunk": chunk, "doc_ids": batch["doc_id"].to_pylist()}
            row |= {name: value.tobytes() if name in ("counts", "starts", "linked", "times") else value for name, value in found.items()}
            chunk += 1
            yield pa.RecordBatch.from_pylist([row], schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                numbers = {name: np.frombuffer(row[name][0].as_py(), kind) for name, kind in (("counts", np.int64), ("starts", np.int64), ("linked", np.int32), ("times", np.int64))}
                ids = row["doc_ids"][0].values
                totals = row["totals"][0].values
                usual = totals.field("total").to_numpy()[numbers["linked"]] * numbers["times"] if len(totals) else numbers["times"]
                best = totals.field("is_best").to_numpy(zero_copy_only=False)[numbers["linked"]] * numbers["times"] if len(totals) else numbers["times"]
                columns = [*numbers["counts"].reshape(4, -1), _per_text(best, numbers["starts"]), _per_text(usual, numbers["starts"])]
                yield pa.record_batch([ids, *map(pa.array, columns), row["groups"][0].values], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    schema = pa.schema([
        ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.binary()), ("groups", pa.list_(pa.string())),
        ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32())), ("starts", pa.binary()), ("linked", pa.binary()), ("times", pa.binary()),
    ])
    chunks = durable(texts_of(docs).mapInArrow(align, _CHUNK))
    links = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "documents")).alias("link")).select("chunk", "link.*")
    totals = durable(links.groupBy("pairs").agg(F.sum("documents").alias("total")))
    highest = totals.groupBy(F.shiftright("pairs", 20).alias("first_id")).agg(F.max("total").alias("highest"))
    judged = totals.join(highest, F.shiftright("pairs", 20) == F.col("first_id")).select("pairs", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    own = links.join(judged, "pairs").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("pairs", "total", "is_best"))).alias("totals"))
    joined = chunks.drop("pairs", "documents").join(own, "chunk", "left").withColumn("totals", F.coalesce("totals", F.array().cast("array<struct<pairs: bigint, total: bigint, is_best: boolean>>")))
    return joined.mapInArrow(finish, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
