"""The language of texts, and of the spans of texts that mix several.

The letters of a word tell its script, which leaves the languages written in it as candidates. Each candidate gets a score
from the word's letter groups, as usual in that language as the model found them. The labels of a text are the
sequence of languages with the highest sum of scores, where each change of language costs a penalty (Viterbi's algorithm).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import durable
from salescope.llm.wordids import Words, ranges, split_words
from salescope.llm.words import mix, text_batches
from salescope.operators.joins import join_small

#: First and last code points of the letters of widely used scripts.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
UNKNOWN = "und"
#: Letter groups of one to this many letters, each counted in one of so many places.
_GROUP = 4
_PLACES = 1 << 16
#: A script belongs to a language if it makes up this share of its letters.
_SCRIPT_SHARE = 0.02
_OUT_OF_SCRIPT = -30.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: 0 if it is no letter, 1 for a letter of no listed script, else 2 and up for its script."""
    kinds = np.array([chr(c).isalpha() for c in range(0x110000)], np.int8)
    for number, parts in enumerate(SCRIPTS.values(), 2):
        for first, last in parts:
            kinds[first : last + 1] *= number
    return kinds


class _WordLetters:
    """The letter groups and scripts of distinct words; signs other than letters count as word borders."""

    def __init__(self, words: list[str]):
        low = [f" {word.lower()} " for word in words]
        lengths = np.array([len(word) for word in low], np.int64)
        points = np.frombuffer("".join(low).encode("utf-32-le"), np.uint32)
        word, kinds = np.repeat(np.arange(len(words)), lengths), _letters()[points]
        self.by_script = np.bincount(word * (len(SCRIPTS) + 2) + kinds, minlength=len(words) * (len(SCRIPTS) + 2)).reshape(len(words), -1)
        points, left = np.where(kinds > 0, points, 32).astype(np.uint64), ranges(np.zeros(len(words), np.int64), lengths)
        left = np.repeat(lengths, lengths) - left
        groups, owners, hashed = [], [], np.zeros(len(points), np.uint64)
        for size in range(1, _GROUP + 1):
            hashed = mix(hashed[: len(points) - size + 1] * np.uint64(31) + points[size - 1 :] + np.uint64(size))
            # A group has to lie within its word, and to start or end with a letter.
            inside = (left[: len(hashed)] >= size) & ((kinds[: len(hashed)] > 0) | (kinds[size - 1 :] > 0))
            groups.append((hashed[inside] & np.uint64(_PLACES - 1)).astype(np.int64))
            owners.append(word[: len(hashed)][inside])
        self.groups, self.owners = np.concatenate(groups), np.concatenate(owners)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weight of each letter group in each (places by languages), and which languages use a script (scripts by languages)."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The scores of each word for each language, and its number of letters."""
        letters, scores = _WordLetters(words), np.zeros((len(words), len(self.languages)), np.float32)
        for number in range(len(self.languages)):
            scores[:, number] = np.bincount(letters.owners, self.weights[letters.groups, number], len(words))
        script = letters.by_script[:, 1:].argmax(1)
        candidates = self.uses[script]
        scores = np.where(candidates | ~candidates.any(1, keepdims=True), scores, _OUT_OF_SCRIPT)
        n_letters = letters.by_script[:, 1:].sum(1)
        scores[(n_letters == 0) | ~candidates.any(1)] = 0
        return scores, n_letters


def learn_languages(docs: DataFrame, texts_per_language: int = 1000) -> LanguageModel:
    """Learn from the texts of ``docs`` whose ``lang`` isn't null: about ``texts_per_language`` of each, drawn by their ids, all if there are fewer.

    Only counts come to the driver: at most one for each of 65,536 places and language. Texts without letters teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = durable(known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = join_small(known, sizes, "lang").where(draw * F.col("texts") <= texts_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = pa.Table.from_batches([batch])
            for lang in rows["lang"].unique().to_pylist():
                words = split_words(rows.filter(pc.equal(rows["lang"], lang))["text"].combine_chunks())
                letters, times = _WordLetters(words.distinct), np.bincount(words.places, minlength=len(words.distinct))
                groups = np.bincount(letters.groups, times[letters.owners], _PLACES)
                scripts = times @ letters.by_script
                found = np.concatenate([groups, [0], scripts[1:]]).astype(np.int64)
                places = np.flatnonzero(found)
                yield pa.record_batch([pa.array([lang] * len(places), pa.string()), pa.array(places), pa.array(found[places])], ["lang", "place", "n"])

    counts = drawn.select("lang", "text").mapInArrow(count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    table = np.zeros((_PLACES + len(SCRIPTS) + 2, len(languages)))
    if languages:
        table[counts["place"].to_numpy(), np.searchsorted(languages, counts["lang"].to_numpy().astype(str))] = counts["n"].to_numpy()
    groups, scripts = table[:_PLACES] + 0.5, table[_PLACES + 1 :]
    weights = np.log(groups / groups.sum(0))
    # Groups overlap, so each letter speaks up to four times.
    weights = (weights - weights.mean(1, keepdims=True)) / _GROUP if languages else weights
    return LanguageModel(languages, weights.astype(np.float32), scripts >= _SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def best_sequence(scores: np.ndarray, places: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word: per text the sequence with the highest sum of word scores less ``penalty`` for each change.

    ``places`` names the row of ``scores`` for each word, ``bounds`` the borders of texts. All texts are worked on at once, word by word.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
    total, labels = np.zeros((len(order), scores.shape[1]), np.float32), np.zeros(len(places), np.int32)
    changed, best = np.zeros((len(places), scores.shape[1]), bool), np.zeros(len(places), np.int32)
    for step, n in enumerate(alive.tolist()):
        at, own = starts[:n] + step, total[:n]
        top = own.argmax(1)
        entry = own[np.arange(n), top][:, None] - np.float32(penalty)
        best[at], changed[at] = top, own < entry
        np.maximum(own, entry, out=own)
        own += scores[places[at]]
        own -= own.max(1, keepdims=True)  # keeps sums small, however long the text
    state = total.argmax(1).astype(np.int32)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at, own = starts[:n] + step, state[:n]
        labels[at] = own
        state[:n] = np.where(changed[at, own], best[at], own)
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``spans`` (``lang``, ``start``, ``end`` in characters) are the longest stretches in one language. ``lang_pred`` is the language
    with the most letters, the earlier name in a tie, and ``score`` its share of all letters. Null texts, texts without
    a letter, and all texts if nothing was learnt, give ``und``, a score of 0 and no spans. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_batches(batches, 1 << 22):
            yield _labelled(batch, split_words(batch["text"]), model, penalty)

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(label, "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>")


def _labelled(batch: pa.RecordBatch, words: Words, model: LanguageModel, penalty: float) -> pa.RecordBatch:
    n_texts, n_languages, places, bounds = batch.num_rows, len(model.languages), words.places, words.bounds
    span_type = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    letters, labels = np.zeros((n_texts, max(n_languages, 1)), np.int64), np.zeros(len(places), np.int32)
    if n_languages and len(places):
        scores, n_letters = model.word_scores(words.distinct)
        labels = best_sequence(scores, places, bounds, penalty)
        text = np.repeat(np.arange(n_texts), np.diff(bounds))
        letters = np.bincount(text * n_languages + labels, n_letters[places], n_texts * n_languages).astype(np.int64).reshape(n_texts, -1)
    known, top = letters.sum(1) > 0, letters.argmax(1)
    names = np.array([*model.languages, UNKNOWN], object)
    # A span starts with each text and wherever the language changes; texts without letters have none.
    begins = np.zeros(len(places) + 1, bool)
    begins[1:-1] = labels[1:] != labels[:-1]
    begins[bounds] = True
    begins[:-1] &= np.repeat(known, np.diff(bounds))
    firsts = np.flatnonzero(begins[:-1])
    sizes = np.array([len(word) for word in words.distinct], np.int64)[places] if len(places) else np.zeros(0, np.int64)
    ends, text_of = np.concatenate([[0], np.cumsum(sizes)]), np.searchsorted(bounds, firsts, "right") - 1
    lasts = np.minimum(np.append(firsts[1:], len(places)), bounds[text_of + 1])
    begin = ends[bounds[text_of]]
    spans = pa.StructArray.from_arrays([pa.array(names[labels[firsts]], pa.string()), pa.array(ends[firsts] - begin), pa.array(ends[lasts] - begin)], fields=list(span_type))
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(firsts, bounds).astype(np.int32)), spans)
    share = letters[np.arange(n_texts), top] / np.maximum(letters.sum(1), 1)
    return pa.record_batch([batch["doc_id"], pa.array(np.where(known, names[top], UNKNOWN), pa.string()), pa.array(share), lists], ["doc_id", "lang_pred", "score", "spans"])
