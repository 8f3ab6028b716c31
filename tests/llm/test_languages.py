"""Language identification: held-out accuracy, spans of mixed texts, and the best sequence against trying them all."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm.languages import best_sequence, identify_languages, learn_languages
from tests.llm.conftest import table


@pytest.fixture(scope="module")
def split_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    return docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")


def test_held_out_accuracy(split_documents):
    known, held_out = split_documents
    found = identify_languages(held_out, learn_languages(known)).join(held_out.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_spans_of_mixed_texts(spark, split_documents):
    known, held_out = split_documents
    long = {lang: held_out.where((F.col("lang") == lang) & (F.length("text") > 600)).orderBy("doc_id").first().text[:500] for lang in ("en", "de")}
    text = f"{long['en']} {long['de']} {long['en']}"
    row = identify_languages(table(spark, [text]), learn_languages(known)).first()
    assert row.lang_pred == "en" and 0.5 < row.score < 0.8 and [span.lang for span in row.spans] == ["en", "de", "en"]
    assert (row.spans[0].start, row.spans[-1].end) == (0, len(text)) and all(abs(span.start - at) < 40 for span, at in zip(row.spans, (0, 500, 1001)))


def test_odd_texts_and_scripts(spark, odd_texts):
    # Texts made up for the test: each language has a script of its own.
    lessons = spark.createDataFrame([(1, "привет мир", "ru"), (2, "hello world", "en"), (3, "12 34", "xx"), (4, None, "en"), (5, "γειά", None)], "doc_id bigint, text string, lang string")
    model = learn_languages(lessons)
    assert model.languages == ["en", "ru"]
    texts = [*odd_texts, "спасибо", "thanks", "12 + 30 = 42", "ꙮ"]
    rows = {row.doc_id: row for row in identify_languages(table(spark, texts), model).collect()}
    for number, text in enumerate(texts, 1):
        row = rows[number]
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred == "und") != has_letter and 0 <= row.score <= 1 and bool(row.spans) == has_letter
    assert [rows[len(odd_texts) + i].lang_pred for i in (1, 2)] == ["ru", "en"]
    untaught = learn_languages(lessons.where("doc_id > 9"))
    assert {row.lang_pred for row in identify_languages(table(spark, ["word", None]), untaught).collect()} == {"und"}


def test_best_sequence_of_all():
    draw = np.random.default_rng(2)
    scores, lengths = draw.normal(0, 2, (9, 3)).astype(np.float32), [0, 5, 1, 6]
    places, bounds = draw.integers(0, 9, sum(lengths)), np.cumsum([0, *lengths])
    labels = best_sequence(scores, places, bounds, 1.5)
    worth = lambda own, path: sum(scores[p, s] for p, s in zip(own, path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for start, end in zip(bounds, bounds[1:]):
        own = places[start:end]
        assert worth(own, labels[start:end]) == pytest.approx(max(worth(own, path) for path in itertools.product(range(3), repeat=end - start)), abs=1e-4)
