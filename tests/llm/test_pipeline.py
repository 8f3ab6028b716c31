"""The corpus pipeline: each stage's decisions take effect, and documents keep their columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from salescope.llm.bpe import load_encoding, rank_file
from tests.llm.conftest import table


def test_stages_in_a_row(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.count() == docs.select("doc_id").distinct().count() <= left, name
        left = docs.count()
    ids = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert ids.keys() == texts.keys()
    assert all(load_encoding(rank_file()).decode(np.frombuffer(bytes(r.ids), "<u4").tolist()) == texts[i] for i, r in ids.items())


def test_rows_with_null_or_repeated_ids_stay(spark, data_dir):
    # Texts and the address made up for the test.
    folder = str(data_dir / "sf0.001")
    good = [r.text for r in corpus_pipeline.keep_good_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).orderBy("doc_id").limit(4).collect()]
    docs = table(spark, [good[0], good[1], "too short", good[2], good[3], good[3]], [5, 5, 5, None, None, 8]).checkpoint()
    kept = corpus_pipeline.keep_good_documents(spark, docs, folder).checkpoint()
    assert sorted(r.text for r in kept.collect()) == sorted([*good, good[3]])
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, folder).checkpoint()
    assert {(r.doc_id, r.text) for r in single.collect()} == {(5, good[0]), (5, good[1]), (None, good[2]), (8, good[3])} and single.count() == 4
    clean = corpus_pipeline.redact_personal_data(spark, single.withColumn("text", F.concat("text", F.lit(" ann@example.org"))), folder).collect()
    assert len(clean) == 4 and all(r.text.endswith(" <EMAIL>") and r.n_chars == len(r.text) for r in clean)
