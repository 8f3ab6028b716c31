"""From raw documents to token ids for language-model training, in five stages.

``run(spark, tables_path)`` reads the stored tables ``documents`` and ``labels``. Each stage's rows
are written under the shared checkpoint folder and read again by the next, so a lost executor never
reaches back further than one stage. A stage is a function of ``(spark, docs, tables_path)``; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.bpe import encode_documents
from salescope.llm.mixing import draw_mixture, plan_mixture
from salescope.llm.near import near_duplicates
from salescope.llm.pii import redact_rows
from salescope.llm.quality import keep_good_rows
from salescope.llm.tables import read_table
from salescope.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by its own text."""
    return keep_good_rows(docs, read_table(spark, tables_path, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """One document, the one of the smallest id, of each group of near-duplicates: five-word shingles, similarity 0.8.

    Rows are told apart by a hash of all their columns, as ids may be null or repeated; of wholly equal rows one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = keyed.select("_row", "doc_id").join(groups.distinct(), "_row").groupBy("component_id").agg(smallest.alias("_row"))
    return keyed.join(kept.select("_row"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind and ``n_chars`` brought up to date."""
    return redact_rows(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Documents for four fifths of all tokens, shared out over domains, languages and sources; none is taken twice."""
    plan = plan_mixture(docs, share=0.8, max_epochs=1)
    return draw_mixture(docs, plan).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_path: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the last one's rows."""
    docs = read_table(spark, tables_path, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = shared_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_path).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
