"""One function per corpus job, of ``(spark, tables_path)``: an operator over the whole stored ``documents`` table.

Each returns one row per document in plain columns, small enough to store beside the corpus and to
compare from run to run: counts, offsets, and digests of what the operator made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.alignment import align_tokenizers
from salescope.llm.bpe import decode_documents, encode_documents
from salescope.llm.languages import identify_languages, learn_languages
from salescope.llm.licenses import scan_licenses
from salescope.llm.mixing import draw_mixture, plan_mixture, text_tokens
from salescope.llm.near import near_duplicates
from salescope.llm.pii import KINDS, find_personal_data
from salescope.llm.quality import quality_verdicts
from salescope.llm.repeats import drop_repeated_passages
from salescope.llm.spots import fingerprint_with_edits
from salescope.llm.tables import read_table
from salescope.llm.tokenfiles import read_token_files, write_token_files
from salescope.llm.toxicity import learn_toxicity, score_toxicity
from salescope.session import shared_dir


def mixed_sources(spark: SparkSession, tables_path: str) -> DataFrame:
    """The documents of a training mix of half the corpus' tokens, small domains, languages and sources raised, up to four epochs each."""
    docs = read_table(spark, tables_path, "documents")
    drawn = draw_mixture(docs, plan_mixture(docs))
    return drawn.select("doc_id", "lang", "source", text_tokens().alias("tokens"), "copies")


def license_labels(spark: SparkSession, tables_path: str) -> DataFrame:
    """Licences that each document names or grants, with the places of plain mentions (MIT, Apache, GPL)."""
    scanned = scan_licenses(read_table(spark, tables_path, "documents"))
    mentions = F.filter("detections", lambda d: d["mention"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = F.transform(mentions, lambda d: d["start"])
    return scanned.select("doc_id", "n_words", F.size(mentions).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), joined(mentions).alias("base_labels"), joined(F.col("detections")).alias("labels"), "score")


def quality_rules(spark: SparkSession, tables_path: str) -> DataFrame:
    """Counts, rule failures and the verdict of every document."""
    return quality_verdicts(read_table(spark, tables_path, "documents"), read_table(spark, tables_path, "labels"))


def bpe_round_trip(spark: SparkSession, tables_path: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes decoded from them."""
    decoded = decode_documents(encode_documents(read_table(spark, tables_path, "documents")))
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_path: str) -> DataFrame:
    """Personal data found in every document: counts and a digest of what the exact rules find, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_path, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(exact, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(line(exact).cast("binary"), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_path: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones; the rest is held out to measure it."""
    docs, labels = read_table(spark, tables_path, "documents"), read_table(spark, tables_path, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def passage_dedup(spark: SparkSession, tables_path: str) -> DataFrame:
    """Words that each document loses when passages of 35 words that stand elsewhere too go, and a digest of what is left."""
    left = drop_repeated_passages(read_table(spark, tables_path, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_path: str) -> DataFrame:
    """The group of near-duplicates (by word pairs, similarity 0.8) of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_path, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_files(spark: SparkSession, tables_path: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place, length and checksum in them."""
    path = shared_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_path, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def spot_fingerprints(spark: SparkSession, tables_path: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness, to see how well edits are recognised."""
    return fingerprint_with_edits(read_table(spark, tables_path, "documents"))


def aligned_tokenizers(spark: SparkSession, tables_path: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the links between them are in the corpus."""
    return align_tokenizers(read_table(spark, tables_path, "documents"))


def document_languages(spark: SparkSession, tables_path: str) -> DataFrame:
    """The language of every document by its text, learnt from four fifths of the corpus; the rest is held out to measure it."""
    docs = read_table(spark, tables_path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").cast("bigint").alias("n_spans"))
