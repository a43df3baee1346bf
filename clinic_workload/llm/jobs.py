"""Runnable jobs over the corpus tables, one per operator: ``run_<name>(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.llm import (contamination, language, main_text, near_duplicates, neighbours, ngram_model,
                                 packing, personal_data, quality, resampling, token_counts, url_filter)
from clinic_workload.llm.tables import corpus_table, crc_remainder

#: URL rules: verdict, host (with its subdomains), start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def run_page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(corpus_table(spark, source_dir, "pages"))


def run_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    held_out = crc_remainder("doc_id", 4) == 2
    scores = quality.quality_scores(corpus_table(spark, source_dir, "documents"),
                                    corpus_table(spark, source_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document, and which document of each group stays."""
    return near_duplicates.near_duplicate_groups(corpus_table(spark, source_dir, "documents"))


def run_document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    held_out = crc_remainder("doc_id", 3) == 1
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return language.identify_language(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def run_vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(corpus_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def run_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that are copied from benchmark items, and which items."""
    found = contamination.benchmark_matches(
        corpus_table(spark, source_dir, "documents").select("doc_id", "text"),
        corpus_table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def run_packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return packing.packed_documents(corpus_table(spark, source_dir, "documents"), tokenizer_file())


def run_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked; hosts with telling names form the block list."""
    pages = corpus_table(spark, source_dir, "pages")
    return url_filter.url_verdicts(pages, URL_RULES, url_filter.hosts_named(pages))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _matched(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = personal_data.personal_data(corpus_table(spark, source_dir, "documents").select("doc_id", "text"))
    spans = F.col("pii_spans")
    return found.select("doc_id", *[_matched(spans, kind) for kind in personal_data.KINDS],
                        F.sha2(_listed(F.filter(spans, lambda s: s["base"])), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))


def run_language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document by an n-gram model of the corpus; a fifth of the ids is held out."""
    held_out = crc_remainder("doc_id", 5) == 1
    documents = corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text", (~held_out).alias("training"))
    return ngram_model.model_scores(documents).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def run_target_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark."""
    return resampling.resampled(corpus_table(spark, source_dir, "documents"),
                                corpus_table(spark, source_dir, "benchmark")).drop("n_words")


def run_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096 tokens."""
    counts = token_counts.token_counts(corpus_table(spark, source_dir, "documents"),
                                       tokenizer_file(name="piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
