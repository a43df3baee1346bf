"""Prepares documents for training: one stage after another, each on all that the last one kept.

Every stage takes ``(spark, docs, source_dir)``. All but the last return the columns
of ``documents``; the last returns token pieces with their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.llm import contamination, language, near_duplicates, packing, personal_data
from clinic_workload.llm.jobs import tokenizer_file
from clinic_workload.llm.tables import corpus_table, stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops null texts and texts without letters; names missing languages, ``und`` if none could be learned."""
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(lettered, F.lit(True))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one of equal rows.

    An id with several texts goes only if all of them are copies. Rows without an id stay.
    """
    found = near_duplicates.near_duplicate_groups(docs).groupBy("doc_id").agg(
        F.max("kept").alias("_kept"), F.count("*").alias("_rows")).filter("not _kept or _rows > 1")
    found = stored(found.select("doc_id", "_kept"), "near-copies-to-drop")
    again = found.filter("_kept")
    others = docs.join(found, "doc_id", "left_anti").select(*docs.columns)
    if again.isEmpty():
        return others
    repeated = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return others.unionByName(repeated.select(*docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark."""
    return contamination.decontaminated(docs, corpus_table(spark, source_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return (personal_data.personal_data(docs, redact=True)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packing.packed_documents(docs, tokenizer_file())


STAGES = [
    ("identify language", keep_identified_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_benchmark_documents),
    ("redact personal data", redact_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
