"""Prepare a corpus of documents for training, in stages.

Each stage takes what its predecessor kept, as (spark, docs, sf_dir), and returns
a DataFrame that is written as Parquet and read again for the next.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercube.llm import decontaminate, jobs, language, personal_data, pieces, similar_sets
from ledgercube.session import new_work_dir

#: Documents less likely than this to be in their best language are rejected.
LEAST_LIKELY = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters or without a likely language."""
    net = language.fit_on_labelled(docs)
    scored = language.identify_language(docs.withColumnsRenamed({"score": "__score", "lang_pred": "__lang"}), net)
    kept = scored.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LIKELY))
    return kept.drop("lang_pred", "score").withColumnsRenamed({"__score": "score", "__lang": "lang_pred"}).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones, once for each text
    it has, and every document without a doc_id."""
    groups = similar_sets.similar_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item.  Their texts decide, not their
    ids, so it does not matter if an id is missing or repeated."""
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    leaks = decontaminate.find_leaks(keyed.select(F.col("__text").alias("doc_id"), "text"), jobs.table(spark, sf_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("__text")).distinct()
    return keyed.join(leaked, "__text", "left_anti").select(docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document."""
    return pieces.encode_documents(docs, jobs.piece_model()).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", masked_personal_data),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
