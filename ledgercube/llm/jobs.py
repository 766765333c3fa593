"""Ready-made jobs over a folder of tables.

Each takes a session and the folder holding ``<name>.parquet`` and returns the
full result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercube.llm import (
    byte_pairs,
    decontaminate,
    language,
    lexical_search,
    page_text,
    passages,
    personal_data,
    phrases,
    pieces,
    similar_sets,
    toxicity,
    vector_search,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.span_digest(personal_data.find_personal_data(docs))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept out of fitting."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", _held_out(4, 2).alias("held_out"))
    net = language.fit_on_labelled(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), net).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", _held_out(3, 1).alias("held_out"))
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(~_held_out(3, 1))
    net = toxicity.fit_on_labelled(docs.where("not held_out").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, net).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five greatest inner products of every 50th vector with all others,
    in steps of 1/256."""
    embeddings = table(spark, data_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return vector_search.top_inner_products(embeddings.withColumn("vector", steps), F.col("vec_id") % 50 == 0)


def piece_model(model_file: str | None = None) -> pieces.PieceModel:
    """A model of pieces; by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names."""
    return pieces.PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, and whether they give back its text."""
    encoded = pieces.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    return encoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return similar_sets.similar_groups(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, edited copies included."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return passages.shared_passages(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(table(spark, data_dir, "pages"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two and three words in each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def token_encoding(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the bytes that they give back;
    by default in ``byte_bpe_multi_50k.tiktoken`` of the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_documents(docs, byte_pairs.BytePairs.load(vocabulary))
    return encoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
