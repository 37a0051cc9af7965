"""The corpus operations on the tables of a dataset folder, with their usual parameters.

Each function takes a session and the folder that holds ``documents.parquet`` and the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.llm import (
    decontamination, lexical_search, licenses, packing, pii, text_duplicates, token_files, toxicity,
    vector_duplicates, warc)


def surrogate_key() -> str:
    """The secret that surrogates of personal data depend on, from the environment variable SURROGATE_KEY.

    Without it a known key is used, with which anyone can test guesses against the output; set it for data that leaves
    the house.
    """
    return os.environ.get("SURROGATE_KEY", "corpus")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels of the two thirds that are not held out."""
    documents = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels").where(~_held_out("doc_id"))
    scores = toxicity.scored(documents, toxicity.fit(documents, labels))
    return scores.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page as it is read back from WARC archives."""
    return warc.read_archives(warc.write_archives(table(spark, sf_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, and which."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents refer to."""
    return licenses.license_notices(table(spark, sf_dir, "documents"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embedding vectors."""
    return vector_duplicates.near_duplicate_vectors(table(spark, sf_dir, "embeddings"))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return pii.pseudonymised(table(spark, sf_dir, "documents"), surrogate_key())


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids as they are read back from compressed files."""
    return token_files.read_token_files(token_files.write_token_files(
        table(spark, sf_dir, "documents"), word_tokenizer()))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return text_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.packed_documents(table(spark, sf_dir, "documents"), word_tokenizer())


def ranked_benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.ranked_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
