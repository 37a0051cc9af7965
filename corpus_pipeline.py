"""From raw documents to packed training sequences: each stage works on what the one before it kept.

Toxic documents go first, then near-duplicates and documents with benchmark passages; personal data in the rest is
replaced, and the texts are packed. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeledger.llm import decontamination, packing, pii, text_duplicates, toxicity
from routeledger.llm.queries import surrogate_key, table, word_tokenizer
from routeledger.llm.storage import stored


def numbered(docs: DataFrame) -> DataFrame:
    """(row, document): every row of ``docs`` with a number of its own, so that missing or repeated doc_ids don't matter."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")


def texts(rows: DataFrame) -> DataFrame:
    """Numbers and texts of numbered documents, for operations that tell documents apart by doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose number is not in ``dropped`` (row)."""
    return rows.join(stored(dropped, "dropped"), "row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    score = "_".join(["score", *docs.columns])  # longer than any column's name
    return toxicity.with_scores(docs, model, score).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id."""
    rows = numbered(docs)
    classes = stored(text_duplicates.near_duplicates(texts(rows)).select(F.col("doc_id").alias("row"), "component_id").join(
        rows.select("row", "document.doc_id"), "row"), "classes")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = classes.groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return without(rows, classes.join(kept, "row", "left_anti").select("row"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = numbered(docs)
    found = decontamination.contaminated(texts(rows), table(spark, sf_dir, "benchmark"))
    return without(rows, found.select(F.col("doc_id").alias("row")).distinct())


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by surrogates."""
    replaced = pii.pseudonymised(docs, surrogate_key())
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.packed_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
