"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The classifier is fitted on a bounded sample of labelled documents; every document is then scored on its whole text
where it lies, with a weight table that travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from routeledger.llm.storage import stored
from routeledger.llm.words import random_odd

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 12_000
THRESHOLD = 0.7
#: Tasks that count n-grams, each in a table of 8 MB, and slices in which the tables are added up.
COUNT_TASKS, SLICES = 8, 32

GRAM_SIZES = (4, 5)
TABLE_BITS = 20
#: A feature needs this many documents and this log-count ratio.
LEAST_DOCUMENTS, LEAST_RATIO = 5, 1.5
PENALTY = 1.0
STEPS = 300

CHARACTER_FACTOR = random_odd(51, max(GRAM_SIZES), np.uint32)
SIZE_FACTOR = random_odd(52, max(GRAM_SIZES) + 1, np.uint32)


def character_grams(text: str | None) -> np.ndarray:
    """Table places of a text's lower-case character n-grams, repeats included; word edges count as spaces."""
    letters = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    places = []
    rolled = np.zeros(len(letters), np.uint32)
    for k in range(max(GRAM_SIZES)):
        if len(letters) <= k:
            break
        rolled = rolled[:len(letters) - k] + letters[k:] * CHARACTER_FACTOR[k]
        if k + 1 in GRAM_SIZES:
            spread = (rolled ^ (rolled >> np.uint32(15))) * SIZE_FACTOR[k + 1]
            places.append(spread >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(places) if places else np.zeros(0, np.uint32)


@dataclass
class ToxicityModel:
    """Non-zero weights by table place, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        full = np.zeros(1 << TABLE_BITS, np.float32)
        full[self.places] = self.weights
        return full


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _class_counts(texts: Iterable[str | None], toxic: Iterable[bool]) -> np.ndarray:
    """How many clean (row 0) and toxic (row 1) texts have each n-gram; one text is held at a time."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int32)
    for text, label in zip(texts, toxic):
        counts[int(label), np.unique(character_grams(text))] += 1
    return counts


def _selected(counts: np.ndarray, n_clean: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and log-count ratios of the n-grams that are frequent and telling enough."""
    negative, positive = counts
    ratio = np.log((positive + 1) / (n_toxic + 2)) - np.log((negative + 1) / (n_clean + 2))
    used = np.flatnonzero((positive + negative >= LEAST_DOCUMENTS) & (np.abs(ratio) >= LEAST_RATIO))
    return used, ratio[used]


def _features(text: str | None, used: np.ndarray) -> np.ndarray:
    """Which of the selected n-grams a text has."""
    return np.flatnonzero(np.isin(used, character_grams(text)))


def _solved(features: list[np.ndarray], toxic: np.ndarray, used: np.ndarray, ratio: np.ndarray) -> ToxicityModel:
    """Fit the weights; both classes weigh the same, and steps go by accelerated gradient."""
    rows = np.repeat(np.arange(len(features)), [len(x) for x in features])
    columns = np.concatenate(features)
    values = ratio[columns]
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    penalty = PENALTY / len(toxic)
    beta, intercept = np.zeros(len(used)), 0.0
    scale = np.bincount(rows, values ** 2, len(toxic))
    rate = 1 / (0.25 * ((scale + 1) * weight).sum() + penalty)
    ahead, ahead_intercept = beta.copy(), intercept
    for step in range(STEPS):
        margin = np.bincount(rows, values * ahead[columns], len(toxic)) + ahead_intercept
        error = weight * (_logistic(margin) - toxic)
        fresh = ahead - rate * (np.bincount(columns, values * error[rows], len(used)) + penalty * ahead)
        fresh_intercept = ahead_intercept - rate * error.sum()
        pull = step / (step + 3)
        ahead, ahead_intercept = fresh + pull * (fresh - beta), fresh_intercept + pull * (fresh_intercept - intercept)
        beta, intercept = fresh, fresh_intercept
    return ToxicityModel(used, beta * ratio, float(intercept))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on up to ``sample_rows`` documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    The sample is drawn by a hash of doc_id; of texts that repeat a doc_id the first in order is used. Labels that are
    null, or that contradict each other for a document, are left out. Tasks count n-grams text by text; only the
    selected n-grams of each document, not its text, meet in the task that fits. Without documents of both classes every
    text scores as the one class, and without any as clean.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most and toxic in (0, 1)")
    drawn = marked.select(F.col("doc_id").cast("long"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = stored(texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("toxic").alias("toxic")), "labelled")

    sizes = {int(row["toxic"]): row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if n_toxic else -30.0)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << TABLE_BITS), np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            counts += _class_counts((text.as_py() for text in batch.column(0)), toxic)
        slices = [part.tobytes() for part in np.split(counts, SLICES, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(slices)], names=["slice", "counts"])

    def selected(tables: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(part.as_py(), np.int32).reshape(2, -1) for part in tables["counts"])
        places, ratio = _selected(counts, n_clean, n_toxic)
        return pa.table({"place": places + tables["slice"][0].as_py() * counts.shape[1], "ratio": ratio})

    # at most one row per place of the table
    features = (sample.select("text", "toxic").coalesce(COUNT_TASKS).mapInArrow(counted, "slice int, counts binary")
                .groupBy("slice").applyInArrow(selected, "place long, ratio double").toArrow().sort_by("place"))
    used, ratio = features["place"].to_numpy(), features["ratio"].to_numpy()

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(text.as_py(), used).astype(np.int32) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.int32()))],
                names=["doc_id", "toxic", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).sort_by("doc_id")
        if rows.num_rows:
            features = [x.values.to_numpy() for x in rows["features"]]
            model = _solved(features, rows["toxic"].to_numpy().astype(bool), used, ratio)
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.weights.tolist()], pa.list_(pa.float64())), pa.array([model.intercept])],
                names=["weights", "intercept"])

    row = (sample.select("doc_id", "text", F.col("toxic").cast("int"))
           .mapInArrow(featured, "doc_id long, toxic int, features array<int>").repartition(1)
           .mapInArrow(fitted, "weights array<double>, intercept double").first())
    return ToxicityModel(used, np.array(row["weights"], float), row["intercept"])


def with_scores(documents: DataFrame, model: ToxicityModel, score: str) -> DataFrame:
    """``documents`` with the toxicity score of ``text`` in a further column; every row has its own."""
    place = documents.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for part in parts:
            margins = np.full(part.num_rows, model.intercept)
            for row, text in enumerate(part.column(place)):
                places = character_grams(text.as_py())
                found = np.unique(places[table[places] != 0])
                margins[row] += table[found].sum(dtype=np.float64)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_logistic(margins))], names=[*part.schema.names, score])

    return documents.mapInArrow(batches, StructType([*documents.schema.fields, StructField(score, DoubleType())]))


def scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every document (doc_id, text): doc_id, score from 0 to 1. A null text scores as an empty one."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_scores(texts, model, "score").select("doc_id", "score")
