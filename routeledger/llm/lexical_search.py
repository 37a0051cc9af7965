"""Ranked lexical search of a set of items over all documents, by dense matrix multiplication.

Only terms that occur in the items can score, so each document shrinks to its counts of those. Tasks then multiply
tiles of item weights with tiles of document impacts. Both hold whole numbers, and a tile is cut so that no partial
sum can reach 2**53: the products are exact in floating point, and equal scores are really equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.llm.storage import stored
from routeledger.llm.words import BYTE_VALUE, chunks, run_edges, run_hashes, text_buffers

#: Items that are searched at once: so many rows and bytes of text, on average.
BLOCK_ITEMS, BLOCK_BYTES = 256, 1 << 17
TILE_TERMS, TILE_DOCUMENTS = 4096, 512
#: An impact is below a million, so the weights of a tile may add up to this.
TERM_WEIGHT_LIMIT = (1 << 53) // 1_000_000 // TILE_TERMS

#: Digits, letters and every byte of characters beyond ASCII.
IS_TERM = np.zeros(256, bool)
IS_TERM[0x30:0x3A] = IS_TERM[0x41:0x5B] = IS_TERM[0x61:0x7B] = IS_TERM[0x80:] = True

COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term in order, A-Z in lower case, and where each row's terms begin (one more entry than rows)."""
    edges = offsets - offsets[0]
    text = data[int(offsets[0]):int(offsets[-1])]
    first, last = run_edges(IS_TERM[text], edges)
    starts = np.flatnonzero(first)
    return run_hashes(text, starts, np.flatnonzero(last) + 1, BYTE_VALUE), np.searchsorted(starts, edges)


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and places and counts of those in ``vocabulary`` (sorted hashes)."""
    size = len(vocabulary)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            data, offsets = text_buffers(part.column(1))
            for first, last in chunks(offsets):
                hashes, edges = term_hashes(data, offsets[first:last + 1])
                places = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                known = vocabulary[places] == hashes
                rows = np.repeat(np.arange(last - first), np.diff(edges))[known]
                keys, counts = np.unique(rows * size + places[known], return_counts=True)
                cuts = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, last - first), pa.array(np.diff(edges)),
                     pa.ListArray.from_arrays(cuts, pa.array(keys % size, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(counts))],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(batches, COUNTS_SCHEMA))


def _split_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat terms until no weight exceeds its limit; return the term of each column and the divided weights."""
    shares = np.maximum(1, -(-weights.max(axis=0) // TERM_WEIGHT_LIMIT))
    terms = np.repeat(np.arange(weights.shape[1]), shares)
    share = np.arange(len(terms)) - np.repeat(np.cumsum(shares) - shares, shares)
    return terms, weights[:, terms] // shares[terms] + (share < weights[:, terms] % shares[terms])


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each row, equal ones by ascending id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :top]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _block_ranks(documents: DataFrame, items: list, top: int) -> DataFrame | None:
    """Best documents of every task for the items of one block: item, item_id, doc_id, score."""
    data, offsets = text_buffers(pa.array([row["text"] for row in items], pa.string()))
    hashes, edges = term_hashes(data, offsets)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    counted = stored(term_counts(documents, vocabulary), "term-counts")
    total = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_documents, n_terms = total["documents"], total["terms"]
    # one row per term of the block's vocabulary reaches the driver
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) if df else 0 for df in holding.tolist()]
    repeats = np.zeros((len(items), len(vocabulary)), np.int64)
    np.add.at(repeats, (np.repeat(np.arange(len(items)), np.diff(edges)), places), 1)
    item_places, term_places = np.nonzero(repeats)
    item_weights = repeats[item_places, term_places] * np.array(weight)[term_places]
    item_ids = [row["item_id"] for row in items]

    def ranked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(item_ids), len(vocabulary)), np.int64)
        weights[item_places, term_places] = item_weights
        columns, weights = _split_weights(weights)
        weights = weights.astype(np.float64)
        best, best_ids = np.zeros((2, len(item_ids), top), np.int64)
        for part in parts:
            for first in range(0, part.num_rows, TILE_DOCUMENTS):
                tile = part.slice(first, TILE_DOCUMENTS)
                ids, lengths = (tile.column(k).to_numpy() for k in (0, 1))
                longer = np.array([25 + 75 * n * n_documents // n_terms for n in lengths.tolist()], np.int64)
                terms, counts = (tile.column(k).flatten().to_numpy() for k in (2, 3))
                rows = np.repeat(np.arange(len(ids)), tile.column(2).value_lengths().to_numpy())
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * longer[rows])
                scores = np.zeros((len(item_ids), len(ids)), np.int64)
                for at in range(0, len(columns), TILE_TERMS):
                    used = columns[at:at + TILE_TERMS]
                    held = (terms >= used[0]) & (terms <= used[-1])
                    table = np.zeros((used[-1] - used[0] + 1, len(ids)))
                    table[terms[held] - used[0], rows[held]] = impacts[held]
                    scores += (weights[:, at:at + TILE_TERMS] @ table[used - used[0]]).astype(np.int64)
                # only items that the tile can still change, ties included
                open_items = np.flatnonzero(scores.max(axis=1) >= np.maximum(best[:, -1], 1))
                best[open_items], best_ids[open_items] = _best(
                    np.hstack([best[open_items], scores[open_items]]),
                    np.hstack([best_ids[open_items], np.broadcast_to(ids, (len(open_items), len(ids)))]), top)
        item, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([item_ids[i] for i in item.tolist()], pa.int64()),
             pa.array(best_ids[item, place]), pa.array(best[item, place])], names=["item", "item_id", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        ranked, "item long, item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents (doc_id, text) of every item (item_id, text): item_id, rank, doc_id, score.

    A term is a run of letters and digits, with A-Z in lower case and all characters beyond ASCII counted as letters;
    terms are compared by 64-bit hashes. Rare terms weigh more, and repeats of a term in a document count less and less,
    the more so in long documents. Only scores above 0 are ranked, equal ones by ascending doc_id, so an item without
    known terms has no rows. Null and empty texts have no terms. Rows that repeat a doc_id or item_id are documents or
    items of their own. Rows without doc_id count in the statistics and are not ranked. An empty table gives an empty
    result. Other columns are ignored.

    Items are searched in blocks; only one block at a time is on the driver. Each task passes on ``top`` rows an item.
    """
    queries = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = queries.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(-(-size["rows"] // BLOCK_ITEMS), -(-(size["bytes"] or 0) // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ranks = _block_ranks(documents, rows, top)
        if ranks is not None:
            found.append(ranks.withColumn("block", F.lit(block)))
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


# DuckDB statement of the ten best documents of every benchmark item, used to check the Spark job.
BENCHMARK_RANKS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
wanted AS (
    SELECT item_id, term, count(*) AS repeats FROM (
        SELECT item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM benchmark)
    GROUP BY ALL
),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
total AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM terms),
longer AS (
    SELECT doc_id, 25 + (75 * count(*) * any_value(n_documents)) // any_value(n_terms) AS m
    FROM terms, total GROUP BY doc_id
),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(n_documents) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, total GROUP BY term
),
scores AS (
    SELECT item_id, doc_id,
           CAST(sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN longer USING (doc_id) GROUP BY ALL
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0)
WHERE rank <= 10
"""
