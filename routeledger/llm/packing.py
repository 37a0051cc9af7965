"""Best-fit packing of documents into token sequences, planned on the histogram of lengths.

Only the number of pieces of each length reaches the planner, so its work is bounded by the sequence length and not
by the number of documents. The plan says which ranks of a length go to which sequences; pieces are ranked within
their length in salted parts and take their places by a join with the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.llm.storage import stored
from routeledger.llm.word_tokens import text_encoder

CAPACITY = 2048
END_ID = 0
#: Pieces ranked together in one part of a length.
PART_ROWS = 200_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN_SCHEMA = "length long, first_rank long, last_rank long, copies long, first_sequence long, first_offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Token counts and checksums of each document's pieces, and on request their ids.

    A document is its ids and ``end_id``; one longer than ``capacity`` is cut into pieces of that length, the last
    of which may be shorter. A null text has no ids but the last.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            ids, counts = encoder.encode(batch.column(1))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(capacity, counts[row] - start)
            edges = np.concatenate([[0], np.cumsum(length)]).tolist()
            view = memoryview(ids.tobytes())
            sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(edges[:-1], edges[1:])]
            columns = [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start),
                       pa.array(length), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, PIECE_SCHEMA + (", ids array<int>" if with_ids else "")))


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts; rows of ``PLAN_SCHEMA``.

    Sequences with equal contents are one group with a count. For each length, longest first, the groups with the
    least room that still fits are filled, as many pieces to each sequence as fit, and the rest opens new sequences.
    A group that is only partly needed is split in two.
    """
    groups: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    plan: list[tuple[int, ...]] = []
    opened = 0

    def place(length: int, rank: int, copies: int, first: int, count: int, room: int) -> None:
        plan.append((length, rank, rank + copies * count, copies, first, capacity - room))
        left = room - copies * length
        if left:
            if left not in groups:
                insort(rooms, left)
                groups[left] = []
            groups[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first, count = capacity, opened, -(-(total - rank) // (capacity // length))
                opened += count
            copies = min(room // length, total - rank)
            whole = min(count, (total - rank) // copies)
            place(length, rank, copies, first, whole, room)
            rank += whole * copies
            first, count = first + whole, count - whole
            if count and rank < total:
                rest = total - rank
                place(length, rank, rest, first, 1, room)
                rank, first, count = total, first + 1, count - 1
            if count:
                if room not in groups:
                    insort(rooms, room)
                    groups[room] = []
                groups[room].append((first, count))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length and others).

    Sequences hold at most ``capacity`` tokens without gaps from offset 0. Repeated rows are packed each on its own,
    rows without doc_id too. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counted = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most ``capacity`` rows
    histogram = {int(row["length"]): int(row["n"]) for row in counted}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), PLAN_SCHEMA)
    parts = max(1, -(-sum(histogram.values()) // PART_ROWS))
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = salted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("place", F.row_number().over(within) - 1)
              .join(sizes, ["length", "part"]).withColumn("rank", F.col("place") + F.col("earlier")))
    # the plan has a few rows for each length, whatever the number of documents
    slots = F.broadcast(plan.withColumnRenamed("length", "planned"))
    turn = F.col("rank") - F.col("first_rank")
    return (ranked.join(slots, (F.col("length") == F.col("planned")) & (turn >= 0)
                        & (F.col("rank") < F.col("last_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(turn / F.col("copies")))
            .withColumn("offset", F.col("first_offset") + (turn % F.col("copies")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                     end_id: int = END_ID) -> DataFrame:
    """Place of every piece of every document (doc_id, text) in sequences of at most ``capacity`` tokens."""
    return pack(stored(token_pieces(documents, tokenizer_file, capacity, end_id), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of each sequence (sequence_id, ids) from packed pieces that carry their ids.

    A group has at most as many tokens as a sequence.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
