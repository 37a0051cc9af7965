"""Near-duplicate vectors by counting window collisions on many one-dimensional projections.

Two vectors with a cosine of 0.98 or more lie close together on nearly every random line; others do on few. A pair is
verified by its cosine when it collides within a window around either vector on as many lines as all but a few true
pairs do. Pairs are met by sorting: vectors with equal cells on a group of lines come together, for enough groups
of lines that the share of true pairs missed stays below ``MISSED``. A pair is counted in the first group where it
meets, and each task returns sums and spanning links, so dense groups never leave it as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.components import connected_components
from routeledger.llm.storage import stored
from routeledger.llm.words import mixed, random_odd

COSINE = 0.98
MISSED = 1e-4
CELL_WIDTH = 1.2
#: Share of pairs that fall in the same cell of one line: at the threshold, and for unrelated vectors.
NEAR_MEET, FAR_MEET = 0.867, 0.33
#: Largest part of a cell that one task compares with another part, and rows dealt to a task.
BLOCK_ROWS, TASK_ROWS = 1000, 20_000

CELL_FACTOR = random_odd(31, 64)
GROUP_FACTOR = random_odd(32, 1)[0]


def line_groups(vectors: int) -> tuple[int, int]:
    """Lines in a group and number of groups: cells stay small as the table grows, and few true pairs are missed."""
    lines = min(64, max(4, math.ceil(math.log(max(vectors, 2)) / -math.log(FAR_MEET))))
    return lines, math.ceil(math.log(MISSED) / math.log(1 - NEAR_MEET ** lines))


def _projections(vectors: np.ndarray, lines: int) -> np.ndarray:
    """Places of the unit vectors on the first random lines of their dimension."""
    rng = np.random.Generator(np.random.PCG64([41, vectors.shape[1]]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit @ rng.standard_normal((lines, vectors.shape[1])).T


def _cells(places: np.ndarray, lines: int, groups: int) -> np.ndarray:
    """Hash of each vector's cell in every group of lines."""
    offsets = np.random.Generator(np.random.PCG64(43)).random(lines * groups) * CELL_WIDTH
    steps = np.floor((places + offsets) / CELL_WIDTH).astype(np.int64).view(np.uint64).reshape(-1, groups, lines)
    return mixed((steps * CELL_FACTOR[:lines]).sum(axis=2) + np.arange(1, groups + 1, dtype=np.uint64) * GROUP_FACTOR)


def _same_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and matrix of the vectors of each dimension."""
    sizes = np.asarray(column.value_lengths())
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.asarray(column.take(pa.array(rows)).flatten(), np.float64).reshape(len(rows), size)


def _linked(cell: np.ndarray, side: np.ndarray, places: np.ndarray, cells: np.ndarray, group: np.ndarray,
            vectors: np.ndarray, least: int, window: float) -> tuple[np.ndarray, np.ndarray]:
    """Verified pairs among rows sorted by cell; of a cell in two parts only pairs across them."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for apart in range(1, len(cell)):
        a = np.flatnonzero(cell[apart:] == cell[:-apart])
        if not len(a):
            break
        b = a + apart
        across = (side[a] != side[b]) | (side[a] == 0)
        a, b = a[across], b[across]
        for first in range(0, len(a), 4096):
            x, y = a[first:first + 4096], b[first:first + 4096]
            earlier = ((cells[x] == cells[y]) & (np.arange(cells.shape[1]) < group[x][:, None])).any(axis=1)
            x, y = x[~earlier], y[~earlier]
            near = (np.abs(places[x] - places[y]) <= window).sum(axis=1) >= least
            x, y = x[near], y[near]
            true = np.einsum("ij,ij->i", unit[x], unit[y]) >= COSINE
            found_a.append(x[true])
            found_b.append(y[true])
    return np.concatenate(found_a), np.concatenate(found_b)


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Links of every row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors of equal, non-null label and equal dimension are linked at a cosine of at least 0.98 in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable, and
    ``kept`` marks the vector that carries it. Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing. Rows that repeat a vec_id count as vectors of their own and share a component. An
    empty table gives an empty result. Other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    # equal vectors are one vector with a weight from here on
    classes = stored(rows.where(F.coalesce(sound, F.lit(False))).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight")), "vectors")
    lines, groups = line_groups(classes.count())
    window = 2 * math.sqrt(2 - 2 * COSINE)
    hit = math.erf(2 / math.sqrt(2))
    least = math.floor(lines * groups * hit - 5 * math.sqrt(lines * groups * hit * (1 - hit)))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((batch.num_rows, groups), np.uint64)
            for at, vectors in _same_width(batch.column(1)):
                cells[at] = _cells(_projections(vectors, lines * groups), lines, groups)
            edges = pa.array(np.arange(0, cells.size + 1, groups), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(edges, pa.array(cells.ravel().view(np.int64)))],
                names=["vec_id", "cells"])

    cells = stored(classes.select("vec_id", "embedding").mapInArrow(located, "vec_id long, cells array<long>")
                   .join(classes.select("vec_id", "label", F.size("embedding").alias("size")), "vec_id")
                   .select("vec_id", "label", "size", F.posexplode("cells").alias("line_group", "cell"))
                   .select("vec_id", "line_group", F.xxhash64("label", "size", "cell").alias("cell")), "cells")
    full = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    met = (cells.join(full, "cell").withColumn("blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("vec_id", "line_group", F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
                   .alias("cell"), F.when(F.col("block") == F.col("other"), 0)
                   .when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side")))
    met = stored(met, "met")
    tasks = max(1, -(-met.count() // TASK_ROWS))
    dealt = met.join(classes.drop("label"), "vec_id").withColumn("task", F.pmod("cell", F.lit(tasks)))

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        results = []
        sizes = part.embedding.map(len)
        for size in sizes.unique():
            some = part[sizes == size].sort_values("cell", kind="stable")
            vectors = np.stack(some.embedding.to_numpy()).astype(np.float64)
            places = _projections(vectors, lines * groups)
            a, b = _linked(some.cell.to_numpy(), some.side.to_numpy(), places, _cells(places, lines, groups),
                           some.line_group.to_numpy(), vectors, least, window)
            ids, weight = some.vec_id.to_numpy(), some.weight.to_numpy()
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            label, before = ids.copy(), None
            while before is None or (label != before).any():
                before = label.copy()
                np.minimum.at(label, a, before[b])
                np.minimum.at(label, b, before[a])
            results.append(pd.DataFrame({"vec_id": ids, "links": links, "linked": label})[links > 0])
        return pd.concat(results)

    found = stored(dealt.groupBy("task").applyInPandas(compared, "vec_id long, links long, linked long"), "found")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("vec_id", "linked"))
    described = (classes.join(counts, "vec_id", "left")
                 .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                 .select("label", "embedding", F.coalesce("component", "vec_id").alias("component_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return (rows.join(described, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
