"""Near-duplicate documents by word shingles: minima of many universal hashes, banding, and exact confirmation.

Documents with equal shingle sets are folded into the one with the smallest id first, so groups of copies of any
size cost one comparison each. The others meet in buckets of equal band values. A bucket is not expanded into pairs:
each member is compared with one pivot, which differs from band to band. Members that are still in different components
afterwards are compared within tasks, in blocks of bounded size, and a task returns only links that join components.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.components import connected_components
from routeledger.llm.key_filter import maybe_in
from routeledger.llm.storage import stored
from routeledger.llm.words import mixed, random_odd, text_shingle_sets

WIDTH = 5
PERCENT = 75
#: 42 bands of 6 minima miss one pair in 3,800 at a similarity of 0.75, and fewer above it.
BANDS, ROWS = 42, 6
SKETCH_BITS = 256
SLICE = 4096
#: Rows of a bucket whose sketches, and shingles of a bucket whose full sets, are compared by one task.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 1 << 19

FACTOR = random_odd(11, SKETCH_BITS, np.uint32)
SHIFT = random_odd(12, SKETCH_BITS, np.uint32)
BAND_FACTOR = random_odd(13, ROWS)
BAND_NUMBER = random_odd(14, BANDS)

#: Bits in which the sketches of two texts at the threshold differ, plus 5.3 deviations.
BIT_SHARE = (1 - PERCENT / 100) / 2
MOST_BITS = int(SKETCH_BITS * BIT_SHARE + 5.3 * (SKETCH_BITS * BIT_SHARE * (1 - BIT_SHARE)) ** 0.5)

SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]
SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_sum long, set_xor long, "
                    + ", ".join(f"{s} long" for s in SKETCH) + ", bands array<long>")


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash over a shingle set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BITS, np.iinfo(np.uint32).max)
    for first in range(0, len(keys), SLICE):
        values = np.multiply.outer(FACTOR, keys[first:first + SLICE])
        values += SHIFT[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signature_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = batch.num_rows
    numbers = np.zeros((rows, 3), np.uint64)
    minima = np.zeros((rows, SKETCH_BITS), np.uint32)
    for i, shingles in enumerate(text_shingle_sets(batch.column(1), WIDTH)):
        if len(shingles):
            numbers[i] = len(shingles), mixed(shingles).sum(), np.bitwise_xor.reduce(shingles)
            minima[i] = _minima(shingles)
    bits = (minima * np.uint32(0x9E3779B1)) >> np.uint32(31)
    sketch = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
    bands = minima[:, :BANDS * ROWS].reshape(rows, BANDS, ROWS).astype(np.uint64)
    bands = mixed((bands * BAND_FACTOR).sum(axis=2) + BAND_NUMBER)
    filled = numbers[:, 0] > 0
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(filled * BANDS)]), pa.int32()),
                                     pa.array(bands[filled].ravel().view(np.int64)))
    columns = [batch.column(0), *(pa.array(numbers[:, k].copy().view(np.int64)) for k in range(3)),
               *(pa.array(sketch[:, k].copy()) for k in range(4)), lists]
    return pa.RecordBatch.from_arrays(
        columns, names=["doc_id", "n_shingles", "set_sum", "set_xor", *SKETCH, "bands"])


def signatures(documents: DataFrame) -> DataFrame:
    """Size, digest, sketch and band values of each document's shingle set; an empty set has no bands."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield _signature_batch(part)
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(batches, SIGNATURE_SCHEMA))


def _distance(a: str, b: str):
    return sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH[1:]),
               F.bit_count(F.col(f"{a}.{SKETCH[0]}").bitwiseXOR(F.col(f"{b}.{SKETCH[0]}"))))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        known: dict[int, np.ndarray] = {}
        for ids, texts in ((batch.column(0), batch.column(2)), (batch.column(1), batch.column(3))):
            fresh = {key: row for row, key in enumerate(ids.to_pylist()) if key not in known}
            if fresh:
                sets = text_shingle_sets(texts.take(pa.array(list(fresh.values()), pa.int64())), WIDTH)
                known.update(zip(fresh, sets))
        keep = []
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            common = len(np.intersect1d(known[a], known[b], assume_unique=True))
            union = len(known[a]) + len(known[b]) - common
            keep.append(union > 0 and 100 * common >= PERCENT * union)
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their full texts."""
    left, right = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_similar, "a long, b long"))


def _in_blocks(members: DataFrame, weight: str, most: int) -> DataFrame:
    """Deal each bucket into blocks of about ``most`` by weight, and repeat its rows for each pair of blocks."""
    parts = members.groupBy("bucket").agg(F.ceil(F.sum(F.expr(weight)) / most).cast("int").alias("parts"))
    block = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("parts")).cast("int")
    return (members.join(parts, "bucket").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("parts", "block", "other"))


def _beside_largest(labels: np.ndarray) -> np.ndarray:
    """Rows outside the most frequent component: every pair of components has one of them."""
    names, place, counts = np.unique(labels, return_inverse=True, return_counts=True)
    return np.flatnonzero(names[place] != names[counts.argmax()])


def _close_rows(table: pa.Table) -> pa.Table:
    """Rows of a block with a close sketch in another component."""
    labels = table["component"].to_numpy()
    sketches = np.stack([table[name].to_numpy() for name in SKETCH], axis=1)
    close = np.zeros(len(labels), bool)
    for row in _beside_largest(labels).tolist():
        near = np.bitwise_count(sketches ^ sketches[row]).sum(axis=1) <= MOST_BITS
        near &= labels != labels[row]
        close |= near
        close[row] |= near.any()
    return table.select(["bucket", "doc_id"]).filter(pa.array(close))


def _spanning_links(table: pa.Table) -> pa.Table:
    """Links between components of a block by full shingle sets; links within a joined component are left out."""
    ids, labels = table["doc_id"].to_numpy(), table["component"].to_numpy().copy()
    sets = list(text_shingle_sets(table["text"].combine_chunks(), WIDTH))
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked, links = np.zeros(len(shingles), bool), []
    for row in _beside_largest(labels).tolist():
        own = places[starts[row]:starts[row] + sizes[row]]
        marked[own] = True
        common = np.add.reduceat(marked[places], starts, dtype=np.int64)
        marked[own] = False
        similar = 100 * common >= PERCENT * (sizes + sizes[row] - common)
        for other in np.flatnonzero(similar & (labels != labels[row])).tolist():
            if labels[other] != labels[row]:
                links.append((ids[row], ids[other]))
                labels[labels == labels[other]] = labels[row]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links_between(placed: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join the components (bucket, doc_id, component) which meet in a bucket."""
    close = _in_blocks(placed.join(sketches, "doc_id"), "1", BLOCK_ROWS).groupBy("bucket", "low", "high").applyInArrow(
        _close_rows, "bucket long, doc_id long")
    close = stored(placed.join(close.distinct(), ["bucket", "doc_id"], "left_semi"), "close")
    return (_in_blocks(close.join(texts, "doc_id"), "octet_length(text) div 4 + 1", BLOCK_SHINGLES)
            .groupBy("bucket", "low", "high").applyInArrow(_spanning_links, "a long, b long"))


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs whose ends are in different components so far, with both components."""
    for side in "ab":
        named = components.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        pairs = pairs.join(named, side, "left").withColumn(
            f"component_{side}", F.coalesce(f"component_{side}", side))
    return pairs.where(F.col("component_a") != F.col("component_b"))


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links; only the links between components are followed, not those within them."""
    between = _apart(links, components).select("component_a", "component_b")
    moved = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("least"))
    return stored(components.join(moved, "component", "left")
                  .select("node", F.coalesce("least", "component").alias("component")).unionAll(moved), "components")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Near-duplicate class of every row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least 0.75;
    ``component_id`` is the smallest doc_id reachable by links and ``kept`` marks the document that carries it.
    Words are separated by ASCII white space and compared with A-Z in lower case. A text with fewer words is one
    shingle; a text without words, or null, has none and is linked with nothing. Rows that repeat a doc_id share
    its class and are all returned. A row without doc_id is linked with nothing, has no class and is kept. An empty
    table gives an empty result. Other columns are ignored.
    """
    signed = stored(signatures(documents), "signatures")
    known = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    digest = ["n_shingles", "set_sum", "set_xor"]
    equal = known.groupBy(digest).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = stored(known.join(equal.where("first != last"), digest).where("doc_id != first")
                    .select("doc_id", "first").distinct(), "copies")
    members = (known.join(copies, "doc_id", "left_anti")
               .select("doc_id", F.explode("bands").alias("bucket")))
    # an id combined with its bucket by exclusive or orders members differently in each bucket, which varies the pivot
    order = F.col("doc_id").bitwiseXOR(F.col("bucket"))
    pivots = members.groupBy("bucket").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    pivots = pivots.where("low != high").select("bucket", F.col("low").bitwiseXOR(F.col("bucket")).alias("pivot"))
    shared = stored(members.join(pivots, "bucket"), "buckets")
    suspects = shared.select("doc_id").distinct()
    texts = stored(maybe_in(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                            "doc_id", suspects).join(suspects, "doc_id", "left_semi"), "texts")
    sketches = maybe_in(known.select("doc_id", *SKETCH), "doc_id", suspects)

    pairs = (shared.where("doc_id != pivot")
             .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct())
    close = stored(pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id"))
                   .join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
                   .where(_distance("x", "y") <= MOST_BITS)
                   .select("a", "b", _distance("x", "y").alias("distance")), "pairs")

    # 1: each document with its smallest close pivot; most groups are whole after this
    components = connected_components(_confirmed(close.groupBy("b").agg(F.min("a").alias("a")), texts))
    # 2: for each two components that a pivot still joins, the closest pair
    joining = stored(_apart(close, components).groupBy("component_a", "component_b").agg(
        F.min(F.struct("distance", "a", "b")).alias("best")).select("best.a", "best.b"), "joining")
    if not joining.isEmpty():
        components = _joined(components, _confirmed(joining, texts))
    # 3: all members of a bucket that are still apart
    placed = shared.select("bucket", "doc_id").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(placed.join(split.where("low != high").select("bucket"), "bucket", "left_semi"), "placed")
    between = stored(_links_between(placed, sketches, texts), "between")
    if not between.isEmpty():
        components = _joined(components, between)
    followed = copies.join(components, F.col("first") == F.col("node"), "left").select(
        F.col("doc_id").alias("node"), F.coalesce("component", "first").alias("component"))
    components = components.unionAll(followed)

    return (signed.select("doc_id", "n_shingles")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
