"""Join helpers: broadcast a lookup only when its size is proven small."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups (route dimensions, rosters) up to this many rows are shipped to every
# task; bigger ones are joined by shuffle, where adaptive execution splits skew.
BROADCAST_ROW_LIMIT = 1_000_000


def input_sizes(weighted: dict[str, tuple[DataFrame, Column | None]]) -> dict[str, int]:
    """Row counts (or summed weights) of several lookup inputs, measured in one job.

    ``weighted`` maps a name to a frame and an optional per-row weight (for
    example the number of duties a roster row lists); without a weight each row
    counts 1. Only one small row per name reaches the driver.
    """
    parts = [df.select(F.lit(name).alias("name"),
                       (F.lit(1) if w is None else F.coalesce(w, F.lit(0))).cast("long").alias("w"))
             for name, (df, w) in weighted.items()]
    rows = reduce(DataFrame.unionByName, parts).groupBy("name").agg(F.sum("w").alias("n")).collect()
    sizes = {name: 0 for name in weighted}
    sizes.update({r["name"]: int(r["n"]) for r in rows})
    return sizes


def bounded_broadcast(lookup: DataFrame, upper_bound_rows: int,
                      limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast when ``upper_bound_rows`` (a proven bound on its rows) is within the limit.

    Above the limit the lookup is returned unchanged and the planner picks a
    shuffle join, with adaptive execution splitting skewed partitions.
    """
    if upper_bound_rows <= limit_rows:
        return F.broadcast(lookup)
    return lookup


# Words of 64 bits in the broadcast bitmap of repeated keys; only words with a bit set are sent.
BITMAP_WORDS = 1 << 21


def repeated_keys_apart(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that alone have their ``key`` and those that may share it.

    Only the keys are shuffled to find the repeated ones. Rows that share a key are always in the second frame.
    """
    return keys_apart(rows, rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), key)


def keys_apart(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is not in ``keys`` and those whose key may be.

    A bitmap of the keys sorts the rows where they are. All rows with one of the keys are in the second frame; some others
    are too, the more so the more keys there are, but never only a part of the rows of a key.
    """
    hashed = F.xxhash64(key)
    word = F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_WORDS)).cast("int").alias("_word")
    bit = F.expr(f"shiftleft(1L, cast(xxhash64(`{key}`) & 63 as int))")
    bitmap = keys.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.select("*", word).join(F.broadcast(bitmap), "_word", "left")
    shared = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(~shared).select(*rows.columns), marked.where(shared).select(*rows.columns)


def store_once(df: DataFrame) -> DataFrame:
    """Store a frame as Parquet in a new folder below the checkpoint folder, and read it from there.

    This cuts its lineage like a checkpoint, in a tenth of the space or less.
    """
    path = f"{df.sparkSession.sparkContext.getCheckpointDir().rstrip('/')}/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Compute an intermediate once for a plan or model fit that reads it several times.

    Spark re-runs a subtree for every reference unless the exchanges line up, and
    pushed filters or pruned columns often stop that. Report tables and model
    training sets are stored when the cluster names a checkpoint folder, and otherwise
    cached in memory and disk, filled once up front (and recomputed from lineage if an executor is lost).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return store_once(df)
    cached = df.cache()
    cached.count()
    return cached
