"""A bitmap of fixed size over a set of keys, to drop most rows of a large table before it is shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 16


def maybe_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among the single column of ``keys``; none that is among them is lost.

    The broadcast table has at most 65,536 rows of 16 bytes, however many keys there are. With more than some
    million keys it lets every row pass, and the join that follows does all the work.
    """
    only = keys.columns[0]
    place = "pmod(shiftright(xxhash64({0}), 6), {1})"
    bit = "shiftleft(1L, cast(xxhash64({0}) & 63 as int))"
    bitmap = keys.groupBy(F.expr(place.format(f"`{only}`", BITMAP_WORDS)).alias("_word")).agg(
        F.bit_or(F.expr(bit.format(f"`{only}`"))).alias("_bits"))
    return (rows.withColumn("_word", F.expr(place.format(f"`{key}`", BITMAP_WORDS)))
            .join(F.broadcast(bitmap), "_word")
            .where(F.expr(f"(_bits & {bit.format(f'`{key}`')}) != 0")).drop("_word", "_bits"))
