"""Connected components of a link table by alternating large-star and small-star steps.

Both steps move links towards the smallest id of a neighbourhood. They stop at a star per component, after a number
of steps that follows the logarithm of the largest component. Minima are aggregated before they are joined back, so
an id with very many links is neither collected nor sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id of that neighbourhood."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))
    return (links.join(smallest, links.low == smallest.centre)
            .select("high", F.least("low", "least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("least"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionAll(
        smallest.select("high", F.col("least").alias("low"))).distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every id has one link down, or only links up."""
    ends = links.select(F.col("high").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        links.select("low", F.lit(0), F.lit(1)))
    ends = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id of ``links`` other than the smallest of its component, which names it.

    ``links`` has two long columns in any order; repeated links, links to oneself and links with a null count as
    none. An id missing from the result is its own component.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where((F.col(a) != F.col(b))).distinct(), "links")
    while not _only_stars(links):
        links = stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
