"""Connected components of a link table, by alternating star contraction.

Each round rewires every node to the smallest node it sees, first among its
larger neighbours, then among its smaller ones, until every node points at its
component's smallest.  Minima are combined before the shuffle, and the join
that rewires a node with very many links can be split, so a component with a
third of all nodes doesn't end up in one task.  Rounds grow with the logarithm
of the longest chain; each one is cut off by a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for nodes other than roots.

    ``links`` has two orderable columns ``a`` and ``b``; direction and
    repetition don't matter, and a link from a node to itself has no effect.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
