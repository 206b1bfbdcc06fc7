"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node of its component.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step
    aggregates before it joins, so a node with very many links is no hot task,
    and its result is written, so a lost executor costs one step at most.
    Returns ``(node, root)`` without the roots themselves.
    """
    tree = written(_tidy(links), "links")
    while True:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        wide = written(_tidy(wide), "links")
        least = wide.groupBy("a").agg(F.min("b").alias("root"))
        close = wide.join(least, "a")
        close = (close.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least.select("a", "root")))
        new = written(_tidy(close), "links")
        if _print(new) == _print(tree):
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        tree = new


def _tidy(links: DataFrame) -> DataFrame:
    """Every link once, from its larger to its smaller node, without loops."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _print(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
