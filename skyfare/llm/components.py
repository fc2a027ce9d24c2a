"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Alternates two star steps until only stars are left: each node's larger
    neighbours, then its smaller ones, are linked to its least neighbour.
    Rows never multiply, a chain of n nodes shrinks in about log n rounds,
    and every round is written out, so nothing is recomputed from the start.
    Self-links and repeated links are ignored.
    """
    links = stage(_downward(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "components")
    while not _only_stars(links):
        links = stage(_small_star(_large_star(links)), "components")
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``u`` to the smaller node ``v``."""
    return (pairs.where("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _downward(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downward(moved.union(least))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node links to one node at most, and none of those links on."""
    per_node = links.groupBy("u").agg(F.count("*").alias("n"))
    forked = per_node.where("n > 1").select("u")
    chained = links.select(F.col("v").alias("u")).join(per_node.select("u"), "u", "left_semi")
    return forked.union(chained).isEmpty()
