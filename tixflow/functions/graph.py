"""Connected components of a distributed edge table, for nodes of any ordered type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tixflow.session import cut_lineage


def _with_lowest(links: DataFrame) -> DataFrame:
    """Every link (u, v) with ``m``, the smallest node among u and its neighbours.

    The smallest nodes are stored first, so that the join reads both sides from plain shuffles and adaptive execution
    can split the links of a node that has very many.
    """
    lowest = cut_lineage(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return links.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges`` (a, b).

    Links always point from the larger to the smaller node. Each round moves the larger neighbours of every node to
    the smallest node around it, then the smaller ones, until every component is a star. The number of rounds grows
    with the logarithm of the longest path. Edges from a node to itself, repeated edges and cycles do no harm.
    """
    links = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _are_stars(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = cut_lineage(_with_lowest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        links = _with_lowest(links).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = cut_lineage(links.filter("u <> v").distinct())
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link and no link leads on."""
    if not links.groupBy("u").count().filter("count > 1").isEmpty():
        return False
    return links.join(links.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty()
