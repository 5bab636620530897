"""Connected components of a graph given as a table of links.

Every round points each node at the smallest node next to it, first for the
links to larger nodes, then for those to smaller ones.  Distances shrink by
a factor each time, so a chain of any length settles in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.session import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """(a, b, least) of links (a, b), where ``least`` is the smallest b of each a.

    The minima are written first: both sides of the join are then shuffled
    for it, which lets Spark divide the links of a node that has very many.
    """
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "smallest")
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in ``links`` (a, b), the component named by its smallest id.

    Links count in both directions; links with a null end and links of a
    node to itself are ignored.  It ends when a round changes nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                       .distinct(), "links")
        small = _to_smallest(large)
        edges = stored(small.select("a", F.col("least").alias("b"))
                       .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "links")
