"""Connected components by alternating large-star and small-star steps.

A step replaces each node's links by links to the smallest node around it.
Both steps keep the components, and alternating them ends in one star per
component, after about log(n) rounds. The smallest neighbours are found by an
aggregate with partial results in each task, and the links are joined to them,
which adaptive execution can split, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.tables import WorkTables


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """``node, component`` for every node with a link; a component's name is its smallest node.

    ``links`` has two columns of node numbers; repeated links, links in both
    directions and links of a node to itself are allowed, links with a null are
    ignored. Without links the result is empty.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = work.keep("links", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state = mark
        links = work.keep("links", _small_star(_large_star(links)).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
