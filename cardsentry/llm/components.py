"""Connected components of links, with work and memory that follow the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.storage import store


def _raise_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of all its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.least("least", "a").alias("a"), "b").distinct()


def _raise_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(smallest, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (`root`) that each linked node can reach.

    links: two columns with the nodes of each link, in any order; repeated
    links and links of a node to itself change nothing. Nodes without links
    don't appear. Each turn hangs nodes on ever smaller neighbours until every
    component is a star around its smallest node; the number of turns grows
    with the logarithm of a component's length.
    """
    a, b = links.columns
    links = store(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                links.select("a", "a").distinct())
        before = state
        links = store(_raise_smaller(_raise_larger(links)), "links")
