"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm._store import settle


def _centred(links: DataFrame, both_ways: bool) -> DataFrame:
    """Move links to the smallest neighbour of each node ``a``.

    With ``both_ways`` each node takes its larger neighbours along, otherwise itself and
    its smaller ones.  Either step keeps the components as they are.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    if both_ways:
        least = least.select("a", F.least("a", "m").alias("m"))
        moved = links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least)
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots themselves.

    The root is the smallest node of the component.  Links are turned in alternate steps
    towards the smallest neighbour until each component is a star; the number of rounds
    grows with the logarithm of the longest chain.  No step gathers a node's neighbours in
    one row, and each round is checkpointed.
    """
    links = settle(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = settle(_centred(_centred(links, True), False))
