"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.tables import stored


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Give every node's neighbours its smallest neighbour as their new one.

    ``links`` run from the larger ``node`` to the smaller ``near``.  With
    ``both_ways`` a node's larger neighbours move to the smallest of all, else
    its smaller neighbours (and itself) do.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = stored(links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least")), "least-neighbours")
    moved = links.join(least, "node")
    if both_ways:
        return moved.where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
    others = moved.where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return others.unionByName(least.select("node", F.col("least").alias("near"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` but the roots themselves.

    ``links`` has two integer columns, ``node`` and ``near``.  The root is the
    smallest node that can be reached.  Links are moved towards small nodes, by
    turns for larger and for smaller neighbours, until each component is a star
    around its root; the number of turns grows with the logarithm of the
    longest chain, and there are never more links than at the start.
    """
    links = stored(
        links.where("node <> near").select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("near").alias("root"))
        before = state
        links = stored(_hang(stored(_hang(links, True), "links"), False), "links")
