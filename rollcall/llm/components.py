"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``
    (long columns ``a`` and ``b``).  Links with a NULL end and links to oneself don't count.

    Each round joins every node to the lowest-ranked node next to it, under a ranking drawn
    anew, and keeps the links between the merged nodes; a constant share of the nodes goes
    each time, so the number of rounds follows the logarithm of the largest component."""
    left = stored(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                               F.greatest("a", "b").alias("b")).distinct(),
                  "links")
    labels = None
    turn = 0
    while labels is None or not left.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("h"),
                                     F.col(node).alias("n"))
        both = left.union(left.select("b", "a"))
        head = stored(both.groupBy("a").agg(F.min(rank("b")).alias("m")).select(
            F.col("a").alias("node"), F.least("m", rank("a"))["n"].alias("head")), "heads")
        left = stored(
            left.join(head.toDF("a", "x"), "a").join(head.toDF("b", "y"), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "links")
        if labels is None:
            labels = head
        else:
            labels = stored(labels.join(head.toDF("head", "next"), "head", "left").select(
                "node", F.coalesce("next", "head").alias("head")), "labels")
        turn += 1
    least = labels.groupBy("head").agg(F.min("node").alias("component"))
    return labels.join(least, "head").select("node", "component")
