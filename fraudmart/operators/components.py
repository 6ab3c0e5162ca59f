"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.plans.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node``, ``component`` (the same value for all it reaches).

    ``links`` has the columns ``a`` and ``b``; loops and rows with a NULL are
    ignored, direction and repeats do not matter.  The component's value is
    one of its nodes, not the smallest.

    Every round each node joins the neighbour (or itself) that comes first in
    a pseudorandom order, links are redrawn between the merged nodes, and the
    order is drawn anew.  About half the nodes of even a long chain vanish per
    round, so the rounds grow with the logarithm of the longest chain.  All
    steps are aggregations and joins; each round's tables are written to the
    shared folder, which keeps plans short and survives lost executors.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels, seed = None, 0
    while not links.isEmpty():
        order = lambda c: F.xxhash64(F.lit(seed), c)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(order("b").alias("o"), F.col("b").alias("n")))
        joins = stored(
            both.groupBy("a").agg(first.alias("best"))
            .select(F.col("a").alias("node"),
                    F.least("best", F.struct(order("a").alias("o"), F.col("a").alias("n"))).getField("n").alias("component")),
            "joins")
        if labels is None:
            labels = joins
        else:
            moved = joins.select(F.col("node").alias("component"), F.col("component").alias("_to"))
            labels = stored(labels.join(moved, "component", "left")
                            .select("node", F.coalesce("_to", "component").alias("component")), "labels")
        ends = [joins.select(F.col("node").alias(c), F.col("component").alias(f"_{c}")) for c in "ab"]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("_a <> _b")
                       .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
        seed += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
