"""Connected components of an edge table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockseal.llm.worker import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is
    named by its smallest node.

    Every node points at the smallest node known to be linked with it. In a
    round, each edge tells the roots of its two ends about each other, and
    pointers are then shortened; the number of rounds grows with the logarithm
    of the longest chain. Edges within one component are dropped, so rounds
    shrink."""
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    pointers = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                      .select("node", F.col("node").alias("root")), "pointers")
    while True:
        root_a = pointers.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        root_b = pointers.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        edges = stored(edges.join(root_a, "a").join(root_b, "b").where("root_a != root_b")
                       .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "edges")
        if edges.limit(1).count() == 0:
            return pointers.select("node", F.col("root").alias("component"))
        lower = edges.groupBy(F.col("b").alias("root")).agg(F.min("a").alias("next"))
        while True:  # roots that point at roots: follow them to the end
            after = lower.select(F.col("root").alias("next"), F.col("next").alias("last"))
            lower = stored(lower.join(after, "next", "left").select("root", F.coalesce("last", "next").alias("next"),
                                                                    F.col("last").isNotNull().alias("moved")), "roots")
            if lower.where("moved").limit(1).count() == 0:
                break
            lower = lower.drop("moved")
        pointers = stored(pointers.join(lower.select("root", "next"), "root", "left")
                          .select("node", F.coalesce("next", "root").alias("root")), "pointers")
