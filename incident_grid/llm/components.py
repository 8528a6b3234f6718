"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_grid.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: bigint) with one node of its component.

    Each pass merges every node into its smallest neighbour and rewrites the
    links between the merged nodes, until none is left; the merges are then
    followed from the first pass to the last. Nodes should be numbered without
    regard to the links, as fingerprints are, so that each pass merges a fixed
    share of the nodes. Returns (node, component).
    """
    merges = []
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merge = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                       .select("node", F.least("node", "near").alias("into")), "merge")
        merges.append(merge)
        links = stored(
            links.join(merge.select(F.col("node").alias("a"), F.col("into").alias("a_into")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("into").alias("b_into")), "b")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
            .filter("a != b").distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[0].select("node", F.col("into").alias("component"))
    for merge in merges[1:]:
        found = (found.join(merge.select(F.col("node").alias("component"), "into"), "component", "left")
                 .select("node", F.coalesce("into", "component").alias("component")))
    return found
