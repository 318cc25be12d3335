"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.common import cut_lineage


def _hang(pairs: DataFrame) -> DataFrame:
    """(node, other) -> (other, least): every neighbour of a node is linked to the
    smallest among the node and its neighbours."""
    # The second grouping key keeps the join on fresh shuffles of both sides, so
    # adaptive execution can split a node with very many neighbours.
    least = pairs.groupBy("node", F.hash("node").alias("h")).agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return pairs.join(least, "node").select("node", "other", "least")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, other: long).

    The component is the smallest node that links reach. Larger and smaller
    neighbours are linked to the local minimum in turn until nothing changes,
    which takes a number of rounds that grows with the logarithm of the longest
    path; every round is kept in the checkpoint folder.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        """Each edge once, from its larger to its smaller end."""
        return pairs.filter("node <> other").select(
            F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
        ).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).head())

    links = cut_lineage(tidy(edges))
    before = state(links)
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = tidy(_hang(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")))
        hung = _hang(large)
        small = hung.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            hung.select("node", F.col("least").alias("other"))
        )
        links = cut_lineage(tidy(small))
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(roots)
