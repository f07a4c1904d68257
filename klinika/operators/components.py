"""Connected components of a graph given as links.

Every pass merges each node into one of its neighbours, or keeps it if none
comes before it, and goes on with the merged nodes and the links between them.
So each pass handles only a fraction of the data of the one before, and all
passes together move little more than the first, however long the paths are.
The first pass orders nodes by value, which merges a star around its smallest
node at once. Later ones order them at random, anew each time, which shortens
chains of any order (Bögeholz et al., "In-database connected component analysis").
At the end the merges are followed back. A node's first neighbour is found by a
grouped minimum (combined before the shuffle), and the joins that hand it out read
stored tables, so adaptive execution can split them at a hub with very many neighbours.

What a pass finds is written as files and read back, not checkpointed: a
checkpoint hands on what Spark's optimizer knows of its columns, and with
every pass that grows until planning takes longer than the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klinika.session import scratch_folder


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder and read back."""
    folder = scratch_folder(rows.sparkSession, "klinika/links")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _between(links: DataFrame, a: Column, b: Column) -> DataFrame:
    """Distinct links between different nodes, the greater end as ``a``."""
    return _stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())


def _merges(links: DataFrame, turn: int) -> DataFrame:
    """``(node, into)``: for every node the first among itself and its neighbours, in the order of this turn."""

    def place(c: str) -> Column:
        order = [F.xxhash64(c, F.lit(turn)).alias("order")] if turn else []
        return F.struct(*order, F.col(c).alias("node"))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
    return _stored(first.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("into")))


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Name every linked node after the smallest node it can reach.

    Returns ``(node, component)`` with one row per node that has a link to
    another node. Links to oneself, repeated links and links with a null end
    add nothing; a table without links gives an empty result.
    """
    edges = _between(links, F.col(a), F.col(b))
    passes = [_merges(edges, 0)]
    while True:
        ends = [passes[-1].select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in ("a", "b")]
        edges = _between(edges.join(ends[0], "a").join(ends[1], "b"), F.col("a_into"), F.col("b_into"))
        if edges.isEmpty():
            break
        passes.append(_merges(edges, len(passes)))
    found = passes.pop()
    while passes:
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = _stored(passes.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into")))
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")
