"""Connected components of ids linked through shared keys.

Ids that hold the same key are tied to the smallest id with that key, so a
key shared by very many ids costs one link per id, never one per pair. The
links are then resolved by ``link_components``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.operators.components import link_components
from klinika.operators.joins import salted_left_join
from klinika.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``memberships`` has ``(node, key)``
    rows. Returns ``(node, label)``; a node without keys is its own label.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    held = memberships.select(F.col(node).alias("a"), F.col(key).alias("k")).where("k IS NOT NULL")
    # Most keys are held by one id only and link nothing.
    first = held.groupBy("k").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b != last").select("k", "b")
    found = link_components(salted_left_join(held, first, "k"))
    ids = nodes.select(F.col(node)).distinct()
    return ids.join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("label")
    )
