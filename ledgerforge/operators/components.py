"""Connected components by alternating stars.

Links are rewritten round by round until every node points at its component's smallest
node: first each node hands its larger neighbours its smallest neighbour, then its
smaller ones.  Paths shrink geometrically, so rounds grow with the logarithm of the
longest path.  Lineage is cut every round with reliable checkpoints in the session's
shared checkpoint folder, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``(node, other)`` -> ``(node, other, smallest)``: the node's smallest neighbour or itself.

    Joined on the complement of the node, which neither side is partitioned by: both are
    exchanged anew, and adaptive execution can split a node that holds many pairs.
    """
    smallest = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    keyed = smallest.select(F.bitwise_not("node").alias("key"), "smallest")
    return pairs.withColumn("key", F.bitwise_not("node")).join(keyed, "key").drop("key")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _with_smallest(both).where("other > node")
    return larger.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    found = _with_smallest(links)
    moved = found.where("other != smallest").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    return moved.unionByName(found.select("node", F.col("smallest").alias("other"))).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """``links(node, other)`` of long ids -> ``(node, component)`` for every linked node.

    ``component`` is the smallest node reachable; that node itself is left out.
    Links with a NULL end and links from a node to itself are ignored.
    """
    state = None
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = links.where("node != other").distinct().checkpoint()
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return links.withColumnRenamed("other", "component")
        state = found
        links = _small_star(_large_star(links)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(node, key)`` -> ``(node, component)``, the component's smallest node.

    Nodes that share a key are linked: each to the smallest node of the key.  A key held
    by one node links nothing, and a node without links is its own component.
    """
    edges = edges.select("node", "key").where("key is not null").distinct()
    first = edges.groupBy("key").agg(F.min("node").alias("other"))
    found = linked_components(edges.join(first, "key").select("node", "other"))
    return (
        nodes.select("node")
        .distinct()
        .join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
