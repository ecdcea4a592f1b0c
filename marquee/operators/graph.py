"""Connected components of undirected graphs held as DataFrames.

Minimum-label propagation with hooking and pointer jumping: every node starts
with its own id as label. In each round it takes the smallest label among itself
and its neighbours, passes that label on to the node its old label names, and
then jumps to its label's label. Hooking the old label's node is what keeps the
number of rounds near the logarithm of the longest path instead of its length.
Labels only decrease, so the loop stops at the fixed point where every node
carries the smallest node id of its component, whatever the order of updates.
The label table is checkpointed every round so lineage stays short.

Edges should be sparse: callers link each member of a group to the group's
smallest member (a star) instead of linking all pairs, which gives the same
components with one edge per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member: ``(src, dst)``."""
    hubs = members.groupBy(group).agg(F.min(node).alias("_hub"))
    return (members.join(hubs, group)
            .where(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst")))


def _next_labels(adjacent: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: ``(node, label, old)`` after neighbours, hooking and one jump."""
    sent = (adjacent.join(labels, adjacent.src == labels.node)
            .select(F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")))
    mine = labels.select("node", "label", F.col("label").alias("old"))
    # Each node's previous label rides along, so convergence needs no extra join.
    heard = (sent.unionByName(mine).groupBy("node")
             .agg(F.min("label").alias("label"), F.max("old").alias("old")))
    told = F.explode(F.array(
        F.struct("node", "label", "old"),
        F.struct(F.col("old").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))))
    hooked = (heard.select(told.alias("m")).select("m.*").groupBy("node")
              .agg(F.min("label").alias("label"), F.max("old").alias("old")))
    hop = hooked.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
    return (hooked.join(hop, hooked.label == hop._l, "left")
            .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label"), "old"))


def component_labels(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, label)`` and the rounds it took.

    Every end of an edge must be a node. ``label`` is the smallest node id that can be reached.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adjacent = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    rounds = 0
    while True:
        rounds += 1
        jumped = _next_labels(adjacent, labels).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels, rounds


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` to ``(node, component, component_size)``.

    ``component`` is the smallest node id of the node's component.
    """
    labels, _ = component_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("node", F.col("label").alias("component"), "component_size"))
