"""Linked identities: user ids joined through the devices and cookies they share.

Connected components are found by iterative minimum-label propagation over the user/device/cookie graph, with a
pointer-jumping step (a node adopts its label's label) so long chains converge in few rounds. Each round is a join
and an aggregation on the node key, and its labels are checkpointed to the session's checkpoint folder so the plan
never grows with the number of rounds. The loop ends when no label changes; there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.session import checkpoint_dir

# Node ids carry their kind as a prefix. User ids sort first, so a component's smallest node is its smallest user.
_USER, _DEVICE, _COOKIE = "0", "1", "2"
# Placeholder user ids (only zeros and hyphens) stand for many devices and would merge unrelated people.
_PLACEHOLDER_ID = r"^[0-]+\z"


def identity_edges(events: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between the nodes each row links: its user, device and cookie."""
    user = F.col("userId")
    nodes = F.filter(
        F.array(
            F.when(user.isNotNull() & ~user.rlike(_PLACEHOLDER_ID), F.concat(F.lit(_USER), user)),
            F.when(F.col("context.traits.device_id").isNotNull(),
                   F.concat(F.lit(_DEVICE), F.col("context.traits.device_id"))),
            F.when(F.col("context.traits.cookie_id").isNotNull(),
                   F.concat(F.lit(_COOKIE), F.col("context.traits.cookie_id"))),
        ),
        lambda n: n.isNotNull(),
    )
    linked = events.select(nodes.alias("nodes")).where(F.size("nodes") > 0).distinct()
    star = linked.select(F.array_min("nodes").alias("src"), F.explode("nodes").alias("dst")).distinct()
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """For every node, the smallest node id of its connected component: node, label.

    ``edges`` must hold both directions; every node with an edge gets a label. The edges are stored before the first round. Each round offers every node its
    neighbours' labels, keeps the smallest (a node's own label included, so labels only fall), then lets each node
    adopt its label's own label. The round's labels, with the previous label alongside, are checkpointed; the
    test for change then reads that checkpoint without recomputing anything.
    """
    edges = edges.checkpoint()
    labels = edges.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct().checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label", F.lit(None).cast("string").alias("old"))
        own = labels.select("node", "label", F.col("label").alias("old"))
        best = offered.unionByName(own).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        via = best.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        updated = (
            best.join(via, "label", "left")
            .select("node", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


def identity_components(events: DataFrame) -> DataFrame:
    """One row per user id: userId, componentId (smallest user id linked to it), componentUsers, devices."""
    checkpoint_dir(events.sparkSession)
    labels = connected_labels(identity_edges(events))
    sizes = labels.groupBy("label").agg(
        F.count_if(F.col("node").startswith(_USER)).alias("componentUsers"),
        F.count_if(F.col("node").startswith(_DEVICE)).alias("devices"),
    )
    return (
        labels.where(F.col("node").startswith(_USER))
        .join(sizes, "label")
        .select(F.expr("substring(node, 2)").alias("userId"), F.expr("substring(label, 2)").alias("componentId"),
                "componentUsers", "devices")
    )
