"""Connected components of a membership graph, by distributed label propagation.

Nodes that share a group (here: readings sharing an exact vertex position)
are connected. Pairs within a group are never materialised: each round, a
group takes the smallest label of its members and every member takes the
smallest label of its groups, then labels jump along their own pointers
(a node adopts its label's label), which shortens long chains quickly.
Each round is checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroad.session import ensure_checkpoint_dir


def membership_components(
    members: DataFrame,
    node: str,
    group: Sequence[str],
) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``members`` holds (node, group...) rows; nodes sharing a group value are
    linked. Returns ``node, component``. Nodes are compared in the column's
    natural order (binary order for strings). Rounds go on until no label
    changes; labels only fall, so that always happens.
    """
    ensure_checkpoint_dir(members.sparkSession)
    edges = members.select(F.col(node).alias("n"), *[F.col(g) for g in group]).distinct().checkpoint(eager=True)
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    changed = 1
    while changed:
        group_min = edges.join(labels, "n").groupBy(*group).agg(F.min("label").alias("g_label"))
        pulled = edges.join(group_min, list(group)).groupBy("n").agg(F.min("g_label").alias("pulled"))
        merged = labels.join(pulled, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label")
        )
        # Pointer jumping: adopt the label of the node your label names.
        hop = merged.select(F.col("n").alias("label"), F.col("label").alias("hop"))
        jumped = merged.join(hop, "label", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "n").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def with_component_size(components: DataFrame, node: str) -> DataFrame:
    """Add the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(node, "component", "component_size")
