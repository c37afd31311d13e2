"""Connected components of records linked through shared values.

Records sharing a value (an email, a phone) are linked.  Instead of emitting
every pair inside a group, each group is a hub: a record's label is the
smallest label among the groups it belongs to, and a group's label is the
smallest label of its members.  Each round also jumps pointers (a label is a
record of the same component, whose own label may be smaller), so a chain of
n links settles in about log2(n) rounds instead of n.  Repeating until no
label changes gives every record the smallest id of its component.
Both steps are ``groupBy`` aggregations, pre-aggregated on the map side, so a
value shared by a third of all records costs one partial aggregate per task.
Each round's labels are written with ``checkpoint()`` into the shared
checkpoint folder, so lineage stays one round deep and a lost executor costs
at most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableclean.session import shared_dir


def connected_components(nodes: DataFrame, node_col: str, link_cols: Sequence[str]) -> DataFrame:
    """Label each node with the smallest node id of its component and the component size.

    ``nodes`` holds one row per node (``node_col`` unique, non-null) and the
    columns whose equal non-null values link nodes.  Returns ``node_col``,
    ``cluster_id`` and ``cluster_size``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    # The node table usually comes from a long plan; materialise it once for
    # both the memberships and the initial labels.
    nodes = nodes.select(node_col, *link_cols).checkpoint()
    members = None
    for i, c in enumerate(link_cols):
        part = (nodes.where(F.col(c).isNotNull())
                .select(F.col(node_col).alias("node"),
                        F.struct(F.lit(i).alias("kind"), F.col(c).cast("string").alias("value")).alias("grp")))
        members = part if members is None else members.unionByName(part)
    members = members.distinct().checkpoint()

    labels = nodes.select(F.col(node_col).alias("node"), F.col(node_col).alias("label"))
    while True:
        group_label = (members.join(labels, "node")
                       .groupBy("grp").agg(F.min("label").alias("glabel")))
        offered = (members.join(group_label, "grp")
                   .groupBy("node").agg(F.min("glabel").alias("offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.col("label").alias("old"),
                           F.least("label", F.coalesce("offer", "label")).alias("label")))
        # Pointer jumping: a label is itself a node of the same component, so
        # taking its label too halves long chains each round.
        parents = stepped.select(F.col("node").alias("pnode"), F.col("label").alias("plabel"))
        jumped = (stepped.join(parents, stepped["label"] == parents["pnode"], "left")
                  .select("node", "old", F.least("label", F.coalesce("plabel", "label")).alias("label")))
        new_labels = jumped.select("node", "label", (F.col("label") < F.col("old")).alias("changed")).checkpoint()
        changed = new_labels.where("changed").limit(1).count()
        labels = new_labels.select("node", "label")
        if changed == 0:
            break

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias(node_col), F.col("label").alias("cluster_id"), "cluster_size"))
