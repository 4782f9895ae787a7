"""Connected components over a bipartite id-to-attribute graph by min-label propagation.

Ids are linked through shared attribute values (digests). Rather than emitting every pair
of ids that share a value, which is quadratic in the group size, each iteration takes the
minimum label per attribute value and then the minimum over each id's values, and then
replaces each label by the label of that label (pointer jumping), so long chains collapse
in a number of rounds that grows with the logarithm of their length. Labels only decrease
and always name an id of the same component, so the loop stops when no label changes,
with each id labelled by the smallest id of its component. Each iteration's labels are
stored to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(
    nodes: DataFrame, memberships: DataFrame, max_iterations: int = 100
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    nodes: (id). memberships: (id, attr) — ids sharing an attr are linked.
    Returns (id, label).
    """
    links = stored(memberships.select("id", "attr").distinct(), "links")
    labels = stored(nodes.select("id").distinct().withColumn("label", F.col("id")), "labels")
    for _ in range(max_iterations):
        per_attr = links.join(labels, "id").groupBy("attr").agg(F.min("label").alias("m"))
        per_id = links.join(per_attr, "attr").groupBy("id").agg(F.min("m").alias("m"))
        step = labels.join(per_id, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label")
        )
        # Pointer jumping: take the label's own label, so chains shrink geometrically.
        hop = step.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select("id", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"))
        new = stored(jumped, "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not converge in {max_iterations} iterations")
