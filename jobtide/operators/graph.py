"""Connected components of a bipartite item-key graph by min-label propagation.

Items (URLs) link through shared keys. Each round moves the smallest item
label to every key and back to every item with two hash aggregations (partial
aggregation absorbs hot keys), then shortcuts every label to its own label
(pointer jumping), which collapses long chains in a logarithmic number of
rounds. Labels are written every round, so lineage stays short and a lost
executor recomputes one round, not the whole history. Rounds go on until no
label changes; labels only ever fall, so they end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def bipartite_components(edges: DataFrame, item: str, key: str) -> DataFrame:
    """(item, component, size): component = smallest item linked to it, size = items in it."""
    edges = stored(edges.select(F.col(item).alias("item"), F.col(key).alias("key")).distinct(), "component-edges")
    labels = edges.groupBy("key").agg(F.min("item").alias("label")).join(edges, "key").groupBy("item").agg(F.min("label").alias("label"))
    labels = stored(labels, "component-labels")
    changed = True
    while changed:
        key_label = edges.join(labels, "item").groupBy("key").agg(F.min("label").alias("label"))
        hooked = (
            edges.join(key_label, "key")
            .groupBy("item")
            .agg(F.min("label").alias("new"))
            .join(labels, "item")
            .select("item", F.least("label", "new").alias("label"), F.col("label").alias("old"))
        )
        # Pointer jumping: adopt the label of one's label when it is smaller.
        parent = labels.select(F.col("item").alias("label"), F.col("label").alias("grand"))
        jumped = stored(
            hooked.join(parent, "label", "left").select("item", F.least("label", F.coalesce("grand", "label")).alias("label"), "old"),
            "component-labels",
        )
        changed = not jumped.where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.select("item", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "label").select(F.col("item").alias(item), F.col("label").alias("component"), "size")


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(item, component) of every item on either side of a link; component = smallest item reachable."""
    ends = links.select(F.explode(F.array(left, right)).alias("item"), F.col(left).alias("key"))
    return bipartite_components(ends, "item", "key").select("item", "component")
