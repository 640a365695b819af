"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.storage import stored


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes.

    All that a node ``b`` is linked with hangs together through it. So ``b`` keeps one link, with the
    smallest ``a``, and its other partners are linked with that one too. Where many
    nodes share the same partners, those links are the same and count once.
    """
    hub = F.min("a").over(Window.partitionBy("b"))
    apart = links.select("a", "b").filter("a != b").select(hub.alias("hub"), F.array("a", "b").alias("both"))
    return apart.select(F.col("hub").alias("a"), F.explode("both").alias("b")).filter("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the smallest node reached) for nodes with a link.

    ``links`` has columns ``a`` and ``b``. Each round, a
    node takes the smallest group among its own and its neighbours', and then
    the group of that group's node, so long chains shrink by half or more.
    """
    links = stored(thinned(links), "links")
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("group"))
    labels = stored(labels, "groups")
    while True:
        of_neighbour = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "group")
        offered = labels.unionByName(of_neighbour)
        # A node also passes its neighbours' groups on to the node that names its own group.
        named = of_neighbour.join(labels.withColumnRenamed("group", "root"), "node").select(F.col("root").alias("node"), "group")
        best = stored(offered.unionByName(named).groupBy("node").agg(F.min("group").alias("group")), "groups")
        upper = best.select(F.col("node").alias("group"), F.col("group").alias("upper"))
        jumped = stored(best.join(upper, "group", "left").select("node", F.least("group", "upper").alias("group")), "groups")
        changed = jumped.join(labels.withColumnRenamed("group", "before"), "node").filter("group != before")
        if changed.isEmpty():
            return jumped
        labels = jumped
