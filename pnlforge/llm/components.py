"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node in ``links`` (a, b).

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink fast.  Labels are stored after each
    round; only the number of changes reaches the driver.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        labels = stored(closer.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("component")), "labels")
        if labels.where("component != old").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
