"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node of the links (a, b).

    Each round a node takes the smallest label around it and passes it on to the node whose label it had, so the
    distance to the smallest node shrinks by a factor, not by one. A node's neighbours are only ever aggregated.
    """
    pairs = links.filter("a <> b").select("a", "b")
    pairs = stored(pairs.union(pairs.select("b", "a")).distinct(), "pairs")
    labels = stored(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        around = (pairs.join(labels, pairs.b == labels.node).groupBy("a").agg(F.min("label").alias("around"))
                  .join(labels, F.col("a") == F.col("node")).select("node", "label", F.least("around", "label").alias("low")))
        around = stored(around, "around")
        passed = around.groupBy(F.col("label").alias("root")).agg(F.min("low").alias("passed"))
        own = around.join(passed, F.col("label") == F.col("root")).select("node", "label", F.col("passed").alias("low"))
        raised = own.join(passed.withColumnRenamed("passed", "known"), F.col("node") == F.col("root"), "left")
        step = stored(raised.select("node", F.least("low", "known").alias("label"), F.col("label").alias("before")), "labels")
        labels = step.select("node", "label")
        if step.filter("label <> before").isEmpty():
            return labels.withColumnRenamed("label", "component")
