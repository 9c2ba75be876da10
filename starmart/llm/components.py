"""Connected components of a graph by label passing with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links`` (a, b: long, not null).

    Each pass gives a node the smallest label among itself and its neighbours, then
    follows that label one step further, so even long chains close in few passes.
    Minima are formed before rows are sent, so a node may have any number of links.
    """
    links = links.where("a != b")
    both = staged(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("was"), F.least("component", "near").alias("mid"))
        further = labels.select(F.col("node").alias("mid"), F.col("component").alias("end"))
        passed = staged(lower.join(further, "mid").select("node", "was", F.least("mid", "end").alias("component")), "labels")
        labels = passed.select("node", "component")
        if passed.where("component != was").isEmpty():
            return labels
