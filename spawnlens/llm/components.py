"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.llm.tables import large_join


def components(links: DataFrame) -> DataFrame:
    """One row per node of `links` (a, b): node, component, where component is the smallest node it is linked to.

    Each round every node takes the smallest label around it and then that label's own label, so labels cover twice the
    distance or more each round. Rounds are checkpointed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    total, last = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0], None
    while total != last:
        near = large_join(both, labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = large_join(labels, near, "node").select("node", F.least("component", "near").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = large_join(nearer, further, "component").select("node", F.least("component", "further").alias("component")).checkpoint()
        total, last = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0], total
    return labels
