"""Groups of values that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_edit_links(names: DataFrame, name: str) -> DataFrame:
    """Links (a, b) that connect exactly those texts that single edits connect, without comparing texts in pairs.

    Texts that are equal but for the character at one place are all one replacement apart, so a link to the smallest of them
    is enough. A text without one of its characters is one deletion away, if it exists.
    """
    texts = names.select(F.col(name).alias("a")).distinct()
    places = texts.where("a != ''").select("a", F.explode(F.sequence(F.lit(1), F.char_length("a"))).alias("at"))
    cut = places.withColumn("rest", F.expr("concat(left(a, at - 1), substring(a, at + 1))"))
    replaced = cut.select("a", F.min("a").over(Window.partitionBy("at", "rest")).alias("b")).where("a != b")
    shorter = cut.select("a", "rest").join(texts.withColumnRenamed("a", "b"), F.col("rest") == F.col("b")).select("a", "b")
    return replaced.union(shorter).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """One row per value of `links` (a, b): member and grp, the smallest value that links lead to.

    In each pass a member takes the smallest group around it and then that value's own group, so what a pass covers grows
    with every pass, also along chains. Passes are checkpointed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("near")).select("member", F.least("member", "near").alias("grp")).checkpoint()
    moved = True
    while moved:
        near = both.join(groups.withColumnRenamed("member", "b"), "b").groupBy(F.col("a").alias("member")).agg(F.min("grp").alias("near"))
        nearer = groups.join(near, "member").select("member", F.col("grp").alias("before"), F.least("grp", "near").alias("via"))
        further = groups.select(F.col("member").alias("via"), F.col("grp").alias("further"))
        passed = nearer.join(further, "via").select("member", "before", F.least("via", "further").alias("grp")).checkpoint()
        moved = not passed.where("grp != before").isEmpty()
        groups = passed.drop("before")
    return groups
