"""Chat transcripts for training: only the longest snapshot of each conversation, rendered with role markers.

Chat services log a conversation anew after every turn. A rolling hash over the turns names every beginning of every
conversation; a conversation whose own hash is the beginning of a longer one is an earlier snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_digest() -> Column:
    """Role and text of a turn; the role's length keeps one from running into the other."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, its place from 1, whether it is the last, and `hash`, the rolling hash up to it.

    The hash adds up a value for each turn and its place, so it grows by one addition a turn however long a conversation is.
    """
    digests = turns.select("conv_id", "turn", turn_digest().alias("digest")).distinct()
    placed = digests.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "digest")))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = [F.sum(F.xxhash64(F.lit(seed), "place", "digest").cast("decimal(20,0)")).over(so_far) for seed in (1, 2)]
    following = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place"))
    return placed.select("conv_id", "place", following.isNull().alias("last"), F.concat_ws(":", "place", *halves).alias("hash"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of every conversation that no other one continues, and the number of its turns.

    Of conversations with the same turns the smallest conv_id stays.
    """
    hashed = prefix_hashes(turns)
    distinct = hashed.where("last").groupBy("hash").agg(F.min(F.struct("conv_id", F.col("place").alias("n_turns"))).alias("first"))
    beginnings = hashed.where("NOT last").select("hash").distinct()
    return distinct.join(beginnings, "hash", "left_anti").select("first.conv_id", "first.n_turns")


def render(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, text.

    `turns` has conv_id, turn, role and text. Turns are put in order of `turn`; a repeated row counts once, and of
    different turns with one number all stay, in order of role and text digest. Rows without conv_id belong to no
    conversation and are left out. A null role is written as `user`, a null text as empty. Role markers inside a text or
    role are broken up and line breaks in a role become spaces, so that neither can pose as a turn. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    kept = maximal_conversations(turns)
    role, said = (F.regexp_replace(F.coalesce(name, F.lit(empty)), r"<\|(im_start|im_end)\|>", "< |$1|>") for name, empty in (("role", "user"), ("text", "")))
    line = F.concat(F.lit("<|im_start|>"), F.regexp_replace(role, r"[\r\n]+", " "), F.lit("\n"), said, F.lit("<|im_end|>\n"))
    lines = turns.join(kept, "conv_id").select("conv_id", "n_turns", F.struct("turn", turn_digest().alias("digest"), line.alias("line")).alias("line"))
    together = lines.groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    return together.select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text"))
