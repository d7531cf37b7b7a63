"""Groups of posts that reply links join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.session import shared_dir


def _further(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` that follow the links of the node they point at; a node that ``known`` lacks ends the walk."""
    there = known.select(F.col("node").alias("at"), F.col("to").alias("next"), F.col("ended").alias("_ended"),
                         F.col("least").alias("_least"))
    return rows.join(there, rows["to"] == there["at"], "left").select(
        "node", F.coalesce("next", "to").alias("to"), F.coalesce("_ended", F.lit(True)).alias("ended"),
        F.least("least", "_least").alias("least"))


def reply_groups(posts: DataFrame, key: str = "id", parent: str = "in_reply_to_id") -> DataFrame:
    """``key, group``: posts in one group are joined by replies, also through posts that are not in the table.

    Each post has at most one parent, so a walk up has one way to go and every
    group one place where all walks end: a post without a parent, an id that the
    table lacks, or a loop. Each round doubles how far all posts look, so a chain
    of n replies takes log2(n) rounds. Posts under one parent meet it in a join,
    which Spark splits where the parent is hot. ``group`` is that end's id, or the
    smallest id of its loop. ``key`` must be unique and not null.
    """
    shared_dir(posts.sparkSession)
    own, up = F.col(key), F.col(parent)
    root = up.isNull() | (own == up)
    nodes = posts.select(own.alias("node"), F.when(root, own).otherwise(up).alias("to"), root.alias("ended"),
                         own.alias("least")).checkpoint()
    done, walking, left, seen = nodes.where("ended"), nodes.where("not ended"), None, 1
    while (count := walking.count()) and count != left:
        # As long as some walk is finite, each round ends at least one.
        left, seen = count, 2 * seen
        rows = _further(walking, done.union(walking)).checkpoint()
        done, walking = done.union(rows.where("ended")), rows.where("not ended")
    while seen < count:
        # What is left runs into loops: walk until every walk has passed its whole loop.
        seen *= 2
        walking = _further(walking, walking).checkpoint()
    loops = walking.select(F.col("node").alias("at"), F.col("least").alias("group"))
    looping = walking.join(loops, walking["to"] == loops["at"]).select(F.col("node").alias(key), "group")
    return done.select(F.col("node").alias(key), F.col("to").alias("group")).union(looping)
