"""Replay a post table to the message log as keyed JSON messages.

Each row is encoded once, in parallel, with no paging: the whole table is one
narrow projection, written in bulk by the Kafka sink or to files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.timefmt import format_wire


def replay_messages(posts: DataFrame) -> DataFrame:
    """``posts`` plus ``key`` (the id) and ``value`` (JSON with id, text, tags
    and created_at in UTC with milliseconds; nulls written as null)."""
    body = F.struct(F.col("id"), F.col("text"), F.col("tags"),
                    format_wire("created_at").alias("created_at"))
    return posts.select("*", F.col("id").alias("key"),
                        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def write_messages(messages: DataFrame, target: str, topic: str | None = None,
                   fmt: str = "kafka", options: dict | None = None) -> None:
    """Write (key, value) messages in bulk.

    ``fmt="kafka"`` sends to ``topic`` through Spark's Kafka sink (options
    carry the broker settings); any file format writes (key, value) rows under
    ``target`` in append mode.
    """
    out = messages.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
    w = out.write.options(**(options or {}))
    if fmt == "kafka":
        w.format("kafka").option("topic", topic).save()
    else:
        w.mode("append").format(fmt).save(target)
