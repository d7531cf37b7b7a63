"""Batch jobs over the raw message log.

These give, over a stored log, the same rows the streaming job produces per
batch; the streaming job reuses the same operators inside its micro-batches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.tags import explode_tags, tag_array
from moodline.functions.timefmt import day_of_week
from moodline.operators import counts as C
from moodline.operators.dedup import first_delivery, idle_gap_dedup
from moodline.operators.lexicon import JoinedVocabulary, Vocabulary
from moodline.operators.scoring import Scorer, score_text
from moodline.plans.common import table, vocab
from moodline.sources import messages as M

POST_COLUMNS = ["id", "text", "tags", "created_at", "topic", "kafka_partition",
                "kafka_offset", "ingest_ts"]
SCORE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "tag_pos", "id", "tag", "text",
                 "created_at", "negative_score", "positive_score", "result", "row_id"]


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "feed_messages")


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts of every well-formed message, repeats included."""
    return M.decode_messages(messages(spark, base_dir))


def quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message that cannot be decoded, with its raw value and reason."""
    return M.quarantine_rejects(messages(spark, base_dir))


def reject_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    return (quarantine_rejects(spark, base_dir).groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: messages, valid posts, rejects, distinct ids
    and repeated deliveries, from one decoding pass."""
    d = M.with_decoded(messages(spark, base_dir))
    ok = F.col("reason").isNull()
    agg = d.groupBy("topic", F.col("partition").alias("kafka_partition")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(ok).alias("valid_posts"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("distinct_ids"))
    return agg.select("topic", "kafka_partition", "messages", "valid_posts",
                      (F.col("messages") - F.col("valid_posts")).alias("rejects"),
                      "distinct_ids",
                      (F.col("valid_posts") - F.col("distinct_ids")).alias("repeated_deliveries"))


def late_message_report(spark: SparkSession, base_dir: str, block: int = 1 << 16,
                        late_ms: int = 3_600_000) -> DataFrame:
    """Messages that arrive more than an hour behind the newest earlier
    message of their partition.

    The running maximum is taken in two levels so a large partition is not
    one task: offsets are cut into blocks of ``block``; a small per-block
    maximum gives the maximum before each block, and a window within the
    block finishes it.
    """
    msgs = messages(spark, base_dir).select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.floor(F.col("offset") / block).cast("long").alias("_block"))
    part = ["topic", "kafka_partition"]
    per_block = msgs.groupBy(*part, "_block").agg(F.max("ingest_ts").alias("_bmax"))
    before = per_block.withColumn(
        "_before", F.max("_bmax").over(Window.partitionBy(*part).orderBy("_block")
                                       .rowsBetween(Window.unboundedPreceding, -1))
    ).select(*part, "_block", "_before")
    inner = Window.partitionBy(*part, "_block").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    m = F.greatest(F.max("ingest_ts").over(inner), F.col("_before"))
    lag = F.unix_millis(F.col("_m")) - F.unix_millis(F.col("ingest_ts"))
    return (msgs.join(before, [*part, "_block"]).withColumn("_m", m)
            .where(F.col("_m").isNotNull() & (lag > late_ms))
            .select(*part, "kafka_offset", "ingest_ts", lag.alias("lag_ms")))


def partition_ranges(msgs: DataFrame) -> DataFrame:
    """[smallest offset, largest offset + 1) per topic and partition of a
    batch of messages (Kafka columns), rejects included."""
    return msgs.groupBy("topic", F.col("partition").alias("kafka_partition")).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def archive_rows_of(msgs: DataFrame) -> DataFrame:
    """Archive rows for one batch of messages: every accepted post stamped
    with its partition's offset range in the batch and its UTC weekday.

    The ranges are one row per log partition, so they go to every task and the
    posts stay where they are.
    """
    posts = M.decode_messages(msgs)
    ranges = partition_ranges(msgs)
    return (posts.join(F.broadcast(ranges), ["topic", "kafka_partition"])
            .select("id", "text", "tags", "created_at", "from_offset", "until_offset",
                    "kafka_offset", "topic", "kafka_partition",
                    day_of_week("created_at").alias("day_of_week")))


def archive_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive rows for the whole log taken as one batch."""
    return archive_rows_of(messages(spark, base_dir))


def dedup_posts_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """One post per id: its earliest delivery."""
    return first_delivery(decode_messages(spark, base_dir).select(*POST_COLUMNS))


def dedup_idle_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries kept by the one-idle-hour rule, over the stored log."""
    return idle_gap_dedup(decode_messages(spark, base_dir).select(*POST_COLUMNS))


def score_deliveries(posts: DataFrame, v: Vocabulary | JoinedVocabulary, scorer: Scorer | None = None) -> DataFrame:
    """Result-score rows: one per delivery and tag, with the stripped text,
    score pair, result and a row id stable across reruns. ``ingest_ts`` is
    carried along for interval reports."""
    scored = score_text(posts, v, keep=["topic", "kafka_partition", "kafka_offset", "id", "tags",
                                         "created_at", "ingest_ts"], scorer=scorer)
    rows = explode_tags(scored)
    row_id = F.concat_ws("/", "topic", "kafka_partition", "kafka_offset", "tag_pos")
    return rows.select(*SCORE_COLUMNS[:-1], row_id.alias("row_id"), "ingest_ts")


def scored_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream job's result-score rows, computed over the stored log."""
    v = vocab(spark, base_dir)
    return score_deliveries(dedup_idle_hour(spark, base_dir), v)


def batch_tag_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts per tag that are negative, positive and neutral."""
    v = vocab(spark, base_dir)
    posts = dedup_posts_by_id(spark, base_dir)
    scored = score_text(posts.select("id", "text", "tags"), v, keep=["tags"])
    return C.tag_sentiment_counts(explode_tags(scored.select("tags", "result"), keep=["result"]))


def complete_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags seen in all three classes, with their counts."""
    return C.complete_only(batch_tag_sentiment_counts(spark, base_dir))


def interval_tag_counts(spark: SparkSession, base_dir: str, interval: str = "20 seconds") -> DataFrame:
    """Counts per arrival interval and tag, as the stream counts per batch."""
    return C.interval_counts(scored_deliveries(spark, base_dir), "ingest_ts", interval)


def batch_scored_row_counts(spark: SparkSession, base_dir: str,
                            interval: str = "20 seconds") -> DataFrame:
    """Scored tag rows per arrival interval."""
    return C.interval_row_counts(scored_deliveries(spark, base_dir), "ingest_ts", interval)


def result_messages(counts: DataFrame) -> DataFrame:
    """(key, value) messages for tag counts: the key is the send time in epoch
    milliseconds, the value '[tag:pos:neg:neu]'."""
    return counts.select(F.lit(str(int(time.time() * 1000))).alias("key"),
                         C.result_message().alias("value"))


def approx_distinct_posts_per_tag(spark: SparkSession, base_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct post ids per tag (HyperLogLog++, relative standard
    deviation ``rsd``) over all deliveries."""
    d = decode_messages(spark, base_dir).select("id", F.explode(tag_array("tags")).alias("tag"))
    return d.groupBy("tag").agg(F.approx_count_distinct("id", rsd).cast("double")
                                .alias("distinct_posts"))


def approx_top_tags(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tags over all deliveries, with their row counts.

    Counts are an aggregation with a map-side partial step and the top k a
    bounded top-k, so the result is exact, which is within any error bound.
    """
    d = decode_messages(spark, base_dir).select(F.explode(tag_array("tags")).alias("tag"))
    counts = d.groupBy("tag").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), F.asc("tag")).limit(k)


def publish_result_messages(spark: SparkSession, base_dir: str, target: str | None = None,
                            fmt: str = "parquet", topic: str = "RESULTS",
                            options: dict | None = None) -> DataFrame:
    """Publish one '[tag:pos:neg:neu]' message per complete tag count, in
    bulk: to Kafka ``topic`` with ``fmt="kafka"``, else as (key, value) files
    under ``target`` (a new folder under the shared work folder by default).
    Returns the messages sent."""
    from moodline.session import new_run_dir
    from moodline.sources.replay import write_messages
    msgs = result_messages(complete_tag_counts(spark, base_dir)).persist()
    if fmt == "kafka":
        write_messages(msgs, "", topic=topic, fmt="kafka", options=options)
        return msgs
    target = target or new_run_dir(spark, "result-messages")
    write_messages(msgs, target, fmt=fmt, options=options)
    msgs.unpersist()
    return spark.read.format(fmt).schema("key string, value string").load(target)
