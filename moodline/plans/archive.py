"""Jobs over archived history: re-scoring, calendar reports, batch audit
and resume offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.tags import explode_tags
from moodline.functions.timefmt import day_of_week, utc_date
from moodline.operators import counts as C
from moodline.operators.scoring import score_text
from moodline.plans.common import table, vocab
from moodline.sources import archive as A

BATCH_KEY = ["topic", "kafka_partition", "from_offset", "until_offset"]


def archive_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored archive contents as a table."""
    return table(spark, base_dir, "post_archive")


def one_copy_per_id(archive: DataFrame) -> DataFrame:
    """One archived copy per post id: smallest kafka_offset (nulls last),
    then from_offset, text and tags. A partial aggregation, so a repeated id
    costs one row per input partition before the shuffle."""
    order = F.struct(F.col("kafka_offset").isNull().alias("_null_offset"), "kafka_offset",
                     "from_offset", "text", "tags", "created_at")
    best = archive.groupBy("id").agg(F.min(order).alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in ("text", "tags", "created_at")])


def history_rows(archive: DataFrame, v) -> DataFrame:
    """One result row per archived post and tag, weekday from the post time."""
    posts = one_copy_per_id(archive)
    scored = score_text(posts, v, keep=["id", "tags", "created_at"])
    rows = explode_tags(scored.select("id", "tags", "created_at", "sentiment_class", "result"))
    return rows.select("id", "tag_pos", "tag", "created_at",
                       day_of_week("created_at").alias("day_of_week"), "sentiment_class", "result")


def archive_history_rescoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived history re-scored with today's cleaning and lexicon."""
    return history_rows(archive_table(spark, base_dir), vocab(spark, base_dir))


def archive_weekday_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived results per UTC weekday and tag."""
    rows = archive_history_rescoring(spark, base_dir)
    return C.tag_sentiment_counts(rows, by=("day_of_week", "tag"))


def archive_daily_tag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily per-tag sentiment counts and distinct posts from the archive."""
    rows = archive_history_rescoring(spark, base_dir)
    return rows.groupBy(utc_date("created_at").alias("day"), "tag").agg(
        *C.class_counts(), F.count_distinct("id").alias("posts"))


def batch_audit(archive: DataFrame) -> DataFrame:
    """Per archived batch: rows, distinct rows, repeats, rows without an
    offset, and the gap to the batches before it in its partition.

    Whole-row repeats are found by grouping on every column (nulls equal),
    a partial aggregation; the gap is a window over the small per-batch
    table.
    """
    per_row = archive.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("_n"))
    batches = per_row.groupBy(*BATCH_KEY).agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("kafka_offset").isNull(), F.col("_n")).otherwise(0)).cast("long")
        .alias("null_offsets"))
    w = (Window.partitionBy("topic", "kafka_partition").orderBy("from_offset")
         .rangeBetween(Window.unboundedPreceding, -1))
    return batches.select(
        *BATCH_KEY, "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "null_offsets",
        (F.col("from_offset") - F.max("until_offset").over(w)).alias("gap_before"))


def archive_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the archived batches."""
    return batch_audit(archive_table(spark, base_dir))


def resume_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each archived partition's stream resumes."""
    return A.resume_offsets(archive_table(spark, base_dir))
