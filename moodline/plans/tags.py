"""What posts say by tag: trends, complaints and tags that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.tags import tag_array
from moodline.functions.timefmt import utc_date, utc_hour
from moodline.operators import counts as C
from moodline.operators.lexicon import INTENSIFIER, NEGATOR, load_lexicon, load_word_lists
from moodline.operators.ranking import top_per_group
from moodline.operators.scoring import score_text
from moodline.plans import feed
from moodline.plans.archive import archive_table, one_copy_per_id
from moodline.plans.common import computed_once, table, vocab

#: Days before a day that its tags are compared with.
WEEK = 7


def trending(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags of each UTC day that grew most over their own mean of the week before.

    ``posts`` has one row per post with ``tags`` and ``created_at``. Each day's
    count is added to the seven days after it, so days without posts count as 0
    and no tag's history has to be in one place. Growth is compared in whole
    numbers; equal growth puts more posts first, then the smaller tag.
    """
    days = posts.select(utc_date("created_at").alias("day"), F.explode(F.array_distinct(tag_array("tags"))).alias("tag"))
    counts = days.where("day is not null").groupBy("day", "tag").agg(F.count("*").alias("n"))
    spread = counts.select("tag", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(WEEK)), lambda d: F.date_add("day", d))).alias("later", "day"))
    both = spread.groupBy("day", "tag").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("posts"),
        F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("previous_posts")).where("posts > 0")
    growth = F.col("posts") * WEEK - F.col("previous_posts")
    best = top_per_group(both, "day", [growth.desc(), F.desc("posts"), F.asc("tag")], k)
    return best.select("day", "rank", "tag", "posts", "previous_posts",
                       (F.col("posts") - F.col("previous_posts") / WEEK).alias("growth"))


def daily_trending_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's trending tags over archive and log together, one post per id; the archive's copy counts."""
    columns = ["id", "tags", "created_at"]
    archived = one_copy_per_id(archive_table(spark, base_dir)).select(*columns)
    live = feed.dedup_posts_by_id(spark, base_dir).select(*columns)
    return trending(archived.unionByName(live.join(archived, "id", "left_anti")))


def tag_complaint_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most of a tag's negative posts hold, without words that only say how people feel."""
    scored = computed_once(score_text(feed.dedup_posts_by_id(spark, base_dir).select("text", "tags"),
                                      vocab(spark, base_dir), keep=["tags"]).select("text", "tags", "result"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit("[a-z]+"), 0))
    said = scored.where("result = -1").select(F.explode(F.array_distinct(tag_array("tags"))).alias("tag"), words.alias("w"))
    counts = said.select("tag", F.explode("w").alias("word")).groupBy("tag", "word").agg(F.count("*").alias("posts"))
    moods = load_lexicon(table(spark, base_dir, "sentiment_words")).select("word").union(
        load_word_lists(table(spark, base_dir, "word_lines")).where(
            F.col("list_name").isin(NEGATOR, INTENSIFIER)).select("word")).distinct()
    best = top_per_group(counts.join(moods, "word", "left_anti"), "tag", [F.desc("posts"), F.asc("word")], k)
    return best.select("tag", "rank", "word", "posts")


def tag_pairs(posts: DataFrame) -> DataFrame:
    """``tag_a, tag_b, posts``: how many posts carry both of two different tags; ``tag_a`` is the smaller one.

    A post's pairs are made one after the other and counted before the shuffle, so
    a post with very many tags is never held as a list of its pairs.
    """
    tags = posts.select(F.array_sort(F.array_distinct(tag_array("tags"))).alias("all")).where("size(all) > 1")
    first = tags.select("all", F.posexplode("all").alias("i", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("posts"))


def tag_cooccurrence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Related topics: for every pair of tags, the live posts that carry both."""
    return tag_pairs(feed.dedup_posts_by_id(spark, base_dir).select("tags"))


def hourly_tag_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag and hour in which posts were written: negative, positive and neutral results of the stream."""
    rows = feed.scored_deliveries(spark, base_dir).select("tag", utc_hour("created_at").alias("hour_start"), "result")
    return C.tag_sentiment_counts(rows, by=("tag", "hour_start"))
