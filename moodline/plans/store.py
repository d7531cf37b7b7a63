"""Jobs over the post table: cleaning, scoring, tags, paging and replay.

Every per-post job is a single narrow projection of the table (no shuffle);
only the per-tag counts shuffle, once, after a partial aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import scoring as S
from moodline.functions.tags import explode_tags as _explode_tags
from moodline.functions.text import normalize_text, strip_words
from moodline.functions.timefmt import day_of_week, format_wire, parse_wire, millis
from moodline.operators import counts as C
from moodline.operators.scoring import score_text
from moodline.plans.common import computed_once, id_number, table, vocab
from moodline.sources import messages as M
from moodline.sources.replay import replay_messages

log = logging.getLogger(__name__)


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "post_store")


def normalize_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post text cleaned to lower-case ASCII letters and white space."""
    return _posts(spark, base_dir).select("id", normalize_text("text").alias("clean_text"))


def strip_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned post text with whole stop words deleted."""
    posts, v = vocab(spark, base_dir, with_lexicon=False).on(_posts(spark, base_dir))
    return posts.select("id", strip_words(normalize_text("text"), v.stop).alias("stripped_text"))


def explode_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post and tag."""
    return _explode_tags(_posts(spark, base_dir).select("id", "tags"), keep=["id"])


def post_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday of each post's creation time in UTC, 1 = Sunday."""
    return _posts(spark, base_dir).select("id", day_of_week("created_at").alias("day_of_week"))


def wire_timestamp_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post times formatted for the wire and parsed back."""
    wire = format_wire("created_at")
    return (_posts(spark, base_dir).select("id", wire.alias("created_wire"))
            .withColumn("parsed_back", parse_wire("created_wire")))


def post_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polarity in [-1, 1] of each post's raw text."""
    posts, v = vocab(spark, base_dir).on(_posts(spark, base_dir))
    return posts.select("id", S.polarity("text", v).alias("polarity"))


def post_subjectivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjectivity in [0, 1] of each post's raw text."""
    posts, v = vocab(spark, base_dir).on(_posts(spark, base_dir))
    return posts.select("id", S.subjectivity("text", v).alias("subjectivity"))


def sentiment_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class 0..4 of each post's cleaned, stop-word-free text."""
    return store_sentiment_scoring(spark, base_dir).select("id", "sentiment_class")


def store_sentiment_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned text, class, score pair and result for every stored post."""
    v = vocab(spark, base_dir)
    return score_text(_posts(spark, base_dir).select("id", "text"), v)


def tag_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, positive and neutral stored posts per tag."""
    v = vocab(spark, base_dir)
    # A null result comes only from a null text; filtering the text keeps
    # the filter at the scan instead of re-running the scorer in it.
    posts = _posts(spark, base_dir).where(F.col("text").isNotNull())
    scored = score_text(posts.select("id", "text", "tags"), v, keep=["id", "tags"])
    return C.tag_sentiment_counts(_explode_tags(scored.select("tags", "result"), keep=["result"]))


def posts_of_class(spark: SparkSession, base_dir: str, sentiment: str = "negative") -> DataFrame:
    """Scored posts of one sentiment: negative, positive or neutral."""
    scored = computed_once(store_sentiment_scoring(spark, base_dir))
    neg, pos = F.col("negative_score"), F.col("positive_score")
    cond = {"negative": neg > pos, "positive": neg < pos, "neutral": neg == pos}[sentiment]
    return scored.where(cond).select("id", "text", "sentiment_class", "negative_score",
                                     "positive_score", "result")


def _hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, c``: what ``hit_counts`` finds in each post's stripped text."""
    posts, v = vocab(spark, base_dir, with_lexicon=False).on(_posts(spark, base_dir))
    words = [c for c in posts.columns if c == "_words"]
    stripped = posts.select("id", *words, strip_words(normalize_text("text"), v.stop).alias("s"))
    return stripped.select("id", S.hit_counts(F.col("s"), v).alias("c"))


def negative_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of single-space tokens of the stripped text that are negative words."""
    return _hit_counts(spark, base_dir).select("id", S.negative_ratio_of_counts(F.col("c")).alias("negative_ratio"))


def lexicon_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens, positive hits and negative hits of each post's stripped text."""
    return _hit_counts(spark, base_dir).select("id", F.col("c.tokens").alias("tokens"), F.col("c.pos").alias("positive_hits"),
                         F.col("c.neg").alias("negative_hits"))


def valid_score_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with a sentiment signal: unequal hit counts, or ties above zero."""
    hits = computed_once(lexicon_hit_counts(spark, base_dir))
    p, n = F.col("positive_hits"), F.col("negative_hits")
    return hits.where((p != n) | ((p == n) & (p > 0))).select("id", "positive_hits", "negative_hits")


def _ordered_by_id(df: DataFrame):
    return [id_number("id").asc_nulls_last(), F.col("id").asc()]


def post_store_page(spark: SparkSession, base_dir: str, page: int = 1,
                    page_size: int = 100) -> DataFrame:
    """One page of the post table in numeric id order, with the page count.

    The page is a top-k (no full sort); the row count is one aggregate.
    """
    posts = _posts(spark, base_dir)
    n = posts.count()
    pages = -(-n // page_size)
    return (posts.orderBy(*_ordered_by_id(posts)).offset(page * page_size).limit(page_size)
            .withColumn("page_count", F.lit(pages).cast("long")))


def post_store_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The table's schema (logged) and its first rows by numeric id."""
    posts = _posts(spark, base_dir)
    log.info("post table schema: %s", posts.schema.simpleString())
    return posts.orderBy(*_ordered_by_id(posts)).limit(n)


def post_store_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post table's schema as rows of (column, type, nullable)."""
    posts = _posts(spark, base_dir)
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in posts.schema.fields]
    return spark.createDataFrame(rows, "column string, type string, nullable boolean")


def post_store_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON message per stored post, keyed by its id."""
    return replay_messages(_posts(spark, base_dir)).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def replay_roundtrip_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored posts that would not come back unchanged through the log."""
    posts = _posts(spark, base_dir)
    msgs = replay_messages(posts).select(
        "value", F.lit("replay").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("id").alias("_orig_id"), F.col("text").alias("_orig_text"),
        F.col("tags").alias("_orig_tags"), F.col("created_at").alias("_orig_created"))
    d = M.with_decoded(msgs)
    same = (d["id"].eqNullSafe(d["_orig_id"]) & d["text"].eqNullSafe(d["_orig_text"])
            & d["tags"].eqNullSafe(d["_orig_tags"])
            & d["created_at"].eqNullSafe(millis(d["_orig_created"])))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(~same, F.lit("changed"))
    return d.select(F.col("_orig_id").alias("id"), reason.alias("reason")).where(
        F.col("reason").isNotNull())


def approx_polarity_quantiles(spark: SparkSession, base_dir: str,
                              probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Quantiles of post polarity, each within 1/accuracy rank error.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, and always returns a value that occurs in the data.
    """
    pol = computed_once(post_polarity(spark, base_dir)).where(F.col("polarity").isNotNull())
    qs = pol.agg(F.percentile_approx("polarity", list(probs), accuracy).alias("qs"))
    return qs.select(F.posexplode("qs").alias("i", "polarity")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("q"),
        "polarity")
