"""Offline analysis of the exported post file.

The export is a CSV file that was appended to, so it repeats its header
line; the scan drops those lines and keeps every column as verbatim text.
Scoring uses the raw text, with no cleaning or stop-word removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import scoring as S
from moodline.functions.text import first_sentence
from moodline.operators.lexicon import JoinedVocabulary, Vocabulary
from moodline.operators.medians import means_and_medians
from moodline.plans.common import computed_once, table, vocab
from moodline.sources.csv_files import drop_header_lines, typed_export


def export_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of the export, header lines dropped, repeats kept."""
    return drop_header_lines(table(spark, base_dir, "post_export"))


def analyze_export_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported post with its polarity and label."""
    return with_label(export_csv_scan(spark, base_dir), vocab(spark, base_dir))


def with_label(rows: DataFrame, words: Vocabulary | JoinedVocabulary) -> DataFrame:
    """``rows`` with the ``polarity`` of their raw text and its label, ``analysis``."""
    posts, v = words.on(rows)
    scored = posts.select(*rows.columns, S.polarity("text", v).alias("polarity"))
    return scored.withColumn("analysis", S.polarity_label(F.col("polarity")))


def engagement_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per polarity label: its posts, with mean and exact median of their likes and reposts."""
    posts = typed_export(export_csv_scan(spark, base_dir)).where("text is not null").select("text", "likes", "reposts")
    labelled = with_label(posts, vocab(spark, base_dir)).select("analysis", "likes", "reposts")
    return means_and_medians(labelled, "analysis", ["likes", "reposts"]).withColumnRenamed("rows", "posts")


def drop_neutral_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed rows without those of polarity exactly 0 (0.0 or -0.0);
    rows without a polarity stay."""
    a = computed_once(analyze_export_table(spark, base_dir))
    return a.where(F.col("polarity").isNull() | (F.col("polarity") != 0.0))


def offline_sentiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per polarity label, ordered by label."""
    a = computed_once(analyze_export_table(spark, base_dir)).where(F.col("analysis").isNotNull())
    return a.groupBy("analysis").agg(F.count(F.lit(1)).alias("n")).orderBy("analysis")


def first_sentence_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of each exported post's raw first sentence."""
    rows = export_csv_scan(spark, base_dir).select("post_id", first_sentence("text").alias("_s"))
    rows, v = vocab(spark, base_dir).on(rows, "_s")
    return rows.select("post_id", S.sentiment_class(S.polarity(F.col("_s"), v)).alias("sentence_class"))
