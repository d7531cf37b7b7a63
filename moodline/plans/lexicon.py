"""Jobs that turn raw word tables into the lists and weights scoring uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import lexicon as L
from moodline.plans.common import table


def load_word_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, distinct words per list from raw list lines."""
    return L.load_word_lists(table(spark, base_dir, "word_lines"))


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weighted lexicon as fractions."""
    return L.load_lexicon(table(spark, base_dir, "sentiment_words"))
