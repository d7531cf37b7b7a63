"""Shared helpers for the jobs: table access, vocabulary, numeric ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.lexicon import JoinedVocabulary, Vocabulary, vocabulary
from moodline.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def vocab(spark: SparkSession, base_dir: str, with_lexicon: bool = True) -> Vocabulary | JoinedVocabulary:
    """Word lists and lexicon of ``base_dir``."""
    words = table(spark, base_dir, "word_lines")
    lex = table(spark, base_dir, "sentiment_words") if with_lexicon else None
    return vocabulary(words, lex)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its rows passed through a generator.

    Spark copies a computed column into every filter on it and runs both. It
    moves no filter below a generator, so after this the column is computed once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def id_number(c: str | Column = "id") -> Column:
    """A decimal post id as a number (up to 20 digits); null if not numeric."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(20,0)")


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key for tables whose rows with equal key are copies."""
    return df.dropDuplicates([key])
