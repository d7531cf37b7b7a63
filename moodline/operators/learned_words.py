"""Words that tell how people feel, learnt from labelled posts.

A word counts when the mean label of the posts that hold it is reliably off the
mean of all posts: further than ``ERRORS`` standard errors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import normalize_text, polarity_tokens
from moodline.operators.lexicon import INLINE_LIMIT, Vocabulary

ERRORS = 3


@dataclass(frozen=True)
class Labels:
    """Number of labelled posts, the sum of their labels and of the squares."""

    posts: int
    total: int
    squares: int

    @classmethod
    def of(cls, posts: DataFrame) -> "Labels":
        label = F.col("label").cast("long")
        n, total, squares = posts.agg(F.count("label"), F.sum(label), F.sum(label * label)).first()
        return cls(n, total or 0, squares or 0)

    def off(self, n: Column, total: Column) -> Column:
        """How far the mean of ``n`` labels with this sum is from the overall mean."""
        return self._distance(n, total) / (n * F.lit(float(self.posts)))

    def reliable(self, n: Column, total: Column) -> Column:
        """Whether that is more than chance. Whole numbers are compared, so equal means never differ."""
        spread = float(self.posts * self.squares - self.total * self.total)
        return F.pow(self._distance(n, total), F.lit(2.0)) > n * F.lit(ERRORS * ERRORS * spread)

    def _distance(self, n: Column, total: Column) -> Column:
        whole = "decimal(19,0)"
        return (total.cast(whole) * F.lit(self.posts).cast(whole) - n.cast(whole) * F.lit(self.total).cast(whole)).cast("double")


def learn_words(posts: DataFrame) -> DataFrame:
    """``word, posts, polarity`` of the words that are reliably off the mean of ``posts`` (text, label).

    A word counts once per post. ``polarity`` is half its distance from the mean
    label, within [-1, 1]. Rows without text or label teach nothing.
    """
    posts = posts.where("text is not null and label is not null")
    labels = Labels.of(posts)
    words = posts.select(F.col("label").cast("long").alias("label"), F.explode(F.array_distinct(polarity_tokens("text"))).alias("word"))
    n, total = F.col("posts"), F.col("total")
    off = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), labels.off(n, total) / 2))
    return words.groupBy("word").agg(F.count("*").alias("posts"), F.sum("label").alias("total")).where(
        labels.reliable(n, total)).select("word", "posts", off.alias("polarity"))


def learn_vocabulary(posts: DataFrame, limit: int = INLINE_LIMIT) -> Vocabulary:
    """The weighted words that labelled posts (text, label) teach, with text cleaned as scoring cleans it.

    ``limit`` bounds the size of the vocabulary: of more words, those that most posts hold stay.
    """
    known = learn_words(posts.select("label", normalize_text("text").alias("text")))
    rows = known.orderBy(F.desc("posts"), "word").limit(limit).collect()
    return Vocabulary(polarity={r.word: round(r.polarity * 100) for r in rows})
