"""Score posts: clean, strip stop words, class, score pair and result.

``score_text`` is the narrow projection used by every job (batch table,
archive history, stream micro-batch). It needs no shuffle while the word tables
are small enough to be constants.

``polarity_by_join`` gives the polarity alone from joins to the word tables:
tokens are exploded with their two predecessors, joined, summed per row and
joined back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import scoring as S
from moodline.functions.text import normalize_text, polarity_tokens, strip_words
from moodline.operators.lexicon import INTENSIFIER, NEGATOR, JoinedVocabulary, Vocabulary

#: Adds ``sentiment_class`` to rows with a stripped text.
Scorer = Callable[[DataFrame], DataFrame]


def clean_and_strip(text_col: str, vocab: Vocabulary):
    """(clean_text, stripped_text) expressions for a raw text column."""
    clean = normalize_text(text_col)
    return clean, strip_words(clean, vocab.stop)


def lexicon_scorer(vocab: Vocabulary, text_col: str = "text") -> Scorer:
    """Adds ``sentiment_class`` by the polarity of the cleaned text."""
    def score(rows: DataFrame) -> DataFrame:
        scored = rows.select("*", S.polarity(F.col(text_col), vocab).alias("_pol"))
        return scored.select(*rows.columns, S.sentiment_class(F.col("_pol")).alias("sentiment_class"))

    return score


def score_text(df: DataFrame, vocab: Vocabulary | JoinedVocabulary, text_col: str = "text",
               keep: list[str] | None = None, text_out: str = "text", scorer: Scorer | None = None) -> DataFrame:
    """Add the stripped text and its class, score pair and result.

    The output has ``keep`` columns (all but ``text_col`` by default), then
    ``text_out`` (stripped text), ``sentiment_class``, ``negative_score``,
    ``positive_score`` and ``result``. Null text gives nulls in all five. A
    ``scorer`` gets the kept columns and the stripped text and adds
    ``sentiment_class`` (0 to 4) in place of the lexicon.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    df, vocab = vocab.on(df, text_col)
    _, stripped = clean_and_strip(text_col, vocab)
    words = [c for c in df.columns if c == "_words" and scorer is None]
    staged = df.select(*keep, *words, stripped.alias(text_out))
    staged = (scorer or lexicon_scorer(vocab, text_out))(staged).select(*keep, text_out, "sentiment_class")
    cls = F.col("sentiment_class")
    pos, neg = S.score_pair(cls)
    return staged.select("*", neg.alias("negative_score"), pos.alias("positive_score"),
                         S.result_of_class(cls).alias("result"))


def polarity_by_join(df: DataFrame, key: str, text_col: str, lexicon: DataFrame,
                     word_lists: DataFrame) -> DataFrame:
    """(key, polarity) by joins instead of inline constants.

    ``lexicon`` is ``load_lexicon(as_fraction=False)``; ``word_lists`` is
    ``load_word_lists``. ``key`` must be unique. One shuffle per join; the
    sum is a partial aggregation, so a long post does not skew it.
    """
    toks = polarity_tokens(text_col)
    exploded = df.select(
        key, F.inline(F.transform(toks, lambda t, i: F.struct(
            t.alias("tok"), F.get(toks, i - 1).alias("p1"), F.get(toks, i - 2).alias("p2")))))
    lex = lexicon.select(F.col("word").alias("tok"), F.col("polarity").cast("long").alias("p"))
    negs = word_lists.where(F.col("list_name") == NEGATOR).select(
        F.col("word").alias("_w"), F.lit(True).alias("_neg"))
    ints = word_lists.where(F.col("list_name") == INTENSIFIER).select(
        F.col("word").alias("_w"), F.lit(True).alias("_int"))
    hits = exploded.join(lex, "tok")
    for col, table, flag in (("p1", negs, "n1"), ("p1", ints, "i1"), ("p2", negs, "n2")):
        t = table.withColumnRenamed(table.columns[1], flag)
        hits = hits.join(t, F.col(col) == F.col("_w"), "left").drop("_w")
    n1, i1, n2 = (F.coalesce(F.col(c), F.lit(False)) for c in ("n1", "i1", "n2"))
    w = (F.when(n1 | (i1 & n2), F.col("p") * -5).when(i1, F.col("p") * 13)
         .otherwise(F.col("p") * 10))
    sums = hits.groupBy(key).agg(F.sum(w).alias("_sum"), F.count(F.lit(1)).alias("_hits"))
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sum") / (F.col("_hits") * 1000)))
    return (df.select(key, text_col).join(sums, key, "left")
            .select(key, F.when(F.col(text_col).isNull(), F.lit(None).cast("double"))
                    .when(F.col("_hits").isNull(), F.lit(0.0))
                    .otherwise(value).alias("polarity")))
