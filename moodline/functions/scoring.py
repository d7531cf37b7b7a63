"""Lexicon scoring as column expressions over token arrays.

The lexicon is a constant map and the word lists are constant sets (or, for
large word tables, columns of each row), so a post is scored by array functions
in the JVM, with no UDF, no explode and no shuffle. Each score is one left-to-right ``aggregate`` over the tokens whose
accumulator carries the running sums and the two previous tokens, so the
token array is built once and walked once. Scores are summed as integers and
divided once, so a post whose hits cancel scores exactly 0.0.

The scorer is lexicon-based in the style of Taboada et al. (2011): a hit is
a token found in the lexicon with weight p in hundredths; its weight is 10p,
13p right after an intensifier, and -5p right after a negator or after a
negator followed by an intensifier. Polarity is the weight sum divided by
1000 x hits, clamped to [-1, 1].

Pass plain column references as text: an expression passed in is evaluated
as often as it is referenced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.text import polarity_tokens, space_tokens
from moodline.operators.lexicon import Vocabulary

# Class bands over polarity: 0 very negative .. 4 very positive.
BAND_EDGES = (-0.6, -0.2, 0.2, 0.6)



def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _const_map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,int>")
    keys = sorted(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(int(d[k])) for k in keys]))


def _member(x: Column, words) -> Column:
    if isinstance(words, Column):
        return F.coalesce(F.array_contains(words, x), F.lit(False))
    return F.coalesce(x.isin(sorted(words)), F.lit(False)) if words else F.lit(False)


def _lookup(tokens: Column, d: dict) -> Column:
    """Tokens paired with their lexicon value (null when absent). A hash-set
    test comes first, so the constant map is searched only for hits."""
    if isinstance(d, Column):
        return F.transform(tokens, lambda t: F.struct(t.alias("t"), F.try_element_at(d, t).cast("long").alias("p")))
    m = _const_map(d)
    keys = sorted(d)

    def pair(t):
        value = F.when(_member(t, keys), F.try_element_at(m, t)) if keys else F.lit(None)
        return F.struct(t.alias("t"), value.cast("long").alias("p"))

    return F.transform(tokens, pair)


def polarity_of_tokens(tokens: Column, vocab: Vocabulary) -> Column:
    """Polarity of a token array (null array gives null)."""
    init = F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("h"),
                    F.lit(None).cast("string").alias("p1"), F.lit(None).cast("string").alias("p2"))

    def step(acc, x):
        p = x["p"]
        neg1 = _member(acc["p1"], vocab.negator)
        int1 = _member(acc["p1"], vocab.intensifier)
        neg2 = _member(acc["p2"], vocab.negator)
        w = (F.when(p.isNull(), F.lit(0).cast("long"))
             .when(neg1 | (int1 & neg2), p * -5)
             .when(int1, p * 13).otherwise(p * 10))
        return F.struct((acc["s"] + w).alias("s"),
                        (acc["h"] + F.when(p.isNull(), 0).otherwise(1)).alias("h"),
                        x["t"].alias("p1"), acc["p1"].alias("p2"))

    def finish(acc):
        value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), acc["s"] / (acc["h"] * 1000)))
        return F.when(acc["h"] == 0, F.lit(0.0)).otherwise(value)

    return F.aggregate(_lookup(tokens, vocab.polarity), init, step, finish)


def polarity(text: Column | str, vocab: Vocabulary) -> Column:
    """Polarity in [-1, 1] of raw text; null text gives null."""
    c = _col(text)
    return F.when(c.isNull(), _null_double()).otherwise(polarity_of_tokens(polarity_tokens(c), vocab))


def subjectivity(text: Column | str, vocab: Vocabulary) -> Column:
    """Mean subjectivity of the hits that carry one, in [0, 1]; no such hit
    gives 0.0 and null text null. Modifiers do not change it."""
    c = _col(text)
    init = F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n"))
    agg = F.aggregate(
        _lookup(polarity_tokens(c), vocab.subjectivity), init,
        lambda acc, x: F.struct((acc["s"] + F.coalesce(x["p"], F.lit(0))).alias("s"),
                                (acc["n"] + F.when(x["p"].isNull(), 0).otherwise(1)).alias("n")),
        lambda acc: F.when(acc["n"] == 0, F.lit(0.0)).otherwise(acc["s"] / (acc["n"] * 100)))
    return F.when(c.isNull(), _null_double()).otherwise(agg)


def sentiment_class(p: Column) -> Column:
    """Class 0..4 from a polarity column; band edges compare exactly."""
    a, b, c, d = BAND_EDGES
    return (F.when(p.isNull(), F.lit(None).cast("int"))
            .when(p <= a, F.lit(0)).when(p <= b, F.lit(1))
            .when(p < c, F.lit(2)).when(p < d, F.lit(3)).otherwise(F.lit(4)))


def score_pair(cls: Column) -> tuple[Column, Column]:
    """(positive_score, negative_score) of a class column: (2, 1) for 3 or 4,
    (1, 2) for 0 or 1, (1, 1) for 2; null class gives nulls."""
    pos = F.when(cls.isNull(), _null_double()).when(cls >= 3, 2.0).otherwise(1.0)
    neg = F.when(cls.isNull(), _null_double()).when(cls <= 1, 2.0).otherwise(1.0)
    return pos, neg


def result_of_class(cls: Column) -> Column:
    """The result a class leads to: -1 for 0 or 1, 1 for 3 or 4, 0 for 2."""
    return (F.when(cls.isNull(), F.lit(None).cast("int"))
            .when(cls <= 1, F.lit(-1)).when(cls >= 3, F.lit(1)).otherwise(F.lit(0)))


def result_label(negative_score: Column, positive_score: Column) -> Column:
    """-1 when the negative score is higher, 1 when lower, 0 on a tie."""
    return (F.when(negative_score.isNull() | positive_score.isNull(), F.lit(None).cast("int"))
            .when(negative_score > positive_score, F.lit(-1))
            .when(negative_score < positive_score, F.lit(1))
            .otherwise(F.lit(0)))


def polarity_label(p: Column) -> Column:
    """Negative below 0, Neutral at 0, Positive above; null stays null."""
    return (F.when(p < 0, F.lit("Negative")).when(p == 0, F.lit("Neutral"))
            .when(p > 0, F.lit("Positive")))


def hit_counts(text: Column | str, vocab: Vocabulary) -> Column:
    """struct(tokens, pos, neg) over single-space tokens; repeats count.
    Null text gives null."""
    c = _col(text)
    init = F.struct(F.lit(0).cast("long").alias("tokens"), F.lit(0).cast("long").alias("pos"),
                    F.lit(0).cast("long").alias("neg"))
    agg = F.aggregate(
        space_tokens(c), init,
        lambda acc, t: F.struct(
            (acc["tokens"] + 1).alias("tokens"),
            (acc["pos"] + F.when(_member(t, vocab.positive), 1).otherwise(0)).alias("pos"),
            (acc["neg"] + F.when(_member(t, vocab.negative), 1).otherwise(0)).alias("neg")))
    return F.when(c.isNotNull(), agg)


def negative_ratio_of_counts(counts: Column) -> Column:
    """Negative hits / tokens from a ``hit_counts`` struct; null when there
    are no tokens or no text."""
    return F.when(counts["tokens"] > 0, counts["neg"] / counts["tokens"])
