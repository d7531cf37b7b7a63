"""Word lists and the weighted lexicon.

``load_word_lists`` and ``load_lexicon`` are plain DataFrame jobs. Scoring
looks words up in a ``Vocabulary``. Up to a bound of rows its words are
constants inside the scoring expressions, so what is sent to the executors has a
proven size. Larger word tables are joined: ``Vocabulary.on`` then gives each
text the words of the tables that occur in it, and the same expressions look
them up there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import normalize_text, polarity_tokens

STOP, POSITIVE, NEGATIVE, NEGATOR, INTENSIFIER = (
    "stop", "positive", "negative", "negator", "intensifier")

LISTS = (STOP, POSITIVE, NEGATIVE, NEGATOR, INTENSIFIER)

# Rows up to which word tables are constants of the expressions.
INLINE_LIMIT = 20_000


def load_word_lists(word_lines: DataFrame) -> DataFrame:
    """Clean raw word-list lines into distinct words per list.

    Each line is cleaned like post text ('co.' -> co, 'well-being' ->
    wellbeing, ' The' -> the); lines that become empty are dropped. Stop words
    that are also negators or intensifiers are removed from the stop list, so
    that 'not good' keeps its negation.
    """
    cleaned = (word_lines
               .select("list_name", normalize_text("word").alias("word"))
               .where(F.col("word").isNotNull() & (F.col("word") != ""))
               .distinct())
    modifiers = (cleaned.where(F.col("list_name").isin(NEGATOR, INTENSIFIER))
                 .select("word").distinct())
    stop = cleaned.where(F.col("list_name") == STOP).join(modifiers, "word", "left_anti")
    rest = cleaned.where(F.col("list_name") != STOP)
    return stop.select("list_name", "word").unionByName(rest)


def load_lexicon(sentiment_words: DataFrame, as_fraction: bool = True) -> DataFrame:
    """The weighted lexicon, one row per cleaned word.

    Words are trimmed and lower-cased; on a collision the row whose original
    word is smallest by code points wins. Rows with a null polarity or an
    empty cleaned word are dropped. Weights are fractions (hundredths / 100),
    or the stored integer hundredths with ``as_fraction=False``.
    """
    word = F.lower(F.regexp_replace("word", r"^\s+|\s+$", ""))
    best = (sentiment_words
            .where(F.col("polarity").isNotNull())
            .select(word.alias("clean"),
                    F.struct("word", "polarity", "subjectivity").alias("row"))
            .where(F.col("clean") != "")
            .groupBy("clean").agg(F.min("row").alias("row")))
    scale = 100.0 if as_fraction else 1
    cast = "double" if as_fraction else "int"
    return best.select(
        F.col("clean").alias("word"),
        (F.col("row.polarity") / scale).cast(cast).alias("polarity"),
        (F.col("row.subjectivity") / scale).cast(cast).alias("subjectivity"))


@dataclass(frozen=True)
class Vocabulary:
    """Word lists and lexicon weights as scoring looks them up.

    ``polarity`` and ``subjectivity`` map words to integer hundredths. All are
    constants, or columns that hold the words of each row's text.
    """

    stop: frozenset | Column = frozenset()
    negator: frozenset | Column = frozenset()
    intensifier: frozenset | Column = frozenset()
    positive: frozenset | Column = frozenset()
    negative: frozenset | Column = frozenset()
    polarity: dict | Column = field(default_factory=dict)
    subjectivity: dict | Column = field(default_factory=dict)

    def on(self, df: DataFrame, text_col: str = "text") -> tuple[DataFrame, "Vocabulary"]:
        """``df`` and the vocabulary to score its column ``text_col`` with."""
        return df, self


@dataclass(frozen=True)
class JoinedVocabulary:
    """Word tables that are too large for constants.

    ``words`` has one row per word: ``word``, ``lists``, ``polarity`` and ``subjectivity``.
    """

    words: DataFrame

    def on(self, df: DataFrame, text_col: str = "text") -> tuple[DataFrame, Vocabulary]:
        """``df`` with a column ``_words`` of what the tables say about each text, and a vocabulary over it.

        Every distinct text is looked up once, so a text on very many rows costs
        no more than others. Select the columns you need afterwards.
        """
        keyed = df.withColumn("_text_key", F.sha2(text_col, 256))
        clean = normalize_text(text_col)
        tokens = F.array_distinct(F.concat(F.split(clean, " "), F.regexp_extract_all(clean, F.lit("[a-z]+"), 0),
                                           polarity_tokens(text_col)))
        texts = keyed.where(F.col(text_col).isNotNull()).select("_text_key", text_col).dropDuplicates(["_text_key"])
        found = texts.select("_text_key", F.explode(tokens).alias("word")).join(self.words, "word")

        def held(name: str) -> Column:
            return F.collect_list(F.when(F.array_contains("lists", name), F.col("word"))).alias(name)

        def weights(name: str) -> Column:
            return F.map_from_entries(F.collect_list(
                F.when(F.col(name).isNotNull(), F.struct("word", name)))).alias(name)

        known = found.groupBy("_text_key").agg(*map(held, LISTS), weights("polarity"), weights("subjectivity"))
        packed = known.select("_text_key", F.struct(*known.columns[1:]).alias("_words"))
        names = (*LISTS, "polarity", "subjectivity")
        return (keyed.join(packed, "_text_key", "left").select(*df.columns, "_words"),
                Vocabulary(**{n: F.col(f"_words.{n}") for n in names}))


def vocabulary(word_lines: DataFrame, sentiment_words: DataFrame | None = None,
               limit: int | None = None) -> Vocabulary | JoinedVocabulary:
    """The vocabulary of the raw tables: constants up to ``limit`` words (INLINE_LIMIT), else joined."""
    lists = load_word_lists(word_lines).groupBy("word").agg(F.collect_set("list_name").alias("lists"))
    if sentiment_words is None:
        words = lists.select("*", *(F.lit(None).cast("int").alias(c) for c in ("polarity", "subjectivity")))
    else:
        words = lists.join(load_lexicon(sentiment_words, as_fraction=False), "word", "full")
    limit = INLINE_LIMIT if limit is None else limit
    rows = words.limit(limit + 1).collect()
    if len(rows) > limit:
        return JoinedVocabulary(words)
    return Vocabulary(
        **{name: frozenset(r["word"] for r in rows if name in (r["lists"] or ())) for name in LISTS},
        **{name: {r["word"]: r[name] for r in rows if r[name] is not None} for name in ("polarity", "subjectivity")})
