"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if no rule rejects it. The order of the rules does not
change that, only its price, so each rule's running time and share of rejected
documents are measured on a sample and the rules that reject most for their
time come first. Everything is a column expression; a document that one rule
rejects is not looked at by those after it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table, stored

#: Documents on which rules are timed; they only decide the order of the rules.
SAMPLE_ROWS = 500
#: Characters of each of them that are used.
SAMPLE_CHARS = 50_000
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_SPACES = "\t\n\x0b\x0c\r "

Rule = Callable[[Column, Column], Column]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), _SPACES[:-1], text)
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def word_chars(text: Column) -> Column:
    """Code points in words."""
    solid = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), _SPACES, text)
    return F.coalesce(F.char_length(solid), F.lit(0)).cast("long")


def symbol_chars(text: Column) -> Column:
    """Characters that mark-up, tables and broken encodings leave behind."""
    return F.coalesce(F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def repeated_words(found: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside a run of ``window`` words that the text has more than once.

    Runs are compared by 64-bit hashes. Most texts repeat none, which a set of
    the hashes shows; in the others equal hashes are found by sorting.
    """
    def count(starts: Column) -> Column:
        more = F.transform(starts, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - x, F.lit(window))))
        return F.aggregate(more, F.lit(0), lambda a, x: a + x)

    def repeats(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = _let(by_hash, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), count)

    # A hash of each word, then of 2, 4, ... words from each place.
    runs, span = F.transform(found, lambda w: F.xxhash64(w)), 1
    while span < window:
        runs = _let(runs, lambda h, by=min(span, window - span): F.zip_with(
            h, F.slice(h, by + 1, F.size(h)), lambda x, y: F.xxhash64(x, y)))
        span *= 2
    runs = F.slice(runs, 1, F.size(found) - (window - 1))
    return F.when(F.size(found) < window, 0).otherwise(_let(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(repeats(r)))).cast("long")


#: Each rule says of a text and its words whether they are rejected.
RULES: dict[str, Rule] = {
    "few words": lambda t, w: F.size(w) < MIN_WORDS,
    "repeated passages": lambda t, w: 100 * repeated_words(w) > MAX_REPEATED_PERCENT * F.size(w),
    "many symbols": lambda t, w: 25 * symbol_chars(t) > F.char_length(t),
    "mostly capitals": lambda t, w: 3 * F.char_length(F.regexp_replace(t, r"[^\p{Lu}]+", "")) > F.char_length(t),
    "stuttering": lambda t, w: 5 * F.size(F.filter(
        w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False)))) > F.size(w),
    "repeated lines": lambda t, w: 2 * repeated_lines(t) > F.size(F.split(t, "\n")),
}


def order_rules(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, those that reject most documents per second first.

    Measured on the first ``sample_rows`` rows of ``docs``; rules that reject
    nothing there come last, the cheapest first.
    """
    # take() looks at no more partitions than it needs; limit() would start on all.
    rows = docs.select(F.substring("text", 1, SAMPLE_CHARS)).take(sample_rows)
    sample = stored(docs.sparkSession.createDataFrame(rows, "text string"), "rule-sample")
    gain = {}
    for name, rule in {"": lambda t, w: F.size(w) < 0, **rules}.items():
        rejected = sample.select(F.count_if(_let(words(F.col("text")), lambda w: rule(F.col("text"), w))))
        rejected.first()
        began = time.perf_counter()
        n = rejected.first()[0]
        gain[name] = (n, time.perf_counter() - began)
    idle = gain.pop("")[1]
    cost = {name: max(took - idle, 1e-3) for name, (_, took) in gain.items()}
    return sorted(rules, key=lambda name: (-gain[name][0] / cost[name], cost[name]))


def passes(text: Column, found: Column, rules: list[Rule]) -> Column:
    """Whether none of ``rules`` rejects ``text`` with the words ``found``; stops at the first that does."""
    return reduce(lambda rest, rule: F.when(F.coalesce(rule(text, found), F.lit(True)), False).otherwise(rest),
                  reversed(rules), F.lit(True))


def keep_good_text(docs: DataFrame, rules: dict[str, Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns.

    A null text has no words and is rejected. Repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    ordered = [rules[name] for name in order_rules(docs, rules, sample_rows)]
    return docs.where(_let(words(F.col("text")), lambda w: passes(F.col("text"), w, ordered)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    docs = corpus_table(spark, sf_dir, "documents")
    rest = {k: v for k, v in RULES.items() if k not in ("few words", "repeated passages")}
    ordered = [rest[name] for name in order_rules(docs, rest)]
    text = F.col("text")
    measures = docs.select("doc_id", _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
        passes(text, w, ordered).alias("good"))).alias("m"),
        word_chars(text).alias("word_chars"), symbol_chars(text).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"))
    failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    return measures.select(
        "doc_id", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("m.good")).alias("kept"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the rows that a quality rule rejects."""
    return keep_good_text(docs)
