"""Cleaning, stop words, tags, tokens and lexicon scoring on small rows."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from moodline.functions import scoring as S
from moodline.functions.tags import explode_tags, tag_array
from moodline.functions.text import (first_sentence, flatten_newlines, normalize_text,
                                     space_tokens, strip_words)
from moodline.operators import counts as C
from moodline.operators.lexicon import Vocabulary
from moodline.operators.scoring import polarity_by_join, score_text

# A small vocabulary made up for the tests.
VOCAB = Vocabulary(
    stop=frozenset("a and at i is it just of the this what".split()),
    negator=frozenset({"not", "no", "never"}), intensifier=frozenset({"very"}),
    positive=frozenset({"great", "love", "good"}),
    negative=frozenset({"poor", "bad", "hate", "terrible", "awful"}),
    polarity={"great": 80, "love": 70, "good": 50, "poor": -40, "bad": -50, "hate": -70,
              "terrible": -90, "awful": -90},
    subjectivity={"great": 70, "love": 80, "good": 60, "poor": 50, "bad": 60, "hate": 90,
                  "terrible": 90})


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("raw, clean", [
    ("RT @Bob: Don't STOP!! #Go2024", "rt bob dont stop go"),
    ("see https://t.co/Ab1", "see httpstcoab"),
    ("\t A\r\nB\tC\n", "a b\tc"),
    ("Café 42 ok", "caf  ok"),
    ("123 !!!", ""),
    (None, None),
])
def test_normalize_text(spark, raw, clean):
    assert one(spark, normalize_text("t"), raw) == clean


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB \t\r\n.!é1'x\x0b\x0c")), max_size=30))
def test_normalize_is_idempotent(spark, text):
    once = one(spark, normalize_text("t"), text)
    assert one(spark, normalize_text("t"), once) == once


@pytest.mark.parametrize("clean, stripped", [
    ("the theme is good", " theme  good"),
    ("the is", " "),
    ("isthe this", "isthe "),
    (None, None),
])
def test_strip_words(spark, clean, stripped):
    assert one(spark, strip_words("t", VOCAB.stop), clean) == stripped


def test_strip_words_treats_entries_literally(spark):
    # An entry like "co." cleans to "co"; it must not delete "cop".
    assert one(spark, strip_words("t", {"co"}), "co cop") == " cop"


@pytest.mark.parametrize("tags, out", [
    ("a;b;", ["a", "b"]), ("a;a;", ["a", "a"]), ("a;bc", ["a", "bc"]), ("a;;b;", ["a", "b"]),
    (";", []), ("", []), ("A; b;", ["A", " b"]),
])
def test_tag_array(spark, tags, out):
    assert one(spark, tag_array("t"), tags) == out


def test_explode_tags_positions_and_null(spark):
    df = spark.createDataFrame([("1", "a;;b;"), ("2", None), ("3", ";")], "id string, tags string")
    rows = sorted(explode_tags(df, keep=["id"]).collect())
    assert [tuple(r) for r in rows] == [("1", 0, "a"), ("1", 1, "b")]


@pytest.mark.parametrize("text, tokens", [
    ("bad bad day", ["bad", "bad", "day"]), (" day  bad", ["", "day", "", "bad"]),
    ("bad  ", ["bad"]), ("", [""]), (" ", []), ("a\tb", ["a\tb"]),
])
def test_space_tokens(spark, text, tokens):
    assert one(spark, space_tokens("t"), text) == tokens


@pytest.mark.parametrize("text, ratio", [
    ("bad bad day", 2 / 3), (" day  bad", 0.25), ("bad  ", 1.0), ("", 0.0), (" ", None), (None, None),
])
def test_negative_ratio(spark, text, ratio):
    got = one(spark, S.negative_ratio_of_counts(S.hit_counts(F.col("t"), VOCAB)), text)
    assert got == pytest.approx(ratio) if ratio is not None else got is None


@pytest.mark.parametrize("text, p", [
    ("What a GREAT day, love it!", 0.75), ("A very poor show", -0.52), ("This is not good", -0.25),
    ("good start, bad finish", 0.0), ("Doors open at 9:30", 0.0), ("not very good", -0.25),
    ("Awful, just AWFUL.", -0.9), (None, None),
])
def test_polarity_rule(spark, text, p):
    got = one(spark, S.polarity(F.col("t"), VOCAB), text)
    assert (got is None) if p is None else got == pytest.approx(p)


def test_cancelling_hits_score_exact_zero(spark):
    v = Vocabulary(polarity={"up": 30, "down": -30})
    got = one(spark, S.polarity(F.col("t"), v), "up down")
    assert got == 0.0 and str(got) == "0.0"


def test_subjectivity_ignores_modifiers_and_missing_weights(spark):
    v = Vocabulary(negator=frozenset({"not"}), polarity={"good": 50, "sad": -50},
                   subjectivity={"good": 60})
    assert one(spark, S.subjectivity(F.col("t"), v), "not good sad") == pytest.approx(0.6)
    assert one(spark, S.subjectivity(F.col("t"), v), "nothing here") == 0.0


@pytest.mark.parametrize("p, cls", [(-0.6, 0), (-0.59, 1), (-0.2, 1), (-0.19, 2), (0.19, 2),
                                    (0.2, 3), (0.59, 3), (0.6, 4), (None, None)])
def test_class_bands(spark, p, cls):
    assert one(spark, S.sentiment_class(F.col("t")), p, "t double") == cls


def test_class_to_scores_and_result(spark):
    df = spark.createDataFrame([(c,) for c in (0, 1, 2, 3, 4)] + [(None,)], "c int")
    pos, neg = S.score_pair(F.col("c"))
    rows = df.select("c", pos.alias("pos"), neg.alias("neg"),
                     S.result_of_class(F.col("c")).alias("r"),
                     S.result_label(neg, pos).alias("r2")).collect()
    got = {r["c"]: (r["pos"], r["neg"], r["r"], r["r2"]) for r in rows}
    assert got == {0: (1.0, 2.0, -1, -1), 1: (1.0, 2.0, -1, -1), 2: (1.0, 1.0, 0, 0),
                   3: (2.0, 1.0, 1, 1), 4: (2.0, 1.0, 1, 1), None: (None, None, None, None)}


def test_first_sentence(spark):
    assert one(spark, first_sentence("t"), "Great day. Bad night") == "Great day"
    assert one(spark, first_sentence("t"), "9.30 is late") == "9.30 is late"
    assert one(spark, first_sentence("t"), "Wow!? ok") == "Wow"


def test_flatten_newlines_keeps_cr(spark):
    assert one(spark, flatten_newlines("t"), "a\nb\r\nc") == "a b\r c"


def test_result_message_format(spark):
    df = spark.createDataFrame([("a", 1, 2, 3)], "tag string, neg long, pos long, neu long")
    assert df.select(C.result_message()).first()[0] == "[a:2:1:3]"


def test_complete_only_drops_partial_tags(spark):
    rows = spark.createDataFrame([("x", -1), ("x", 1), ("x", 0), ("y", -1), ("y", 1)],
                                 "tag string, result int")
    counts = C.tag_sentiment_counts(rows)
    assert sorted(tuple(r) for r in counts.collect()) == [("x", 1, 1, 1), ("y", 1, 1, 0)]
    assert [r.tag for r in C.complete_only(counts).collect()] == ["x"]


def test_join_path_matches_inline_scorer(spark, data_dir):
    from moodline.operators.lexicon import load_lexicon, load_word_lists
    from moodline.plans.common import table, vocab
    base = f"{data_dir}/sf0.01"
    posts = table(spark, base, "post_store").select("id", "text")
    inline = posts.select("id", S.polarity("text", vocab(spark, base)).alias("p"))
    joined = polarity_by_join(posts, "id", "text",
                              load_lexicon(table(spark, base, "sentiment_words"), as_fraction=False),
                              load_word_lists(table(spark, base, "word_lines")))
    a = {r.id: r.p for r in inline.collect()}
    b = {r.id: r.polarity for r in joined.collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k]) for k in a)


def test_score_text_null_text(spark):
    df = spark.createDataFrame([("1", None)], "id string, text string")
    r = score_text(df, VOCAB).first()
    assert (r.text, r.sentiment_class, r.negative_score, r.positive_score, r.result) == (None,) * 5


def test_default_scoring_plan_has_no_python(spark, data_dir):
    from moodline.plans import store
    plan = store.store_sentiment_scoring(spark, f"{data_dir}/sf0.01")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_filters_do_not_repeat_the_scorer(spark, data_dir):
    from moodline.plans import export, store
    base = f"{data_dir}/sf0.001"

    def folds(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("aggregate(")

    scored = folds(store.store_sentiment_scoring(spark, base))
    assert folds(store.posts_of_class(spark, base)) == scored
    assert folds(store.valid_score_posts(spark, base)) == 1
    assert folds(store.approx_polarity_quantiles(spark, base)) == folds(store.post_polarity(spark, base))
    for job in (export.drop_neutral_rows, export.offline_sentiment_report):
        assert folds(job(spark, base)) == folds(store.post_polarity(spark, base))
