"""Reply threads against a brute-force walk, and the trained model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodline.operators import classifier as K
from moodline.operators.influence import PASSED_ON, influence
from moodline.operators.learned_words import learn_vocabulary, learn_words
from moodline.plans import model as model_plans
from moodline.plans import replies
from moodline.plans.common import table

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def brute_threads(posts, targets):
    parent = {i: p for i, p in posts}
    out = {}
    for start in parent:
        seen, cur, depth = set(), start, 0
        while True:
            nxt = parent.get(cur)
            if nxt is None or cur in seen:
                break
            seen.add(cur)
            depth += 1
            if nxt in targets:
                out[start] = (nxt, depth)
                break
            if nxt not in parent:
                break
            cur = nxt
    return out


def test_reply_threads_match_brute_force(spark, scratch, monkeypatch):
    # A made-up reply graph: chains, a loop, a chain through a target, dangling links.
    posts = [("r1", "T1"), ("r2", "r1"), ("r3", "r2"), ("x1", "x2"), ("x2", "x1"),
             ("T2", "T1"), ("r4", "T2"), ("d1", "nowhere"), ("r5", "r3"), ("lone", None)]
    targets = {"T1", "T2"}
    search = spark.createDataFrame(
        [(i, "u", "text", "acct", p, T0) for i, p in posts] + [("r1", "u", "text", "acct", "T1", T0)],
        "id string, screen_name string, text string, to_account string, in_reply_to_id string, "
        "created_at timestamp")
    tgt = spark.createDataFrame([(" T1 ", "acct", T0), ("T2", "acct", T0), ("T2", "acct", T0)],
                                "target_id string, account string, added_at timestamp")
    tables = {"reply_search": search, "reply_targets": tgt}
    monkeypatch.setattr(replies, "table", lambda s, b, name: tables[name])
    got = {r.id: (r.target_id, r.depth) for r in replies.reply_threads_to_targets(spark, "unused").collect()}
    assert got == brute_threads(posts, targets)
    assert got["r4"] == ("T2", 1) and got["r5"] == ("T1", 4) and "x1" not in got


def test_filters_stand_below_the_dedup(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for df in (replies.posts_to_account(spark, base, "someone"), replies.replies_to_targets(spark, base)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        dedup = plan.index("Aggregate [id#")
        assert max(plan.find("lower(to_account"), plan.find("Join LeftSemi")) > dedup


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    return base, model_plans.fit_and_save(spark, base)


def test_model_meets_accuracy_bar(spark, fitted):
    base, model_dir = fitted
    pred = model_plans.predict_sentiment_class(spark, base, model_dir).persist()
    n = pred.count()
    assert n >= 1000
    acc = pred.where(F.col("label") == F.col("predicted_class")).count() / n
    top = pred.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert acc >= 0.42 and acc >= top + 0.08
    assert {r[0] for r in pred.select("predicted_class").distinct().collect()} <= {0, 1, 2, 3, 4}


def test_reloaded_model_predicts_as_before(spark, fitted):
    base, model_dir = fitted
    training, held = K.holdout_split(table(spark, base, "training_posts"))
    fresh = K.train(training, learn_vocabulary(training))
    a = {r.sample_id: r.sentiment_class for r in K.predict(fresh, held.select("sample_id", "text")).collect()}
    b = {r.sample_id: r.sentiment_class
         for r in K.predict(K.load(model_dir), held.select("sample_id", "text")).collect()}
    assert a == b


def test_evaluation_laws(spark, fitted):
    base, model_dir = fitted
    ev = model_plans.evaluate_sentiment_classifier(spark, base, model_dir).collect()
    assert [r.label for r in sorted(ev)] == [0, 1, 2, 3, 4]
    assert sum(r.support for r in ev) == sum(r.predicted for r in ev)
    assert all(r.correct <= min(r.support, r.predicted) for r in ev)


def test_influence_solves_its_equations(spark):
    # Made-up accounts: a chain, a loop, a sought-after one and some that address nobody.
    names = [f"a{i}" for i in range(30)]
    links = {(names[i], names[i + 1]) for i in range(10)} | {("a20", "a21"), ("a21", "a20"), ("a21", "a5")}
    links |= {(n, "a25") for n in names[11:20]}
    rows = spark.createDataFrame([*links, ("a0", "a1")], "source string, target string")
    got = {r.account: r for r in influence(rows, spark.createDataFrame([(n,) for n in names], "account string")).collect()}
    sends = {n: [b for a, b in links if a == n] for n in names}
    want = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        idle = sum(want[n] for n in names if not sends[n])
        want = {n: (1 - PASSED_ON + PASSED_ON * idle) / len(names) + PASSED_ON * sum(
            want[a] / len(sends[a]) for a, b in links if b == n) for n in names}
    assert set(got) == set(names) and all(got[n].influence == pytest.approx(want[n], rel=0.01) for n in names)
    assert all(got[n].addressed_by == sum(b == n for _, b in links) for n in names)
    nobody = spark.createDataFrame([], "source string, target string")
    alone = influence(nobody, spark.createDataFrame([("x",), ("y",)], "account string")).collect()
    assert [r.influence for r in alone] == [0.5, 0.5]
    assert influence(nobody, spark.createDataFrame([], "account string")).count() == 0


def test_words_are_learnt_once_per_post(spark):
    posts = [("Good good GO'OD day", 4)] * 30 + [("bad day", 0)] * 30 + [("day", None), (None, 4), ("rare", 4)]
    rows = {r.word: (r.posts, r.polarity) for r in learn_words(spark.createDataFrame(posts, "text string, label int")).collect()}
    mean = 124 / 61
    assert rows == {"good": (30, pytest.approx((4 - mean) / 2)), "bad": (30, pytest.approx(-mean / 2 if mean < 2 else -1.0))}
    assert learn_words(spark.createDataFrame([], "text string, label int")).count() == 0
