"""Counts, top lists and estimates against sums in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodline.plans import archive, feed, replies, store
from moodline.plans.common import table


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def results(rows, key):
    """Per key, how many of ``rows`` have result -1, 1 and 0."""
    found = defaultdict(Counter)
    for r in rows:
        found[key(r)][r.result] += 1
    return {k: (c[-1], c[1], c[0]) for k, c in found.items()}


def test_interval_counts(spark, base):
    position = ["topic", "kafka_partition", "kafka_offset"]
    arrivals = feed.decode_messages(spark, base).select(*position, F.unix_micros("ingest_ts").alias("at"))
    rows = feed.scored_deliveries(spark, base).join(arrivals, position).select("at", "tag", "result").collect()
    length = 20_000_000
    want = results(rows, lambda r: (r.at // length * length, r.tag))
    got = feed.interval_tag_counts(spark, base).select(
        F.unix_micros("window_start").alias("start"), F.unix_micros("window_end").alias("end"),
        "tag", "neg", "pos", "neu").collect()
    assert {(r.start, r.tag): (r.neg, r.pos, r.neu) for r in got} == want
    assert len(got) == len(want) and all(r.end == r.start + length for r in got)
    sizes = feed.batch_scored_row_counts(spark, base).select(F.unix_micros("window_start"), "rows").collect()
    assert dict(map(tuple, sizes)) == Counter(r.at // length * length for r in rows)


def test_archive_counts(spark, base):
    rows = archive.archive_history_rescoring(spark, base).withColumn("day", F.to_date("created_at")).select(
        "day", "id", "tag", "result").collect()
    days = archive.archive_daily_tag_sentiment(spark, base).collect()
    assert {(r.day, r.tag): (r.neg, r.pos, r.neu) for r in days} == results(rows, lambda r: (r.day, r.tag))
    ids = defaultdict(set)
    for r in rows:
        ids[r.day, r.tag].add(r.id)
    assert {(r.day, r.tag): r.posts for r in days} == {k: len(v) for k, v in ids.items()}
    weekdays = archive.archive_weekday_tag_counts(spark, base).collect()
    assert {(r.day_of_week, r.tag): (r.neg, r.pos, r.neu) for r in weekdays} == results(
        rows, lambda r: (r.day and r.day.isoweekday() % 7 + 1, r.tag))


def test_estimates_per_tag_stay_within_their_error(spark, base):
    ids, n = defaultdict(set), Counter()
    for r in feed.decode_messages(spark, base).select("id", "tags").collect():
        for tag in (r.tags or "").split(";"):
            if tag:
                ids[tag].add(r.id)
                n[tag] += 1
    distinct = {r.tag: r.distinct_posts for r in feed.approx_distinct_posts_per_tag(spark, base).collect()}
    assert distinct.keys() == ids.keys()
    assert all(abs(distinct[t] - len(s)) <= 0.05 * len(s) for t, s in ids.items())
    top = {r.tag: r.est_rows for r in feed.approx_top_tags(spark, base).collect()}
    slack = 0.005 * n.total()
    least = n.most_common(20)[-1][1]
    assert len(top) == min(20, len(n))
    assert all(n[t] >= least - slack and abs(rows - n[t]) <= slack for t, rows in top.items())


def test_polarity_quantiles_stay_within_their_rank_error(spark, base):
    values = sorted(r.polarity for r in store.post_polarity(spark, base).collect() if r.polarity is not None)
    got = store.approx_polarity_quantiles(spark, base).collect()
    assert len(got) == 7
    for r in got:
        below, upto = bisect_left(values, r.polarity), bisect_right(values, r.polarity)
        assert below < upto and below <= (r.q + 0.01) * len(values) and upto >= (r.q - 0.01) * len(values)


def test_reply_distribution(spark, base):
    score = store.S.polarity("text", store.vocab(spark, base)).alias("p")
    want = {r.target_id.strip(): Counter() for r in table(spark, base, "reply_targets").collect()}
    for r in replies.replies_to_targets(spark, base).select("in_reply_to_id", score).collect():
        want[r.in_reply_to_id]["replies"] += 1
        want[r.in_reply_to_id][(r.p > 0) - (r.p < 0) if r.p is not None else None] += 1
    got = replies.reply_sentiment_distribution(spark, base).collect()
    assert {r.target_id: (r.replies, r.negative, r.neutral, r.positive) for r in got} == {
        t: (c["replies"], c[-1], c[0], c[1]) for t, c in want.items()}
