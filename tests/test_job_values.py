"""What jobs return that have no reference SQL, against plain Python."""

import datetime as dt
from moodline.plans import  replies, store
from moodline.plans.common import vocab
from moodline.schemas import POSTS, REPLY_SEARCH, REPLY_TARGETS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_posts_that_a_replay_would_change(spark, scratch):
    # Made-up posts; times come back to the millisecond.
    posts = [("1", "a\n\"b\"\\ é \x00 😀", "x;", T0 + dt.timedelta(microseconds=1234)), ("2", None, "x;", T0),
             ("3", "a", None, T0), ("4", "a", "", None), ("5", None, None, None), ("6", "", "", T0)]
    spark.createDataFrame(posts, POSTS).write.parquet(f"{scratch}/post_store.parquet")
    got = {r.id: r.reason for r in store.replay_roundtrip_mismatches(spark, scratch).collect()}
    assert got == {"2": "missing_text", "4": "bad_created_at", "5": "missing_text"}


def test_export_holds_the_newest_replies_to_the_accounts_targets(spark, scratch):
    # Made-up posts: 120 addressed to one account, every third a reply to one of its targets.
    found = [(str(i), f"u{i}", f"line {i}\nnext, \"quoted\"", "Shop" if i % 2 else "shop", ["T1", None, "T2"][i % 3],
              T0 + dt.timedelta(minutes=i)) for i in range(120)]
    found += [("900", "u", "to another", "else", "T1", T0), found[5]]
    spark.createDataFrame(found, REPLY_SEARCH).write.parquet(f"{scratch}/reply_search.parquet")
    spark.createDataFrame([("T1\n", "SHOP", T0), ("T2", "else", T0)], REPLY_TARGETS).write.parquet(f"{scratch}/reply_targets.parquet")
    got = sorted(map(tuple, replies.reply_export(spark, scratch, f"{scratch}/out", "shop").collect()))
    assert got == sorted((f"u{i}", f"line {i} next, \"quoted\"") for i in range(20, 120) if i % 3 == 0)
