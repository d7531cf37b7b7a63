"""Reply groups, medians, top rows and the typed export against plain Python, on rows made up for the tests."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from moodline.operators.medians import means_and_medians
from moodline.operators.ranking import top_per_group
from moodline.operators.reply_groups import reply_groups
from moodline.plans import replies
from moodline.plans.common import table, vocab
from moodline.functions import scoring as S
from moodline.plans.tags import tag_pairs
from moodline.schemas import EXPORT, EXPORT_COLUMNS, REPLY_SEARCH
from moodline.sources.csv_files import append_csv, load_export

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def joined(links: dict) -> dict:
    """Posts by the root of their group, by union-find."""
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for post, parent in links.items():
        root[find(post)] = find(parent if parent is not None else post)
    groups: dict = {}
    for post in links:
        groups.setdefault(find(post), set()).add(post)
    return groups


def made_up_links() -> dict:
    rnd = random.Random(6)
    links = {f"c{i}": f"c{i - 1}" if i else None for i in range(40)}  # a chain
    links |= {f"l{i}": f"l{(i + 1) % 7}" for i in range(7)}  # a loop, with a chain of replies into it
    links |= {f"a{i}": f"a{i + 1}" if i < 20 else "l3" for i in range(21)}
    links |= {"self": "self", "to-self": "self", "x": "y", "y": "x", "lone": None}
    links |= {f"h{i}": "not in the table" for i in range(9)}
    return links | {f"r{i}": rnd.choice([None, f"r{rnd.randrange(60)}", f"gone{rnd.randrange(5)}"]) for i in range(60)}


def test_reply_groups_equal_union_find(spark):
    links = made_up_links()
    rows = reply_groups(spark.createDataFrame(list(links.items()), "id string, in_reply_to_id string")).collect()
    got: dict = {}
    for r in rows:
        got.setdefault(r.group, set()).add(r.id)
    assert len(rows) == len(links) and sorted(map(sorted, got.values())) == sorted(map(sorted, joined(links).values()))
    assert reply_groups(spark.createDataFrame([], "id string, in_reply_to_id string")).count() == 0


def test_conversations_equal_plain_counting(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    rnd, texts = random.Random(7), ["I love it", "I hate it", "window", None]
    links = made_up_links()
    rows = {i: (i, rnd.choice("ab"), rnd.choice(texts), None, p, T0 + dt.timedelta(hours=rnd.randrange(99)))
            for i, p in links.items()}
    spark.createDataFrame([*rows.values(), rows["lone"]], REPLY_SEARCH).write.parquet(f"{scratch}/reply_search.parquet")
    for name in ("word_lines", "sentiment_words"):
        table(spark, base, name).write.parquet(f"{scratch}/{name}.parquet")
    mood = {r.text: r.p for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", S.polarity("text", vocab(spark, base)).alias("p")).collect()}
    want = set()
    for posts in joined(links).values():
        held = [rows[i] for i in posts]
        p = [mood[r[2]] for r in held if mood[r[2]] is not None]
        want.add((min(x for r in held for x in (r[0], r[4]) if x), len(held), len({r[1] for r in held}),
                  min(r[5] for r in held).timestamp(), max(r[5] for r in held).timestamp(),
                  sum(x < 0 for x in p), sum(x == 0 for x in p), sum(x > 0 for x in p)))
    got = replies.conversation_sentiment(spark, scratch).withColumns(
        {c: F.unix_seconds(c).cast("double") for c in ("first_at", "last_at")})
    assert {tuple(r) for r in got.collect()} == want


def test_medians_equal_sorting(spark):
    rnd = random.Random(8)
    rows = [(g, rnd.choice([None, 1, 2, 2, 9, 2 ** 40]), rnd.randrange(5)) for g in "aab" for _ in range(rnd.randint(5, 30))]
    rows += [("one", 3, 4), ("none", None, None)]
    for r in means_and_medians(spark.createDataFrame(rows, "g string, x long, y int"), "g", ["x", "y"]).collect():
        for at, name in ((1, "x"), (2, "y")):
            held = [row[at] for row in rows if row[0] == r.g and row[at] is not None]
            want = (statistics.mean(held), statistics.median(held)) if held else (None, None)
            assert (r[f"mean_{name}"], r[f"median_{name}"]) == want and r.rows == sum(row[0] == r.g for row in rows)


def test_top_rows_are_limited_before_the_shuffle(spark):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr("id % 2 AS g", "id")
    top = top_per_group(df, "g", [F.desc("id")], 3)
    assert sorted(map(tuple, top.collect())) == [(0, 19994, 3), (0, 19996, 2), (0, 19998, 1),
                                                 (1, 19995, 3), (1, 19997, 2), (1, 19999, 1)]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_a_post_with_very_many_tags(spark):
    many = ";".join(f"t{i}" for i in range(2000)) + ";"
    pairs = tag_pairs(spark.createDataFrame([(many,), ("t1;t0;t1;",), ("t1;",), (None,)], "tags string"))
    assert pairs.count() == 2000 * 1999 // 2
    assert [tuple(r) for r in pairs.where("posts > 1").collect()] == [("t0", "t1", 2)]


def test_export_files_load_as_typed_rows(spark, scratch):
    odd = 'a "quoted", text\r\nwith\ttabs \n and lines '
    # posted, likes and reposts as written, and as read.
    cases = [("2026-03-01 10:20:30", "12", "1.2K", "2026-03-01 10:20:30", 12, 1200),
             ("2026-03-01T10:20:30.123Z", "3K", "0.125K", "2026-03-01 10:20:30.123", 3000, 125),
             ("2026-02-30 10:20:30", "", None, None, None, None), ("", "1.2345K", "1,200", None, None, None),
             ("2026-03-01 10:20", " 5", "-5", None, None, None), ("2026-03-01 24:00:00", "5\n", "k", None, None, None),
             (None, "9223372036854775807", "9223372036854775808", None, 2 ** 63 - 1, None),
             ("2026-03-01T10:20:30.123+01", "99999999999999999999K", ".5K", None, None, None)]
    rows = [(f"p{i}", "someone", c[0], odd if i else "", c[1], c[2]) for i, c in enumerate(cases)]
    rows += [rows[0], EXPORT_COLUMNS, ("p9", "x", "x", None, "x", "x")]
    append_csv(spark.createDataFrame(rows, EXPORT), f"{scratch}/csv")
    loaded = load_export(spark, f"{scratch}/csv", ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    assert [t for _, t in loaded.dtypes] == ["string", "string", "timestamp", "string", "bigint", "bigint"]
    got = {r.post_id: (r.text, r.t, r.likes, r.reposts) for r in loaded.withColumn(
        "t", F.col("posted").cast("string")).collect()}
    want = {f"p{i}": (odd if i else "", *c[3:]) for i, c in enumerate(cases)} | {"p9": (None, None, None, None)}
    assert got == want and loaded.count() == len(want)
