"""Message decoding, replay round trips and both dedup rules."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from moodline.functions.timefmt import format_wire, parse_wire
from moodline.operators.dedup import first_delivery, idle_gap_dedup
from moodline.schemas import MESSAGES
from moodline.sources import messages as M
from moodline.sources.replay import replay_messages

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)

# Message values made up for the tests, some deliberately malformed.
GOOD = b'{"id":"1","text":"hi","tags":"a;","created_at":"2024-01-07T15:04:05.000Z"}'
CASES = [
    (GOOD, None),
    (b'{"id":"1","text":"hi","tags":"a;","created_at":"2024-01-07T15:04:05.000Z","x":[1]}', None),
    (b'{"id":"1","text":"","created_at":"2024-01-07T15:04:05.123+02","withheld":{"c":["de"]}}', None),
    (b'{"id":"1","text":"hi","tags":7,"created_at":"2024-01-07T15:04:05.123+0230"}', None),
    (b'{"id":', "bad_json"), (b"null", "bad_json"), (b"", "bad_json"), (None, "bad_json"),
    # Made-up values that hold an object and more.
    (GOOD + b",0]", "bad_json"), (GOOD + b",0] junk", "bad_json"), (GOOD + b" {}", "bad_json"),
    (GOOD + b"," + GOOD, "bad_json"),
    (b"[" + GOOD + b"]", "bad_json"), (b'\xff{"id":"1"}', "bad_json"),
    (b'{"id":"","text":"hi","created_at":"2024-01-07T15:04:05.000Z"}', "missing_id"),
    (b'{"id":1,"text":"hi","created_at":"2024-01-07T15:04:05.000Z"}', "missing_id"),
    (b'{"text":"hi","created_at":"2024-01-07T15:04:05.000Z"}', "missing_id"),
    (b'{"id":"1","created_at":"2024-01-07T15:04:05.000Z"}', "missing_text"),
    (b'{"id":"1","text":null,"created_at":"2024-01-07T15:04:05.000Z"}', "missing_text"),
    (b'{"id":"1","text":"hi","created_at":"2024-01-07T15:04:05Z"}', "bad_created_at"),
    (b'{"id":"1","text":"hi","created_at":"2024-02-30T15:04:05.000Z"}', "bad_created_at"),
    (b'{"id":"1","text":"hi","created_at":"2024-01-07T24:04:05.000Z"}', "bad_created_at"),
    (b'{"id":"1","text":"hi","created_at":1704639845000}', "bad_created_at"),
    (b'{"id":"1","text":"hi","created_at":"yesterday"}', "bad_created_at"),
    (b'{"id":"1","text":"hi"}', "bad_created_at"),
]


def messages(spark, values):
    rows = [(None, v, "t", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_reasons_and_partition_of_messages(spark):
    df = messages(spark, [v for v, _ in CASES])
    posts, rejects = M.split_decoded(df)
    got = {r.kafka_offset: r.reason for r in rejects.collect()}
    want = {i: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == want
    accepted = {r.kafka_offset for r in posts.collect()}
    assert accepted == {i for i, (_, reason) in enumerate(CASES) if not reason}


def test_decoded_fields(spark):
    rows = {r.kafka_offset: r for r in M.decode_messages(messages(spark, [v for v, _ in CASES[:4]])).collect()}
    assert rows[0].created_at.replace(tzinfo=UTC) == dt.datetime(2024, 1, 7, 15, 4, 5, tzinfo=UTC) \
        or rows[0].created_at == dt.datetime(2024, 1, 7, 15, 4, 5)
    assert rows[2].text == "" and rows[2].tags is None and '"c"' in rows[2].withheld
    assert rows[3].tags is None
    assert rows[1].withheld is None


def test_wire_format_keeps_24_hour_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 15, 4, 5, 123456, tzinfo=UTC),),
                                (dt.datetime(2024, 1, 7, 0, 4, 5, tzinfo=UTC),)], "ts timestamp")
    out = df.select(format_wire("ts").alias("w")).withColumn("back", parse_wire("w")).collect()
    assert [r.w for r in out] == ["2024-01-07T15:04:05.123Z", "2024-01-07T00:04:05.000Z"]
    assert out[0].back.microsecond == 123000


def test_replay_then_decode_round_trip(spark):
    # Made-up stored posts, with padding, quotes, control characters and nulls.
    posts = spark.createDataFrame(
        [("1", ' padded "quoted" \\ text\r\n\t', "a;B; c", T0),
         ("2", "ünïcødé 😀", None, T0 + dt.timedelta(microseconds=987654)),
         ("3", None, "x;", T0), ("4", "no time", "y;", None)],
        "id string, text string, tags string, created_at timestamp")
    msgs = replay_messages(posts).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("replay").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(T0).cast("timestamp").alias("timestamp"))
    posts_out, rejects = M.split_decoded(msgs)
    got = {r.id: r for r in posts_out.collect()}
    assert set(got) == {"1", "2"}
    assert got["1"].text == ' padded "quoted" \\ text\r\n\t' and got["1"].tags == "a;B; c"
    assert got["2"].created_at.microsecond == 987000
    assert sorted(r.reason for r in rejects.collect()) == ["bad_created_at", "missing_text"]


def brute_idle(rows, gap_us=3_600_000_000):
    """Keep a delivery unless an earlier one of its id arrived within the gap."""
    rows = sorted(rows, key=lambda r: (r[1], r[2], r[3], r[4]))
    kept, seen = [], {}
    for r in rows:
        prev = seen.get(r[0])
        if prev is None or (r[1] - prev).total_seconds() * 1e6 > gap_us:
            kept.append(r)
        seen[r[0]] = r[1]
    return kept


def delivery_rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.35 else f"id{rnd.randint(0, 40)}"
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 2))
        rows.append((key, ts, "t", rnd.randint(0, 2), i))
    rows.append(("tie", T0, "t", 0, 10_000))
    rows.append(("tie", T0, "t", 1, 10_001))
    rows.append(("edge", T0, "t", 0, 10_002))
    rows.append(("edge", T0 + dt.timedelta(hours=1), "t", 0, 10_003))
    rows.append(("edge", T0 + dt.timedelta(hours=2, microseconds=1), "t", 0, 10_004))
    return rows


def test_idle_gap_dedup_matches_brute_force(spark):
    rows = delivery_rows()
    df = spark.createDataFrame(rows, "id string, ingest_ts timestamp, topic string, "
                                     "kafka_partition int, kafka_offset long")
    got = sorted(r.kafka_offset for r in idle_gap_dedup(df).collect())
    assert got == sorted(r[4] for r in brute_idle(rows))
    assert 10_001 not in got and 10_003 not in got and 10_004 in got


def test_first_delivery_keeps_earliest_own_fields(spark):
    rows = [("a", T0 + dt.timedelta(minutes=5), "t", 0, 1, "late"),
            ("a", T0, "t", 1, 2, "first"), ("a", T0, "t", 1, 3, "same time, later offset"),
            ("b", T0, "t", 0, 4, "only")]
    df = spark.createDataFrame(rows, "id string, ingest_ts timestamp, topic string, "
                                     "kafka_partition int, kafka_offset long, text string")
    got = {r.id: r.text for r in first_delivery(df).collect()}
    assert got == {"a": "first", "b": "only"}


def test_decoding_takes_exactly_one_object(spark):
    # Made-up messages: one good object, then the same with something after it.
    good = '{"id":"1","id":"2","text":"t","created_at":"2026-03-01T00:00:00.000Z"}'
    values = [good, " " + good + " ", good + " junk", good + good, good + "}", good + "," + good, good + ",0"]
    rows = [(None, v.encode(), "t", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    from moodline.sources import messages as M
    assert sorted((r.kafka_offset, r.id) for r in M.decode_messages(df).collect()) == [(0, "2"), (1, "2")]
    assert {r.reason for r in M.quarantine_rejects(df).collect()} == {"bad_json"}


def test_wire_time_is_utc_at_clock_change(spark):
    from pyspark.sql import functions as F
    from moodline.functions.timefmt import format_wire
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(format_wire(F.timestamp_seconds(F.lit(1762065000)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got.startswith("2025-11-02T06:30:00")


def test_csv_folder_keeps_empty_text(spark, scratch):
    from moodline.sources.csv_files import append_csv, read_csv_folder
    rows = [("a", ""), ("b", None), ("c", 'say "x", y')]
    append_csv(spark.createDataFrame(rows, "user string, text string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv_folder(spark, f"{scratch}/csv", "user string, text string").collect())) == rows


def test_each_field_is_looked_up_and_parsed_once(spark):
    # Made-up messages: fields of other types, null or empty, and one message twice.
    post = '{"id":%s,"text":%s,"tags":%s,"created_at":%s,"withheld":%s}'
    time = '"2026-03-01T00:00:00.000Z"'
    values = [post % v for v in [('"a"', '"t"', "7", time, "null"), ('"a"', '"t"', "7", time, "null"),
                                 ('"b"', '""', '"x;"', time, '{"in":1}'), ("1", '"t"', "null", time, "null"),
                                 ('""', '"t"', "null", time, "null"), ('"c"', "null", "null", time, "null"),
                                 ('"d"', '"t"', "null", "5", "null"), ('"e"', '"t"', "null", '"2026-02-30T00:00:00.000Z"', "null")]]
    found = M.with_decoded(messages(spark, [v.encode() for v in values]))
    rows = sorted(found.collect(), key=lambda r: r.offset)
    assert [r.reason for r in rows] == [None] * 3 + ["missing_id"] * 2 + ["missing_text"] + ["bad_created_at"] * 2
    assert [(r.id, r.text, r.tags, r.withheld) for r in rows[:3]] == [("a", "t", None, None)] * 2 + [("b", "", "x;", '{"in":1}')]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert {n: plan.count(f".{n}, VariantType") for n in M.DECODED[:-1]} == dict.fromkeys(M.DECODED[:-1], 1)
    assert plan.count("gettimestamp(") == 1
