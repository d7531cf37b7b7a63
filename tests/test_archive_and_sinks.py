"""Archive layout, idempotent appends, compaction, upserts and CSV folders."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from moodline.plans.feed import archive_rows_of
from moodline.schemas import ARCHIVE, MESSAGES
from moodline.sources import archive as A
from moodline.sources import upsert
from moodline.sources.csv_files import append_csv, drop_header_lines, read_csv_folder

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def rows(spark, specs):
    data = [(f"id{o}", f"text {o}", "a;", T0, lo, hi, o, t, p, 1) for (t, p, lo, hi, o) in specs]
    return spark.createDataFrame(data, ARCHIVE)


def data_files(root):
    return [f for f in glob.glob(f"{root}/**/*.parquet", recursive=True) if "/_" not in f[len(root):]]


def test_missing_archive_is_empty(spark, scratch):
    df = A.read_archive(spark, f"{scratch}/none")
    assert df.count() == 0 and df.schema == A.read_archive(spark, f"{scratch}/none").schema


def test_empty_batch_writes_nothing(spark, scratch):
    root = f"{scratch}/archive"
    assert A.append_archive(spark, rows(spark, []), root) is False
    assert not os.path.exists(root)


def test_idempotent_append_twice_equals_once(spark, scratch):
    root = f"{scratch}/archive"
    A.append_archive(spark, rows(spark, [("t", 0, 0, 3, 0), ("t", 0, 0, 3, 0)]), root)
    batch = rows(spark, [("t", 0, 0, 3, 0), ("t", 0, 1, 3, 1), ("t", 0, 1, 3, 2), ("t", 1, 5, 6, 5)])
    A.append_archive_idempotent(spark, batch, root)
    A.append_archive_idempotent(spark, batch, root)
    got = sorted((r.topic, r.kafka_partition, r.kafka_offset) for r in A.read_archive(spark, root).collect())
    assert got == [("t", 0, 0), ("t", 0, 0), ("t", 0, 1), ("t", 0, 2), ("t", 1, 5)]


def test_a_new_batch_is_appended_without_a_join_to_the_archive(spark, scratch):
    root = f"{scratch}/archive"
    A.append_archive(spark, rows(spark, [("t", 0, 0, 3, 0), ("t", 0, 3, 9, 7)]), root)
    # Made-up rows: repeats within the batch and rows without an offset are kept.
    batch = rows(spark, [("t", 0, 1, 3, 1), ("t", 0, 1, 3, 1), ("t", 1, 0, 1, 0), ("t", 1, 0, 1, None)])
    assert A.new_rows(spark, batch, root) is batch
    assert A.append_archive_idempotent(spark, batch, root)
    partly = rows(spark, [("t", 0, 1, 3, 1), ("t", 0, 1, 3, 2), ("t", 1, 0, 1, None)])
    A.append_archive_idempotent(spark, partly, root)
    got = sorted((r.kafka_partition, -1 if r.kafka_offset is None else r.kafka_offset) for r in A.read_archive(spark, root).collect())
    assert got == [(0, 0), (0, 1), (0, 1), (0, 2), (0, 7), (1, -1), (1, -1), (1, 0)]


def test_archive_rows_are_not_shuffled_to_get_their_range(spark):
    # Made-up messages of one busy log partition and a quiet one.
    body = b'{"id":"a","text":"t","created_at":"2026-03-01T00:00:00.000Z"}'
    msgs = spark.createDataFrame([(None, body, "t", int(o == 9), o, T0) for o in range(10)], MESSAGES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = archive_rows_of(msgs)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert {(r.kafka_offset, r.from_offset, r.until_offset) for r in found.collect()} == {
            *((o, 0, 9) for o in range(9)), (9, 9, 10)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_several_tasks_write_a_large_folder(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        many = spark.range(0, 20_000, 1, 8).select(
            F.col("id").cast("string").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
            F.lit("a;").alias("tags"), F.lit(T0).alias("created_at"), F.lit(0).cast("long").alias("from_offset"),
            F.lit(20_000).cast("long").alias("until_offset"), F.col("id").alias("kafka_offset"),
            F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.lit(1).alias("day_of_week"))
        A.append_archive(spark, many, f"{scratch}/archive")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(data_files(f"{scratch}/archive")) > 1
    assert A.read_archive(spark, f"{scratch}/archive").count() == 20_000


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    root = f"{scratch}/archive"
    for i in range(6):
        A.append_archive(spark, rows(spark, [("t", 0, i, i + 1, i), ("t", 1, i, i + 1, i)]), root)
    before = sorted(map(tuple, A.read_archive(spark, root).collect()))
    n_before = len(data_files(root))
    target = A.compact_archive(spark, root)
    after = sorted(map(tuple, A.read_archive(spark, root).collect()))
    assert after == before
    assert len(data_files(target)) < n_before
    assert len(data_files(root)) >= n_before  # old files are kept, not deleted


def test_resume_offsets_compare_as_numbers(spark):
    df = rows(spark, [("t", 0, 90, 99, 95), ("t", 0, 99, 100, 99), ("t", 1, 0, 7, 3)])
    got = {(r.topic, r.kafka_partition): r.until_offset for r in A.resume_offsets(df).collect()}
    assert got == {("t", 0): 100, ("t", 1): 7}


def test_upsert_by_key_and_by_batch(spark, scratch):
    path = f"{scratch}/scores"
    b1 = spark.createDataFrame([("k1", 1), ("k2", 1)], "k string, v int")
    b2 = spark.createDataFrame([("k2", 2), ("k3", 2)], "k string, v int")
    for seq, b in enumerate((b1, b2, b1, b2)):
        upsert.append_write(b, path, seq)
    got = sorted(map(tuple, upsert.read_latest_by_key(spark, path, ["k"]).collect()))
    assert got == [("k1", 1), ("k2", 2), ("k3", 2)]
    path2 = f"{scratch}/counts"
    upsert.append_write(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "w int, tag string"), path2, 0)
    upsert.append_write(spark.createDataFrame([(1, "a")], "w int, tag string"), path2, 1,
                        batches=spark.createDataFrame([(1,), (3,)], "w int"))
    got = sorted(map(tuple, upsert.read_latest_by_batch(spark, path2, ["w"]).collect()))
    assert got == [(1, "a"), (2, "c")]


def test_csv_append_one_header_per_file_and_quoting(spark, scratch):
    folder = f"{scratch}/csv"
    # Made-up reply rows with commas, quotes, CR, LF and edge spaces.
    df = spark.createDataFrame([("u1", 'a, "b"'), ("u2", " x\r y "), ("u3", "line\nbreak")],
                               "user string, text string")
    append_csv(df.coalesce(1), folder)
    append_csv(df.coalesce(1), folder)
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    for f in files:
        with open(os.path.join(folder, f), newline="") as fh:
            assert fh.read().count("user,text") == 1
    back = sorted(map(tuple, read_csv_folder(spark, folder, "user string, text string").collect()))
    assert back == sorted(list(map(tuple, df.collect())) * 2)


def test_drop_header_lines(spark):
    cols = ["post_id", "user_name", "posted", "text", "likes", "reposts"]
    df = spark.createDataFrame([tuple(cols), ("1", "u", None, "text", "", "0"), tuple(cols)],
                               ", ".join(f"{c} string" for c in cols))
    assert [r.post_id for r in drop_header_lines(df).collect()] == ["1"]


def test_repair_keeps_each_delivery_once_under_its_weekday(spark, scratch):
    # Made-up rows: (id, text, start, end, offset, weekday); 1 March 2026 is a Sunday.
    specs = [("a", "x", 0, 9, 4, 1), ("a", "x", 0, 9, 4, 3), ("a", "x", 2, 12, 4, 1), ("a", "x", 1, 12, 4, 1),
             ("a", "x", 0, 9, 5, 1), ("a", "X", 0, 9, 4, 1), ("a", None, 0, 9, 4, 2), ("a", None, 0, 9, 4, 2),
             ("b", "y", 0, 9, None, 7), ("b", "y", 0, 9, None, 1), ("b", "y", 0, 12, None, 1)]
    stored = spark.createDataFrame([(i, t, None, T0, lo, hi, o, "t", 0, d) for i, t, lo, hi, o, d in specs], ARCHIVE)
    root = f"{scratch}/archive"
    A.append_archive(spark, stored, root)
    before = A.resume_offsets(A.read_archive(spark, root)).collect()

    def held():
        return sorted(((r.id, r.text, r.from_offset, r.until_offset, r.kafka_offset, r.day_of_week)
                       for r in A.read_archive(spark, root).collect()), key=str)

    old_files = data_files(root)
    for _ in range(2):
        where = A.repair_archive(spark, root)
        assert held() == sorted([("a", "x", 1, 12, 4, 1), ("a", "x", 0, 9, 5, 1), ("a", "X", 0, 9, 4, 1), ("a", None, 0, 9, 4, 1),
                                 ("b", "y", 0, 9, None, 1), ("b", "y", 0, 12, None, 1)], key=str)
    assert A.resume_offsets(A.read_archive(spark, root)).collect() == before
    assert data_files(root) == old_files and os.path.isdir(f"{where}/topic=t/kafka_partition=0/day_of_week=1")
