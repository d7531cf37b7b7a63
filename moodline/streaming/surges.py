"""Alerts for tags that suddenly get far more negative posts than in the day before.

Two streams. The first scores the message log and writes, per micro-batch, how
many rows and negative rows each tag and hour got. The second adds these up in
Spark's state store, where each count also goes to the 24 hours after its own, so
an hour and the day before it stand on one row. Every changed row goes to the alert
table, whose readers see the latest one: a late delivery can raise an alert for its
own hour, or take back one of the day after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.timefmt import utc_hour
from moodline.operators.lexicon import JoinedVocabulary, Vocabulary
from moodline.plans.common import vocab
from moodline.plans.feed import POST_COLUMNS, score_deliveries
from moodline.session import make_folder, new_run_dir
from moodline.sources import messages as M
from moodline.sources import upsert
from moodline.streaming.dedup import keep_after_gap
from moodline.streaming.jobs import feed_stream, run_query
from moodline.streaming.sinks import append_new_keys, read_if_exists

#: Hours before an hour that it is compared with.
DAY = 24
COUNTS = "tag string, hour_start timestamp, neg long"
ALERTS = "tag string, hour_start timestamp, neg long, previous_neg long, expected double"


def surge(neg: Column, expected: Column, k: float) -> Column:
    """Whether ``neg`` is more than ``k`` deviations of a Poisson count above ``expected`` (taken as 1 at least)."""
    return neg > expected + F.lit(float(k)) * F.sqrt(F.greatest(expected, F.lit(1.0)))


def start_hourly_counts(spark: SparkSession, source: DataFrame, v: Vocabulary | JoinedVocabulary, out_dir: str,
                        trigger: dict | None = None):
    """Count each micro-batch's rows per tag and hour of arrival, repeats removed, into ``out_dir``/hours."""
    def step(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            rows = score_deliveries(keep_after_gap(df, batch_id, f"{out_dir}/_seen"), v)
            counts = rows.groupBy("tag", utc_hour("ingest_ts").alias("hour_start")).agg(F.count_if(F.col("result") == -1).alias("neg"))
            append_new_keys(spark, counts, f"{out_dir}/hours/batch_id={batch_id}", ["tag", "hour_start"])
        finally:
            df.unpersist()

    decoded = M.decode_messages(source).select(*POST_COLUMNS)
    return run_query(decoded.writeStream.foreachBatch(step), f"{out_dir}/_checkpoints/hours", trigger)


def start_alerts(spark: SparkSession, out_dir: str, k: float = 3, trigger: dict | None = None):
    """Keep ``out_dir``/alerts up to date with the counts of ``start_hourly_counts``."""
    make_folder(spark, f"{out_dir}/hours")
    counts = spark.readStream.schema(COUNTS).option("recursiveFileLookup", True).parquet(f"{out_dir}/hours").where("neg > 0")
    later = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(DAY)), lambda h: F.timestamp_seconds(
        F.unix_seconds("hour_start") + h * 3600))).alias("later", "hour_start")
    spread = counts.select("tag", "neg", later)
    own = F.col("later") == 0
    totals = spread.groupBy("tag", "hour_start").agg(
        F.sum(F.when(own, F.col("neg")).otherwise(0)).alias("neg"),
        F.sum(F.when(own, 0).otherwise(F.col("neg"))).alias("previous_neg")).where("neg > 0")
    expected = F.col("previous_neg") / DAY
    rows = totals.select("*", expected.alias("expected"), surge(F.col("neg"), expected, k).alias("surge"))
    builder = rows.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: upsert.append_write(df, f"{out_dir}/alerts", batch_id))
    return run_query(builder, f"{out_dir}/_checkpoints/alerts", trigger)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that hold now. The first day of counts gives none, as there is too little before it."""
    hours = read_if_exists(spark, f"{out_dir}/hours")
    if hours is None or read_if_exists(spark, f"{out_dir}/alerts") is None:
        return spark.createDataFrame([], ALERTS)
    first = hours.agg(F.min("hour_start")).first()[0]
    alerts = upsert.read_latest_by_key(spark, f"{out_dir}/alerts", ["tag", "hour_start"]).where("surge")
    return alerts.where(F.col("hour_start") >= F.lit(first) + F.expr(f"INTERVAL {DAY} HOURS")).select(
        "tag", "hour_start", "neg", "previous_neg", "expected")


def negative_surge_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: float = 3,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts over the stored log: hours in which a tag got far more negative results than in the 24 hours before.

    Running it again with the same ``out_dir`` goes on where it stopped.
    """
    out_dir = out_dir or new_run_dir(spark, "surges")
    start_hourly_counts(spark, feed_stream(spark, base_dir, max_files_per_trigger), vocab(spark, base_dir), out_dir)
    start_alerts(spark, out_dir, k)
    return read_alerts(spark, out_dir)
