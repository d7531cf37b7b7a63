"""Per-tag sentiment counts.

One aggregation with three conditional counts replaces three filtered
aggregations and two joins; its partial step runs before the shuffle, so a
hot tag costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ("neg", "pos", "neu")


def class_counts(result_col: str = "result"):
    r = F.col(result_col)
    return [F.count_if(r == -1).alias("neg"), F.count_if(r == 1).alias("pos"),
            F.count_if(r == 0).alias("neu")]


def tag_sentiment_counts(tag_rows: DataFrame, by: tuple[str, ...] = ("tag",),
                         result_col: str = "result") -> DataFrame:
    """neg, pos and neu per group; tags with zero in some class stay."""
    return tag_rows.groupBy(*by).agg(*class_counts(result_col))


def complete_only(counts: DataFrame) -> DataFrame:
    """Rows whose neg, pos and neu are all above zero (tags seen in all
    three classes), values unchanged."""
    return counts.where((F.col("neg") > 0) & (F.col("pos") > 0) & (F.col("neu") > 0))


def interval_counts(tag_rows: DataFrame, ts_col: str = "ingest_ts",
                    interval: str = "20 seconds") -> DataFrame:
    """Counts per epoch-aligned arrival interval and tag."""
    w = F.window(ts_col, interval)
    return (tag_rows.groupBy(w.alias("w"), "tag").agg(*class_counts())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "tag", "neg", "pos", "neu"))


def interval_row_counts(tag_rows: DataFrame, ts_col: str = "ingest_ts",
                        interval: str = "20 seconds") -> DataFrame:
    """Scored tag rows per epoch-aligned arrival interval."""
    w = F.window(ts_col, interval)
    return (tag_rows.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), "rows"))


def result_message(tag: str = "tag") -> F.Column:
    """'[tag:pos:neg:neu]' with decimal counts; pos comes before neg."""
    return F.format_string("[%s:%d:%d:%d]", F.col(tag), F.col("pos"), F.col("neg"), F.col("neu"))
