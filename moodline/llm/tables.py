"""Reading and storing the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.session import new_run_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows no longer depends on the steps before it, and a lost
    executor costs a read of these files instead of a new computation.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
