"""Where the results of the stream go.

A writer is a function of the rows of one kind of result and the id of the batch
they come from. A batch that is retried after a failure brings the same rows
again, so each writer here tells from the batch id what it already has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.session import path_exists, write_small_file
from moodline.sources.replay import write_messages

Writer = Callable[[DataFrame, int], None]
#: Each kind of result with the columns that name one of its rows within a batch.
RESULTS = {"scores": ["row_id"], "tag_counts": ["tag"], "messages": ["value"], "batch_rows": ["rows"]}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files under ``path``, None if there are none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def append_new_keys(spark: SparkSession, rows: DataFrame, folder: str, keys: list[str]) -> int:
    """Append the rows whose key is not yet in ``folder``; returns how many.
    Keyed by the rows' own identity, so writing the same batch again is a
    no-op."""
    existing = read_if_exists(spark, folder)
    fresh = rows if existing is None else rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").parquet(folder)
        return n
    finally:
        fresh.unpersist()


def to_folder(folder: str, keys: list[str]) -> Writer:
    """Parquet files under ``folder``, one subfolder per batch."""
    def write(rows: DataFrame, batch_id: int) -> None:
        append_new_keys(rows.sparkSession, rows, f"{folder}/batch_id={batch_id}", keys)

    return write


def to_database(url: str, table: str, keys: list[str], properties: dict | None = None) -> Writer:
    """Rows of an existing database table, which has a column ``batch_id`` besides those of the rows.

    Only the keys of the same batch are read back, by a condition that the
    database evaluates.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        names = ", ".join(f'"{k}"' for k in keys)
        held = rows.sparkSession.read.jdbc(
            url, f'(SELECT {names} FROM {table} WHERE "batch_id" = {int(batch_id)}) held', properties=properties or {})
        rows.join(held, keys, "left_anti").select(
            F.lit(int(batch_id)).cast("long").alias("batch_id"), *rows.columns).write.jdbc(
            url, table, mode="append", properties=properties or {})

    return write


def to_topic(topic: str, options: dict) -> Writer:
    """Messages (key, value) to a Kafka topic. Use ``once``, as a topic cannot be asked what it holds."""
    def write(rows: DataFrame, batch_id: int) -> None:
        write_messages(rows, "", topic=topic, fmt="kafka", options=options)

    return write


def once(writer: Writer, folder: str) -> Writer:
    """``writer`` for batches that it has not finished yet; finished ones are noted in ``folder``.

    A batch that fails within the writer is written again from its start.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        note = f"{folder}/{int(batch_id)}"
        if not path_exists(rows.sparkSession, note):
            writer(rows, batch_id)
            write_small_file(rows.sparkSession, note, "written")

    return write


def folder_writers(out_dir: str) -> dict[str, Writer]:
    """Writers of all results into folders of their names under ``out_dir``."""
    return {name: to_folder(f"{out_dir}/{name}", keys) for name, keys in RESULTS.items()}
