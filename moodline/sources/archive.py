"""The raw-post archive: Parquet folders partitioned by topic,
kafka_partition and day_of_week.

* Reads use the declared schema; the three partition columns come from the
  folder layout. A missing archive, or one without data files, is empty.
* Appends add files only; an empty batch writes nothing.
* Idempotent appends skip rows whose log position (topic, kafka_partition,
  kafka_offset) is already archived, reading only the batch's own partitions
  and offset range, so a retried batch never adds a row twice.
* Compaction and repair write a rewritten copy next to the archive and then record it
  in the archive's commit log (``_log``); readers resolve the current copy
  through the log, so they see the old or the new files, never a mix.
  Nothing is deleted. Neither may run while batches are appended.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.timefmt import day_of_week
from moodline.schemas import ARCHIVE, ARCHIVE_COLUMNS, ARCHIVE_PARTITIONS
from moodline.session import shared_dir

LOG_DIR = "_log"
LOG_SCHEMA = "version long, path string, committed_at_ms long"


def _missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def _log_entries(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{root}/{LOG_DIR}")
    except AnalysisException as e:
        if _missing(e):
            return None
        raise


def current_location(spark: SparkSession, root: str) -> str:
    """The folder holding the archive's current files."""
    log = _log_entries(spark, root)
    if log is None:
        return root
    latest = log.orderBy(F.desc("version")).select("path").first()
    return latest["path"] if latest else root


def _current_version(spark: SparkSession, root: str) -> int:
    log = _log_entries(spark, root)
    if log is None:
        return 0
    v = log.agg(F.max("version")).first()[0]
    return int(v or 0)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive with its declared schema; empty if missing."""
    path = current_location(spark, root)
    try:
        return spark.read.schema(ARCHIVE).parquet(path).select(*ARCHIVE_COLUMNS)
    except AnalysisException as e:
        if _missing(e):
            return spark.createDataFrame([], ARCHIVE)
        raise


def append_archive(spark: SparkSession, rows: DataFrame, root: str,
                   max_records_per_file: int = 1_000_000) -> bool:
    """Append archive rows in the partitioned layout. Returns False (and
    writes nothing) for an empty batch. Rows are rebalanced by folder, so each
    folder gets few files and several tasks share a large one."""
    rows = rows.select(*ARCHIVE_COLUMNS)
    if rows.isEmpty():
        return False
    (rows.hint("rebalance", *ARCHIVE_PARTITIONS)
     .write.mode("append").partitionBy(*ARCHIVE_PARTITIONS)
     .option("maxRecordsPerFile", max_records_per_file)
     .parquet(current_location(spark, root)))
    return True


def _batch_bounds(rows: DataFrame) -> list:
    """(topic, kafka_partition, lowest offset, highest offset) per log
    partition of a batch: one row per partition, so bounded by the log's
    partition count."""
    return (rows.where(F.col("kafka_offset").isNotNull())
            .groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
            .collect())


def new_rows(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Rows whose log position is not archived yet (rows without an offset
    always count as new); ``rows`` itself if all are new. Only the batch's partitions
    and offset ranges of the archive are read: the filter prunes folders and row groups."""
    bounds = _batch_bounds(rows)
    if not bounds:
        return rows
    cond = None
    for b in bounds:
        c = ((F.col("topic") == b["topic"]) & (F.col("kafka_partition") == b["kafka_partition"])
             & F.col("kafka_offset").between(b["lo"], b["hi"]))
        cond = c if cond is None else (cond | c)
    keys = ["topic", "kafka_partition", "kafka_offset"]
    held = read_archive(spark, root).where(cond).select(*keys)
    if held.isEmpty():
        return rows
    return rows.join(held.distinct(), keys, "left_anti").select(*rows.columns)


def append_archive_idempotent(spark: SparkSession, rows: DataFrame, root: str) -> bool:
    """Append only rows whose log position is not archived yet; a retried
    batch adds nothing. Rows already archived are never touched."""
    rows = rows.select(*ARCHIVE_COLUMNS)
    fresh = new_rows(spark, rows, root)
    if fresh is not rows:
        # Materialize before writing into the folder the anti join reads.
        shared_dir(spark)
        fresh = fresh.checkpoint()
    return append_archive(spark, fresh, root)


def _replace_archive(spark: SparkSession, root: str, rows: DataFrame, max_records_per_file: int) -> str:
    """Write ``rows`` as the archive's next copy and switch readers to it in one step. Returns its location.

    Rows are rebalanced by the partition columns (AQE splits a hot folder
    over several tasks and merges small ones), so each folder gets few files
    and no task holds more than its share.
    """
    version = _current_version(spark, root) + 1
    target = f"{root}/_compacted/v={version}-{uuid.uuid4().hex[:8]}"
    (rows.hint("rebalance", *ARCHIVE_PARTITIONS)
     .write.mode("errorifexists").partitionBy(*ARCHIVE_PARTITIONS)
     .option("maxRecordsPerFile", max_records_per_file).parquet(target))
    entry = spark.createDataFrame([(version, target, int(time.time() * 1000))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(f"{root}/{LOG_DIR}")
    return target


def compact_archive(spark: SparkSession, root: str,
                    max_records_per_file: int = 5_000_000) -> str:
    """Rewrite the archive into few, large files per partition folder and
    switch readers to the rewrite in one step. Returns the new location."""
    return _replace_archive(spark, root, read_archive(spark, root), max_records_per_file)


def repaired(archive: DataFrame) -> DataFrame:
    """Archive rows with each stored delivery once, under the UTC weekday of its post.

    Rows are the same delivery if all but the weekday is equal. With a known
    offset the batch's range may differ too, as a retried batch can span another
    one; the row with the largest end (then the smallest start) stays, so streams
    resume where they did. A partial aggregation, so many copies are few rows in
    the shuffle.
    """
    unplaced = F.col("kafka_offset").isNull()
    same = [c for c in ARCHIVE_COLUMNS if c not in ("from_offset", "until_offset", "day_of_week")]
    widest = F.max(F.struct("until_offset", (-F.col("from_offset")).alias("start")))
    one = archive.groupBy(*same, *[F.when(unplaced, F.col(c)).alias(f"_{c}") for c in ("from_offset", "until_offset")]).agg(
        widest.alias("_range"))
    return one.select(*same, (-F.col("_range.start")).alias("from_offset"), F.col("_range.until_offset"),
                      day_of_week("created_at").alias("day_of_week")).select(*ARCHIVE_COLUMNS)


def repair_archive(spark: SparkSession, root: str, max_records_per_file: int = 5_000_000) -> str:
    """Remove repeated deliveries from the archive and file rows under their right weekday (see ``repaired``).

    Readers switch to the repaired copy in one step. Returns the new location.
    """
    return _replace_archive(spark, root, repaired(read_archive(spark, root)), max_records_per_file)


def resume_offsets(archive: DataFrame) -> DataFrame:
    """Highest archived end offset per topic and partition, as numbers."""
    return archive.groupBy("topic", "kafka_partition").agg(
        F.max("until_offset").cast("long").alias("until_offset"))
