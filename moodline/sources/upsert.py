"""Keyed result tables that tolerate resent batches, without deleting files.

Writes only append: each write is stamped with a sequence number (``_seq``)
that the caller raises with every write. Readers resolve the current table:

* ``read_latest_by_key``: per key, the row of the latest write (upsert:
  a key that exists is replaced, new keys are inserted). One aggregation
  with a map-side partial step.
* ``read_latest_by_batch``: per batch, only the rows of its latest write
  (replace: writing a batch again replaces all of its rows). A write names
  its batches, so one that has no rows any more becomes empty.

Rewriting the same batch any number of times, in any order, never
duplicates a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQ = "_seq"
#: Marks the rows that only name a batch of a write.
NAMED = "_named"


def append_write(rows: DataFrame, path: str, seq: int, batches: DataFrame | None = None) -> None:
    """Append one write of ``rows``; ``batches`` has a row with the batch
    columns for each batch that it replaces, with or without rows."""
    out = rows.withColumn(NAMED, F.lit(False))
    if batches is not None:
        out = out.unionByName(batches.withColumn(NAMED, F.lit(True)), allowMissingColumns=True)
    out.withColumn(SEQ, F.lit(seq).cast("long")).write.mode("append").parquet(path)


def read_latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """One row per key: the one from the latest write."""
    hist = spark.read.parquet(path).where(~F.col(NAMED))
    cols = [c for c in hist.columns if c not in (SEQ, NAMED)]
    others = [c for c in cols if c not in keys]
    best = hist.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(SEQ)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def read_latest_by_batch(spark: SparkSession, path: str, batch_cols: list[str]) -> DataFrame:
    """The rows of each batch's latest write. The per-batch table is one row
    per batch; AQE picks a broadcast or shuffle join by its size."""
    hist = spark.read.parquet(path)
    cols = [c for c in hist.columns if c not in (SEQ, NAMED)]
    latest = hist.groupBy(*batch_cols).agg(F.max(SEQ).alias(SEQ))
    return hist.where(~F.col(NAMED)).join(latest, [*batch_cols, SEQ], "left_semi").select(*cols)
