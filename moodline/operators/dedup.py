"""Drop repeated deliveries of a post.

Both forms are built to survive a hot id (one id holding a large share of
the rows):

* ``first_delivery`` is one aggregation keyed by id whose partial
  (map-side) step already reduces every id to one row per input partition.
* ``idle_gap_dedup`` divides time into spans as long as the gap. Within a span
  every delivery but the first is a repeat, so one aggregation leaves one row
  per id and span; only these are compared with the id's span before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("ingest_ts", "topic", "kafka_partition", "kafka_offset")
HOUR_MICROS = 3600 * 1_000_000


def first_delivery(df: DataFrame, key: str = "id",
                   order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the first in ``order``, with its own fields.

    ``order`` must identify a row within a key (it ends with the log
    position), so the winner is deterministic.
    """
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return best.select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key]
                       ).select(*df.columns)


def idle_gap_dedup(df: DataFrame, key: str = "id", ts: str = "ingest_ts",
                   tie_break: tuple[str, ...] = ARRIVAL_ORDER[1:],
                   gap_micros: int = HOUR_MICROS) -> DataFrame:
    """Keep a delivery unless an earlier delivery of the same key (kept or
    not) arrived at most ``gap_micros`` before it.

    Earlier means first in (ts, *tie_break). Every repeat restarts the gap,
    so a key idle for longer than the gap is emitted again. Nothing is
    dropped for lateness: order comes from the data, not from arrival in the
    job.
    """
    others = [c for c in df.columns if c not in (key, ts, *tie_break)]
    time = F.unix_micros(ts)
    spans = df.groupBy(key, span_start(ts, gap_micros).alias("_span")).agg(
        F.min(F.struct(ts, *tie_break, *others)).alias("_first"), F.max(time).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy("_span"))
    return (spans.select(key, "_first.*", before.alias("_before"))
            .where(F.col("_before").isNull() | (time - F.col("_before") > gap_micros))
            .select(*df.columns))


def span_start(ts: str, micros: int) -> Column:
    """Start of the span of ``micros`` that holds the time ``ts``, in microseconds."""
    time = F.unix_micros(ts)
    return time - F.pmod(time, F.lit(micros))
