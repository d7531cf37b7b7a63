"""Cut a corpus into shards of nearly equal bytes, equal texts together.

Groups of equal texts stand in a fixed order. The smallest shard capacity that
is feasible is found by binary search; a capacity is checked by filling shards
greedily, and the shards are cut where that filling ends. Only sums over ranges
of groups reach the driver: a range in which a cut may fall is divided further
until no cut can fall inside a range.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table, stored

SHARDS = 24
#: Bytes that a row takes besides its text.
ROW_BYTES = 8
#: Hex digits of the group keys that tell the first ranges apart.
DIGITS = 3
#: Times the mean size from which a range is divided whether or not a cut may fall in it.
WIDE = 4


def fill(ends: list[int], capacity: int) -> list[int]:
    """Where each shard after the first begins if shards take all they can hold.

    ``ends`` are the running sums of the sizes, from 0; no size is over ``capacity``.
    """
    cuts, at = [], bisect_right(ends, capacity) - 1
    while at < len(ends) - 1:
        cuts.append(at)
        at = bisect_right(ends, ends[at] + capacity) - 1
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all ``sizes``."""
    ends = [0, *accumulate(sizes)]
    low, high = max([0, -(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(fill(ends, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return high


def _open_ranges(sizes: list[int], divisible: list[bool], shards: int) -> set[int]:
    """The ``divisible`` ranges in which a cut may fall; in the others none can.

    Moving cuts to the ends of ranges costs at most the widest divisible range,
    and what is not divided fits in a shard; both bound the capacity from below.
    Each cut lies one capacity after the one before it, or where the range
    begins that cannot be divided there. A large one may fall on either side of
    a cut, so the places where a cut may be are a list of spans.
    """
    ends = [0, *accumulate(sizes)]
    most = smallest_capacity(sizes, shards)
    widest = max([0, *(s for s, d in zip(sizes, divisible) if d)])
    least = max([most - widest, -(-ends[-1] // shards), *(s for s, d in zip(sizes, divisible) if not d)])
    found: set[int] = set()
    spans = [(0, 0)]
    for _ in range(shards - 1):
        reached: list[tuple[int, int]] = []
        for first, last in spans:
            for i in range(bisect_right(ends, first + least) - 1, min(len(sizes), bisect_right(ends, last + most))):
                if divisible[i]:
                    found.add(i)
                reached.append((ends[i], min(ends[i + 1], last + most) if divisible[i] else ends[i]))
        spans = []
        for first, last in sorted(reached):
            if spans and first - spans[-1][1] <= widest:
                spans[-1] = spans[-1][0], max(spans[-1][1], last)
            else:
                spans.append((first, last))
    return found


def minimax_cuts(groups: DataFrame, shards: int = SHARDS, digits: int = DIGITS) -> list[str]:
    """Keys at which the shards after the first begin, at most ``shards - 1``.

    ``groups`` has ``key``, evenly spread hex digits that occur once each, and ``size``.
    A range far wider than most holds a large group; it alone is divided until
    that group is a range of its own, so that it does not blur where cuts may fall.
    """
    def sums(start: Column) -> list[tuple[str, str, int, bool]]:
        return [tuple(r) for r in groups.groupBy(start.alias("start")).agg(
            F.min("key"), F.sum("size"), F.count("*") > 1).where("start is not null").collect()]

    def divided(starts: list[str]) -> list[tuple[str, str, int, bool]]:
        return sums(F.coalesce(*(F.when(
            F.substring("key", 1, n).isin([s for s in starts if len(s) == n]), F.substring("key", 1, n + 1))
            for n in sorted(set(map(len, starts))))))

    ranges = sorted(sums(F.substring("key", 1, digits)))
    wide = WIDE * sum(size for *_, size, _ in ranges) / 16 ** digits
    while True:
        sizes, divisible = [r[2] for r in ranges], [r[3] for r in ranges]
        inside = {i for i, size in enumerate(sizes) if divisible[i] and size > wide}
        if not inside:
            inside = _open_ranges(sizes, divisible, shards)
            if not inside:
                return [ranges[i][1] for i in fill([0, *accumulate(sizes)], smallest_capacity(sizes, shards))]
            # No cut can fall inside the other ranges, so they stay whole from here on.
            ranges = [r if i in inside else (*r[:3], False) for i, r in enumerate(ranges)]
            wide /= 16
        ranges = sorted([r for i, r in enumerate(ranges) if i not in inside] + divided([ranges[i][0] for i in inside]))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes, none for null, plus ROW_BYTES. Rows with
    equal texts share a shard; a null text counts as an empty one. ``slot`` counts
    the rows of a shard from 0 in the order of doc_id.
    """
    text = F.col("text")
    rows = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.sha2(F.coalesce(text, F.lit("")), 256).alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    cuts = F.array(*map(F.lit, minimax_cuts(groups, shards))).cast("array<string>")
    # Rows in order over many tasks; a row's place is its place in its task
    # after the rows of the tasks before it.
    at = F.monotonically_increasing_id()
    placed = stored(rows.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("key")))).drop("key")
                    .repartitionByRange("shard", "doc_id").sortWithinPartitions("shard", "doc_id")
                    .withColumn("at", at).withColumn("task", F.shiftright("at", 33)), "placed")
    runs = placed.groupBy("task", "shard").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n")
    runs = runs.select("task", "shard", (before - F.col("first")).alias("move"))
    return placed.join(runs, ["task", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("move")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and place of every document."""
    return assign_shards(corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
