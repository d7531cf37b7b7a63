"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per position of a 64-bit shingle hash: 1 if that bit
is set in more than half of the text's shingles. Texts that differ in a few
words get fingerprints that differ in a few bits. To find all pairs within
three bits without comparing all pairs, each fingerprint is cut into two
32-bit segments: two fingerprints at most three bits apart are at most one bit
apart in one of the segments. So each fingerprint is looked up under every
value at most one bit from its own segment, and complete distances are checked
among what is found (Norouzi, Punjani and Fleet 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.components import connected_components
from moodline.llm.tables import corpus_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
#: A segment value that more fingerprints share is looked up by a longer key.
CROWDED = 20_000
#: Pairs compared at once.
PAIRS = 1 << 21
_HASHES = 1 << 17


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 ``text`` as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and each run of
    ``words`` words, repeats included, counts once. A shorter text is one
    shingle; a text without words, or null, has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = iter([b" ".join(found)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
        n = len(found) - words + 1
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(n, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES):
        ones += np.unpackbits(hashes[at:at + _HASHES], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.select("doc_id", of(F.col("text")).alias("fp"))


def _segment(fp, part: int, bits: int, shift: int = 0):
    """Segment ``part`` of ``bits`` bits above bit ``shift``."""
    return F.shiftrightunsigned(fp, shift + part * bits).bitwiseAND((1 << bits) - 1)


def _ball(value, bits: int):
    """``value`` and everything one bit from it, with whether it is ``value``."""
    flips = F.array(*(F.lit(x).cast("long") for x in [0, *(1 << i for i in range(bits))]))
    return F.transform(flips, lambda x: F.struct(value.bitwiseXOR(x).alias("value"), (x == 0).alias("own")))


def _keys(nodes: DataFrame, crowded: int) -> DataFrame:
    """The rows ``key, finer, own, fp, node`` under which fingerprints meet.

    Where more than ``crowded`` fingerprints share a segment value, the other
    32 bits are cut into two halves in the same way. Such a longer key leaves
    16 bits open, so at most 65,536 different fingerprints own it.
    """
    fp = F.col("fp")
    near = nodes.select("fp", "node", F.explode(F.concat(*(
        F.transform(_ball(_segment(fp, part, 32), 32), lambda x: F.struct(
            x["value"].bitwiseOR(F.lit(part << 32)).alias("key"), x["own"].alias("own")))
        for part in (0, 1)))).alias("x")).select("x.key", F.lit(0).alias("finer"), "x.own", "fp", "node")
    owners = nodes.select(F.explode(F.array(*(
        _segment(fp, part, 32).bitwiseOR(F.lit(part << 32)) for part in (0, 1)))).alias("full"))
    full = stored(owners.groupBy("full").count().where(F.col("count") > crowded).select("full"), "crowded")
    if full.isEmpty():
        return near
    met = near.join(full, near["key"] == full["full"], "left")
    rest = F.when(F.col("key") < (1 << 32), _segment(fp, 1, 32)).otherwise(_segment(fp, 0, 32))
    finer = met.where("full is not null").select("key", "own", "fp", "node", F.explode(F.concat(*(
        F.transform(_ball(_segment(rest, half, 16), 16), lambda x: F.struct(
            (x["value"] + 1 + (half << 16)).cast("int").alias("finer"), x["own"].alias("same")))
        for half in (0, 1)))).alias("x")).select(
        "key", "x.finer", (F.col("own") & F.col("x.same")).alias("own"), "fp", "node")
    return met.where("full is null").select(near.columns).union(finer)


def _forest(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> None:
    """Lower ``label`` to the smallest index connected by the links ``a``-``b``."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _links(max_bits: int):
    """Turn rows sorted by key into links that connect what is near enough.

    The links found are reduced to a spanning forest of each part that is
    looked at together, so a group of n near copies gives about n links and
    not n * n.
    """
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def connect(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        key = np.cumsum(np.r_[0, (np.diff(rows["key"]) != 0) | (np.diff(rows["finer"]) != 0)])
        nodes, index = np.unique(rows["node"], return_inverse=True)
        label, fp = np.arange(len(nodes)), rows["fp"]
        own = np.flatnonzero(rows["own"])
        first, last = np.searchsorted(key[own], key), np.searchsorted(key[own], key, "right")
        asks = np.flatnonzero(last > first)
        ends = np.cumsum((last - first)[asks])
        at = 0
        while at < len(asks):
            to = max(at + 1, np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right"))
            some, n = asks[at:to], (last - first)[asks[at:to]]
            one = np.repeat(some, n)
            other = own[np.repeat(first[some], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            near = np.bitwise_count((fp[one] ^ fp[other]).view(np.uint64)) <= max_bits
            _forest(index[one[near]], index[other[near]], label)
            at = to
        linked = label != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
            if held:
                rows = {c: np.concatenate([held[c], rows[c]]) for c in rows}
            if not len(rows["key"]):
                continue
            last = (rows["key"] == rows["key"][-1]) & (rows["finer"] == rows["finer"][-1])
            cut = int(np.argmax(last))
            if cut:
                yield connect({c: v[:cut] for c, v in rows.items()})
            held = {c: v[cut:] for c, v in rows.items()}
        if held:
            yield connect(held)

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    crowded: int = CROWDED) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (doc_id, text).

    Rows are linked when their fingerprints differ in at most ``max_bits``
    (0 to 3) bits; ``component_id`` is the smallest doc_id that a row reaches
    over such links, its own included. Rows without words are linked to each
    other. A row with a null doc_id gets the component of its fingerprint. An
    empty table gives no rows; other columns are not looked at.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments looked up within one bit find up to three differing bits")
    fps = stored(fingerprints(docs, words), "fingerprints")
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("node"))
    keys = _keys(nodes.where("node is not null"), crowded)
    links = keys.repartition("key", "finer").sortWithinPartitions("key", "finer").mapInArrow(
        _links(max_bits), "a long, b long")
    parts = connected_components(links)
    of_fp = nodes.join(parts, "node", "left").select(
        F.col("fp").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return fps.join(of_fp, fps["fp"] == of_fp["of"]).select("doc_id", "fp", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it is in."""
    found = near_duplicates(corpus_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of ``docs`` for each group of near copies: that with the smallest doc_id.

    Rows are told apart by doc_id and text, so rows that share an id lose no text.
    Of rows that share both, one stays. A null doc_id counts as larger than others.
    """
    columns = docs.columns
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = keyed.groupBy("_row").agg(F.min("doc_id").alias("id"), (F.count("*") > 1).alias("_again"))
    parts = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    kept = stored(parts.join(rows, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "_row", "_again")).alias("r")).select("r._row", "r._again"), "kept-rows")
    found = keyed.join(kept, "_row")
    if kept.where("_again").isEmpty():
        return found.select(columns)
    return found.where("not _again").unionByName(found.where("_again").dropDuplicates(["_row"])).select(columns)
