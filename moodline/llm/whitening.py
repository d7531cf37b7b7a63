"""Whitening of embeddings from exact sums of products.

Entries become whole numbers, and their covariance comes from counting bits: the
numbers of one dimension are cut into bit planes, each plane packed into words
across rows. Two planes share as many set bits as their AND holds, so these
counts, weighted by the planes' powers of two, are the exact sum of products of
two dimensions. Sums are centred as whole numbers too. Rounding starts with the
eigenvectors, so the result does not depend on how Spark divides the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table, stored

#: Steps between two whole numbers of an entry, and the number that stands for 0.
SCALE, ORIGIN = 64, 1_000_000
COMPONENTS = 16
#: An eigenvalue below this share of the largest one is rounding, not variance.
NO_VARIANCE = 1e-12
#: Rows whose bit planes are compared at once.
ROWS = 1 << 13
#: Sums of products travel as a high and a low part, which Spark adds up exactly.
_LOW = 1 << 60


def whole_numbers(vector: Column) -> Column:
    """``floor(SCALE * entry) + ORIGIN`` of each entry.

    Null where the vector is null or empty or has an entry that is null, not
    finite or too large for a long.
    """
    scaled = F.transform(vector, lambda c: F.floor(F.when(F.abs(c) < 2.0 ** 56, c.cast("double")) * SCALE) + ORIGIN)
    return F.when((F.size(vector) > 0) & F.forall(scaled, lambda x: x.isNotNull()), scaled)


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of non-negative whole numbers, by counting common bits of bit planes."""
    rows, dims = x.shape
    bits = max(1, int(x.max(initial=0)).bit_length())
    packed = np.packbits(x.T[:, None, :] >> np.arange(bits)[None, :, None] & 1 != 0, axis=2)
    planes = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    planes[..., :packed.shape[2]] = packed
    words = planes.view(np.uint64)
    weights = 1 << np.add.outer(np.arange(bits), np.arange(bits)).astype(object if bits > 20 else np.int64)
    out = np.zeros((dims, dims), weights.dtype)
    for a in range(dims):
        for p in range(bits):
            common = np.bitwise_count(words[a, p] & words[a:]).sum(axis=2, dtype=np.int64)
            out[a, a:] += common.astype(weights.dtype) @ weights[p]
    return np.triu(out) + np.triu(out, 1).T


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's exact sums and sums of products, counted from ORIGIN."""
    total: dict[int, list] = {}
    for batch in batches:
        for dims, x in _by_length(batch.column("x")):
            for at in range(0, len(x), ROWS):
                part = x[at:at + ROWS]
                least = part.min(axis=0)
                above = part - least
                n, least = len(part), (least - ORIGIN).astype(object)
                extra = above.sum(axis=0, dtype=object)
                held = total.setdefault(dims, [0, 0, 0])
                held[0] += n
                held[1] = held[1] + extra + n * least
                held[2] = held[2] + (products(above) + np.outer(least, extra) + np.outer(extra, least)
                                     + n * np.outer(least, least))
    for dims, (n, one, two) in total.items():
        a, b = np.triu_indices(dims)
        values = [n, *one, *two[a, b]]
        yield pa.RecordBatch.from_pydict({
            "dims": pa.array([dims] * len(values), pa.int32()),
            "a": pa.array([-1, *[-1] * dims, *a], pa.int32()), "b": pa.array([-1, *range(dims), *b], pa.int32()),
            "high": pa.array([int(v // _LOW) for v in values], pa.decimal128(38, 0)),
            "low": pa.array([int(v % _LOW) for v in values], pa.decimal128(38, 0))})


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of each length as a matrix."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for dims in np.unique(lengths):
        some = vectors.filter(pa.array(lengths == dims))
        yield int(dims), some.flatten().to_numpy().reshape(-1, dims)


@dataclass
class Whitening:
    """What turns a vector of whole numbers into uncorrelated components of variance one."""

    rows: int
    #: Sums over the rows, as whole numbers.
    sums: list[int]
    #: One column per component, its eigenvector over the root of its eigenvalue; nan without variance.
    axes: np.ndarray
    #: Share of the variance that each component has.
    explained: np.ndarray
    #: Largest entry of the covariance of what it gives, less the identity.
    error: float = 0.0


def _fitted(rows: int, one: list[int], two: np.ndarray, components: int) -> Whitening:
    one_ = np.array(one, object)
    centred = rows * two - np.outer(one_, one_)
    covariance = (centred / rows ** 2).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varied = values > NO_VARIANCE * max(values[0], 0.0)
    axes = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1.0)), np.nan)
    trace = np.trace(covariance)
    return Whitening(rows, [int(s) + rows * ORIGIN for s in one], axes, values / trace if trace else values)


def _project(model: Whitening, x: np.ndarray) -> tuple[list[int | None], np.ndarray]:
    """Squared distances to the mean times rows squared, and the components."""
    sums = np.array(model.sums, object)
    reach = model.rows * max(int(x.max()), -int(x.min())) + max(map(abs, model.sums))
    if reach ** 2 * x.shape[1] < 1 << 63:
        away = model.rows * x - sums.astype(np.int64)
        far = (away * away).sum(axis=1).tolist()
    else:
        away = model.rows * x.astype(object) - sums
        far = [d if d < 1 << 63 else None for d in (away * away).sum(axis=1)]
    return far, (away / model.rows).astype(float) @ model.axes


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors in column ``x`` (arrays of longs), None if there are none.

    Vectors of the commonest length count, of the longest where lengths tie.
    Only sums reach the Spark driver, one for each pair of dimensions.
    """
    spark = vectors.sparkSession
    found = vectors.mapInArrow(_sums, "dims int, a int, b int, high decimal(38,0), low decimal(38,0)").groupBy(
        "dims", "a", "b").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    found = stored(found, "sums-of-products")
    best = found.where("a = -1 and b = -1").orderBy(F.desc("high"), F.desc("low"), F.desc("dims")).first()
    if best is None:
        return None
    dims, one, two = best["dims"], [0] * best["dims"], np.zeros((best["dims"],) * 2, object)
    for a, b, high, low in found.where(F.col("dims") == dims).select("a", "b", "high", "low").toLocalIterator():
        value = int(high) * _LOW + int(low)
        if a >= 0:
            two[a, b] = two[b, a] = value
        elif b >= 0:
            one[b] = value
        else:
            rows = value
    model = _fitted(rows, one, two, components)
    model.error = _identity_error(vectors, model)
    return model


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    dims = len(model.sums)
    sound = np.flatnonzero(~np.isnan(model.axes[0]))
    a, b = np.triu_indices(len(sound))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sound),) * 2)
        for batch in batches:
            for length, x in _by_length(batch.column("x")):
                if length == dims:
                    _, white = _project(model, x)
                    total += white[:, sound].T @ white[:, sound]
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                                          "total": total[a, b]})

    # The projection takes the exact mean away, so these are sums of centred products.
    sums = vectors.mapInArrow(measure, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("s"))
    off = F.abs(F.col("s") / model.rows - (F.col("a") == F.col("b")).cast("double"))
    return sums.agg(F.max(off)).first()[0] or 0.0


def whiten(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable row of ``vectors``, one row each.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (sum over dimensions of the square of n times the
    whole number less its sum; null beyond a long), ``whitened``, ``explained``
    and ``identity_error``. Rows drop out whose vector ``whole_numbers`` leaves
    null or has an unusual length. Repeated vectors count once. A component
    without variance has a null ``whitened``.
    """
    usable = vectors.select(key, whole_numbers(F.col(vector)).alias("x")).where("x is not null")
    # One row per vector: a vector with very many copies is one row per task before the shuffle.
    distinct = stored(usable.groupBy("x").agg(F.lit(1).alias("one")).select("x"), "distinct-vectors")
    model = fit(distinct, components)
    if model is None:
        return usable.select(key, *(F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"))))

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def project(x: pa.Array) -> pa.Array:
        matrix = x.flatten().to_numpy().reshape(len(x), -1)
        far, white = _project(model, matrix)
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
        flat = white.ravel()
        return pa.StructArray.from_arrays(
            [pa.array(far, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(flat, mask=np.isnan(flat)))],
            ["deviation", "whitened"])

    rows = usable.where(F.size("x") == len(model.sums)).select(key, project("x").alias("p"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    return rows.select(key, "p.deviation", F.posexplode("p.whitened").alias("i", "whitened")).select(
        key, (F.col("i") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(model.error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first components of every embedding."""
    return whiten(corpus_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
