"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.tables import stored


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id among it and them.

    The smallest id is an aggregation joined back by node, so a node with very
    many neighbours is split by Spark's skew handling instead of being
    gathered in one task.
    """
    if larger_only:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("n"), F.least("a", "m").alias("m"))
    met = near.join(least, near["a"] == least["n"])
    if larger_only:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two integer columns).

    ``component`` is the smallest id that a node can reach. Links to itself
    and links with a null end are ignored; no links give no rows. Alternating
    large-star and small-star steps (Kiveris et al. 2014) end with one link
    from each node to its component after a logarithmic number of rounds in
    practice; each round is stored in the shared folder.
    """
    left, right = links.columns[:2]
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = stored(_toward_smallest(_toward_smallest(edges, True), False), "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
