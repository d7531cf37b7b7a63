"""Exact means and medians of groups, from how often each value occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def means_and_medians(df: DataFrame, by: str, values: list[str]) -> DataFrame:
    """One row per ``by``: its ``rows``, and ``mean_<value>`` and ``median_<value>`` of whole-number columns.

    Rows are first counted by value, so what is ordered grows with the number of
    different values and not with the group. The median is the middle value or the
    mean of the two middle ones. Nulls do not count; without others both are null.
    """
    each = df.select(by, F.explode(F.array(*(
        F.struct(F.lit(v).alias("what"), F.col(v).cast("decimal(38,0)").alias("value")) for v in values))).alias("x"))
    counts = each.groupBy(by, "x.what", "x.value").agg(F.count("*").alias("n"))
    group = Window.partitionBy(by, "what", F.col("value").isNull())
    upto = F.sum("n").over(group.orderBy("value"))
    placed = counts.select(by, "what", "value", "n", upto.alias("upto"), F.sum("n").over(group).alias("all"))
    # The places of the middle values, equal for an odd number of rows.
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1

    def at(place):
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col("value")))

    summed = placed.groupBy(by, "what").agg(
        F.sum("n").alias("rows"),
        (F.sum(F.col("value") * F.col("n")).cast("double") / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
         ).alias("mean"),
        ((at(low) + at(high)).cast("double") / 2).alias("median"))
    return summed.groupBy(by).agg(F.max("rows").alias("rows"), *(
        F.max(F.when(F.col("what") == v, F.col(c))).alias(f"{c}_{v}") for v in values for c in ("mean", "median")))
