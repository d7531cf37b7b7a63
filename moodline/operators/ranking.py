"""The first rows of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, by: str, order: list[Column], k: int = 10) -> DataFrame:
    """``df``'s first ``k`` rows of each ``by`` in ``order``, with their ``rank`` from 1.

    Each task keeps only ``k`` rows of a group before they are brought together
    (Spark pushes the limit below the shuffle), so a large group is never in one
    place. ``order`` must leave no ties.
    """
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)
