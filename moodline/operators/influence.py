"""Influence of accounts by the attention they get from others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.session import shared_dir

#: Share of an account's influence that it passes on to the accounts it addresses.
PASSED_ON = 0.85
#: Steps between two checkpoints.
STEPS = 4


def _step(weights: DataFrame, links: DataFrame) -> DataFrame:
    """1 for each account and what the accounts that link to it pass on."""
    passed = links.join(weights, links["source"] == weights["account"]).select(
        F.col("target").alias("account"), (F.col("weight") * F.col("share")).alias("weight"))
    return passed.union(weights.select("account", F.lit(1.0))).groupBy("account").agg(F.sum("weight").alias("weight"))


def influence(links: DataFrame, accounts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """``account, influence, addressed_by`` for every row of ``accounts`` (distinct).

    ``links`` has a row for each account (``source``) that addresses another
    (``target``). An account passes on a fixed part of its influence in equal
    shares; the rest, and all of those who address nobody, goes to all accounts
    alike. That common part is the same for everyone, so weights are found with 1
    in its place and divided by their sum at the end.

    Weights only grow from step to step, and if no account's growth is more than
    r times its growth in the round before, what is still missing is at most
    r / (1 - r) times the last growth. The rounds end when that is within
    ``tolerance`` of each weight, or when all that can still be passed on is.
    """
    shared_dir(links.sparkSession)
    links = links.distinct()
    shares = links.groupBy("source").agg((F.lit(PASSED_ON) / F.count("*")).alias("share"))
    links = links.join(shares, "source").checkpoint()
    weights = accounts.select("account", F.lit(1.0).alias("weight"), F.lit(None).cast("double").alias("growth")).checkpoint()
    kept = PASSED_ON ** STEPS
    while True:
        later = weights.select("account", "weight")
        for _ in range(STEPS):
            later = _step(later, links)
        before = weights.select("account", F.col("weight").alias("_weight"), F.col("growth").alias("_growth"))
        grown = F.col("weight") - F.col("_weight")
        # Growth below the precision of the sums is none.
        grown = F.when(grown > F.col("weight") * 1e-12, grown).otherwise(0.0)
        rows = later.join(before, "account").select("account", "weight", grown.alias("growth"), "_growth").checkpoint()
        ratio = F.when(F.col("growth") == 0, 0.0).when(F.col("_growth") > 0, F.col("growth") / F.col("_growth")).otherwise(1.0)
        total, growth, relative, r = rows.agg(
            F.sum("weight"), F.sum("growth"), F.max(F.col("growth") / F.col("weight")), F.max(ratio)).first()
        weights = rows.select("account", "weight", "growth")
        if total is None or growth * kept / (1 - kept) <= tolerance or (r < 1 and relative * r / (1 - r) <= tolerance):
            break
    addressed = links.groupBy(F.col("target").alias("account")).agg(F.count("*").alias("addressed_by"))
    return weights.join(addressed, "account", "left").select(
        "account", (F.col("weight") / F.lit(total)).alias("influence"),
        F.coalesce("addressed_by", F.lit(0).cast("long")).alias("addressed_by"))
