"""Judge URLs by rules and by what is known of their hosts.

A host's share of bad pages is estimated from labelled pages. Hosts with few
labels borrow from their registered domain, and that from its suffix: each
level's beta posterior is the prior of the level below, with a weight estimated
from how much the level's members differ (empirical Bayes). A host without
labels takes the estimate of its domain, else its suffix, else all domains. A
host is blocked only if even a low bound of its share is over a limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table, stored

#: Host, path prefix and verdict; the longest host and then path that fits decides.
RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)
#: Share of bad pages over which a host is blocked.
MAX_BAD = 0.5
#: Standard deviations between the posterior mean and the bound.
CAUTION = 1.64
#: Suffixes of two labels under which anyone can register a domain.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.za", "com.ar", "com.au",
            "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "net.au", "org.au")
#: Bounds on the prior's weight, counted in pages.
MIN_WEIGHT, MAX_WEIGHT = 1.0, 1000.0


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_of(host: Column) -> Column:
    """``host`` without a port."""
    return F.regexp_replace(host, ":[0-9]*$", "")


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    def case(rest: Column, rule: tuple[str, str, str]) -> Column:
        name, prefix, verdict = rule
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        return F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rest)

    shortest_first = sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0])))
    return reduce(case, shortest_first, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _shrunk(counts: DataFrame, priors: DataFrame | None, up: str | None) -> DataFrame:
    """``counts`` with each member's posterior mean and weight in pages.

    ``counts`` has n and bad; ``priors`` gives the mean of the level above, or
    all pages together do. The prior's weight follows from how much the members'
    shares differ from it beyond chance: for weight w, n (share - prior)^2 is
    prior (1 - prior) (1 + (n - 1) / (w + 1)) on average.
    """
    if priors is None:
        bad, n = counts.agg(F.sum("bad"), F.sum("n")).first()
        known = counts.withColumn("prior", F.lit(((bad or 0) + 1) / ((n or 0) + 2)))
    else:
        known = counts.join(priors.select(up, F.col("mean").alias("prior")), up)
    off = F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2
    extra, room = known.agg(F.sum(off / (F.col("prior") * (1 - F.col("prior"))) - 1), F.sum(F.col("n") - 1)).first()
    weight = F.lit(min(MAX_WEIGHT, max(MIN_WEIGHT, room / extra - 1)) if extra and extra > 0 else MAX_WEIGHT)
    return known.withColumns({"mean": (F.col("prior") * weight + F.col("bad")) / (weight + F.col("n")),
                              "weight": weight + F.col("n")}).drop("prior")


def _bounded(shares: DataFrame, name: str) -> DataFrame:
    """``name, mean, low`` of what ``_shrunk`` returns."""
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return shares.select(name, "mean", F.greatest(F.lit(0.0), F.col("mean") - CAUTION * spread).alias("low"))


def host_reputation(labelled: DataFrame, hosts: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """``host, mean, low``: the expected share of bad pages and its lower bound for each of ``hosts``.

    ``labelled`` has host and bad (0 or 1), one row for each labelled page; rows
    with a null or an empty host are left out. The suffix is one of ``suffixes`` or
    the last label of a host, the registered domain has one label more. For domains
    without labels, each labelled domain counts once and not by its pages: the
    pages of one bad domain say little about others with its suffix.
    """
    def levels(rows: DataFrame, *more: str) -> DataFrame:
        two = F.substring_index("host", ".", -2)
        long = two.isin(*suffixes) if suffixes else F.lit(False)
        return rows.select("host", F.when(long, F.substring_index("host", ".", -3)).otherwise(two).alias("domain"),
                           F.when(long, two).otherwise(F.substring_index("host", ".", -1)).alias("suffix"), *more)

    def total(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    known = stored(levels(labelled.where("host <> '' and bad is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad")), "n", "bad"), "hosts")
    domains = total(known, "domain", "suffix")
    by_domain = _shrunk(domains, _shrunk(total(domains, "suffix"), None, None), "suffix")
    by_host = _shrunk(known, by_domain, "domain")
    once = domains.select("suffix", F.lit(1).alias("n"), (F.col("bad") / F.col("n")).alias("bad"))
    everywhere = once.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.count("*") + 2)).alias("mean"),
                          (F.count("*") + 2).alias("weight"), F.lit("").alias("any"))
    mean, low = _bounded(everywhere, "any").select("mean", "low").first()
    found = levels(hosts.where("host <> ''").distinct())
    shares = (("host", by_host), ("domain", by_domain), ("suffix", _shrunk(total(once, "suffix"), None, None)))
    for name, share in shares:
        found = found.join(_bounded(share, name).select(name, F.struct("mean", "low").alias(f"by_{name}")), name, "left")
    best = F.coalesce("by_host", "by_domain", "by_suffix", F.struct(F.lit(mean).alias("mean"), F.lit(low).alias("low")))
    # Stored, so that a join with many pages of one host can be split.
    return stored(found.select("host", best["mean"].alias("mean"), best["low"].alias("low")), "reputations")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES, max_bad: float = MAX_BAD,
               suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages`` (page_id, url).

    A rule decides where one fits. Else a host is blocked if the low bound of
    its share of bad pages is over ``max_bad``; URLs without a host are allowed.
    All ports of a host share its reputation.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(labelled.withColumn("host", site_of(F.col("host"))),
                            parts.select(site_of(F.col("host")).alias("host")), suffixes).withColumnRenamed("host", "known_host")
    return ruled.join(known, site_of(F.col("host")) == F.col("known_host"), "left").select(
        "page_id", "host", "path", "r.rule",
        F.coalesce("r.verdict", F.when(F.col("low") > max_bad, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("bad_share"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed; a page is bad if its document is labelled poor or toxic."""
    pages, labels = corpus_table(spark, sf_dir, "pages"), corpus_table(spark, sf_dir, "labels")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select(
        host_of(F.col("url")).alias("host"),
        ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int").alias("bad"))
    return judge_urls(pages, labelled)
