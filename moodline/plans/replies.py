"""Jobs over reply-search results: addressed posts, replies and threads.

The search results hold whole repeated rows (overlapping result pages), so
each job keeps one row per id, after filters that hold for all copies alike.
Account handles compare ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import scoring as S
from moodline.functions.text import flatten_newlines
from moodline.operators.influence import influence
from moodline.operators.reply_groups import reply_groups
from moodline.plans.common import id_number, one_per_id, table, vocab
from moodline.session import new_run_dir, shared_dir
from moodline.sources.csv_files import append_csv, read_csv_folder

REPLY_COLUMNS = ["id", "screen_name", "text", "to_account", "in_reply_to_id", "created_at"]


def search_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply-search results, one row per id."""
    return one_per_id(table(spark, base_dir, "reply_search"))


def busiest_account(spark: SparkSession, base_dir: str) -> str:
    """The non-null addressed account held by most search rows."""
    row = (table(spark, base_dir, "reply_search").where(F.col("to_account").isNotNull())
           .groupBy("to_account").count()
           .orderBy(F.desc("count"), F.asc("to_account")).first())
    return row["to_account"] if row else ""


def addressed_to(posts: DataFrame, account: str) -> DataFrame:
    return posts.where(F.lower("to_account") == account.lower())


def posts_to_account(spark: SparkSession, base_dir: str, account: str | None = None) -> DataFrame:
    """Posts addressed to one account (default: the busiest), one per id."""
    account = account if account is not None else busiest_account(spark, base_dir)
    found = addressed_to(table(spark, base_dir, "reply_search"), account)
    return one_per_id(found).select(*REPLY_COLUMNS)


def newest(posts: DataFrame, n: int = 100) -> DataFrame:
    """The n newest posts; equal times put the larger numeric id first.
    A bounded top-k: each partition keeps n rows before the merge."""
    return posts.orderBy(F.desc("created_at"), id_number("id").desc_nulls_last(),
                         F.desc("id")).limit(n)


def newest_posts_to_account(spark: SparkSession, base_dir: str, account: str | None = None,
                            n: int = 100) -> DataFrame:
    """The n newest posts addressed to one account."""
    return newest(posts_to_account(spark, base_dir, account), n)


def target_ids(targets: DataFrame, account: str | None = None) -> DataFrame:
    """Distinct target ids, trimmed of white space; optionally only the
    targets authored by ``account`` (ignoring case)."""
    t = targets
    if account is not None:
        t = t.where(F.lower("account") == account.lower())
    return t.select(F.regexp_replace("target_id", r"^\s+|\s+$", "").alias("target_id")).distinct()


def replies_to(posts: DataFrame, targets: DataFrame) -> DataFrame:
    """Posts whose in_reply_to_id equals a target exactly (a semi join; the
    target list is small and AQE broadcasts it by its measured size)."""
    return posts.join(targets, posts["in_reply_to_id"] == targets["target_id"], "left_semi")


def replies_to_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post that replies directly to one of the target posts."""
    targets = target_ids(table(spark, base_dir, "reply_targets"))
    return one_per_id(replies_to(table(spark, base_dir, "reply_search"), targets)).select(*REPLY_COLUMNS)


def reply_threads_to_targets(spark: SparkSession, base_dir: str,
                             max_depth: int | None = None) -> DataFrame:
    """Every post whose chain of in_reply_to_id links reaches a target, with
    that target and the number of links followed.

    Walked top-down one level per round: level 1 replies to a target; level
    k + 1 replies to a level-k post that is not itself a target (a walk
    stops at the first target). Each post has one parent, so every post is
    reached at most once and posts on loops are never reached. Each round
    cuts its lineage with a reliable checkpoint.
    """
    shared_dir(spark)
    targets = target_ids(table(spark, base_dir, "reply_targets"))
    links = table(spark, base_dir, "reply_search").where(F.col("in_reply_to_id").isNotNull())
    # Every level reads these links again.
    posts = one_per_id(links.select("id", "in_reply_to_id")).checkpoint()
    level = (replies_to(posts, targets)
             .select("id", F.col("in_reply_to_id").alias("target_id"), F.lit(1).alias("depth"))
             .checkpoint())
    found = [level]
    depth = 1
    while max_depth is None or depth < max_depth:
        parents = level.join(targets, level["id"] == targets["target_id"], "left_anti")
        nxt = (posts.join(parents.select(F.col("id").alias("_pid"), "target_id"),
                          F.col("in_reply_to_id") == F.col("_pid"))
               .select("id", "target_id", F.lit(depth + 1).alias("depth"))
               .checkpoint())
        if nxt.isEmpty():
            break
        found.append(nxt)
        level, depth = nxt, depth + 1
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select("id", "target_id", F.col("depth").cast("int"))


def reply_sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: direct replies and how many are negative, neutral and
    positive by the polarity of their raw text; targets without replies
    give zeros."""
    targets = target_ids(table(spark, base_dir, "reply_targets"))
    found, v = vocab(spark, base_dir).on(replies_to_targets(spark, base_dir))
    replies = found.select(
        F.col("in_reply_to_id").alias("target_id"), S.polarity("text", v).alias("p"))
    agg = replies.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("replies"), *_moods())
    cols = ["replies", "negative", "neutral", "positive"]
    return targets.join(agg, "target_id", "left").select(
        "target_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in cols])


def _moods(polarity: str = "p") -> list[Column]:
    """Counts of negative, neutral and positive polarities."""
    p = F.col(polarity)
    return [F.count_if(p < 0).alias("negative"), F.count_if(p == 0).alias("neutral"), F.count_if(p > 0).alias("positive")]


def conversation_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per conversation (posts joined by reply links): its size, authors, time span and mood.

    Its id is the smallest among its posts and what they reply to.
    """
    posts, v = vocab(spark, base_dir).on(search_posts(spark, base_dir))
    scored = posts.select("id", "in_reply_to_id", "screen_name", "created_at", S.polarity("text", v).alias("p"))
    groups = reply_groups(search_posts(spark, base_dir).select("id", "in_reply_to_id"))
    return scored.join(groups, "id").groupBy("group").agg(
        F.min(F.least("id", "in_reply_to_id")).alias("conversation_id"), F.count("*").alias("posts"),
        F.count_distinct("screen_name").alias("authors"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"), *_moods()).drop("group")


def account_reply_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per addressed account (lower-cased): its replies and their moods."""
    found = search_posts(spark, base_dir).where("to_account is not null and in_reply_to_id is not null")
    posts, v = vocab(spark, base_dir).on(found)
    return posts.select(F.lower("to_account").alias("account"), S.polarity("text", v).alias("p")).groupBy("account").agg(
        F.count("*").alias("replies"), *_moods())


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence of every account that writes or is addressed, by who addresses it; handles in lower case."""
    posts = table(spark, base_dir, "reply_search").select(
        F.lower("screen_name").alias("source"), F.lower("to_account").alias("target"))
    accounts = posts.select(F.explode(F.array("source", "target")).alias("account")).where("account is not null").distinct()
    return influence(posts.where("source <> target"), accounts)


def account_reply_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per addressed account (lower-cased): posts, distinct authors, replies."""
    posts = search_posts(spark, base_dir).where(F.col("to_account").isNotNull())
    return posts.groupBy(F.lower("to_account").alias("account")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("screen_name").alias("authors"),
        F.count("in_reply_to_id").alias("replies"))


def reply_export_rows(spark: SparkSession, base_dir: str, account: str | None = None) -> DataFrame:
    """(user, text) for the newest posts addressed to an account that reply
    to one of that account's targets; LF in the text becomes a space."""
    account = account if account is not None else busiest_account(spark, base_dir)
    targets = target_ids(table(spark, base_dir, "reply_targets"), account)
    recent = newest_posts_to_account(spark, base_dir, account)
    return replies_to(recent, targets).select(F.col("screen_name").alias("user"),
                                              flatten_newlines("text").alias("text"))


def reply_export(spark: SparkSession, base_dir: str, folder: str | None = None,
                 account: str | None = None) -> DataFrame:
    """Export replies as CSV lines (header user,text) appended to ``folder``
    (a new folder under the shared work folder by default); returns the rows
    written."""
    rows = reply_export_rows(spark, base_dir, account)
    folder = folder or new_run_dir(spark, "reply-export")
    append_csv(rows, folder)
    return read_csv_folder(spark, folder, "user string, text string")
