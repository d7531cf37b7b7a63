"""One scored table of every known post, whatever source it came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.scoring import score_text
from moodline.plans import feed
from moodline.plans.archive import archive_table
from moodline.plans.common import table, vocab
from moodline.plans.export import export_csv_scan
from moodline.sources.csv_files import typed_export

FIELDS = ("text", "tags", "created_at", "author")


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """``id, text, tags, created_at, author, sources``, one row per id of any source.

    Each field comes from the first source, in the order given, that knows it for
    the id; a source may lack fields and may hold an id on several rows, if they are
    copies. One aggregation over all sources, so a post is shuffled once for each that holds it.
    """
    names = list(sources)
    rows = reduce(DataFrame.unionByName, [
        df.select("id", F.lit(i).alias("_source"), *[
            F.col(c) if c in df.columns else F.lit(None).cast("timestamp" if c == "created_at" else "string").alias(c)
            for c in FIELDS]) for i, df in enumerate(sources.values())])

    def first_known(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct("_source", c)))[c].alias(c)

    held = [F.when(F.bool_or(F.col("_source") == i), name) for i, name in enumerate(names)]
    return rows.groupBy("id").agg(*map(first_known, FIELDS), F.concat_ws(",", *held).alias("sources"))


def first_archived(archive: DataFrame) -> DataFrame:
    """Each archived post's copy with the smallest offset; of several, the smallest by its other columns, nulls last."""
    order = [x for c in ("kafka_offset", "from_offset", "text", "tags", "created_at")
             for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    return archive.groupBy("id").agg(F.min(F.struct(*order)).alias("_first")).select(
        "id", "_first.text", "_first.tags", "_first.created_at")


def all_posts_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post of archive, live log, post store, searches and export, with the result of its text."""
    search = table(spark, base_dir, "reply_search").withColumnRenamed("screen_name", "author")
    export = typed_export(export_csv_scan(spark, base_dir)).withColumnsRenamed(
        {"post_id": "id", "user_name": "author", "posted": "created_at"})
    posts = merge_sources({"archive": first_archived(archive_table(spark, base_dir)),
                           "log": feed.dedup_posts_by_id(spark, base_dir),
                           "store": table(spark, base_dir, "post_store"), "search": search, "export": export})
    return score_text(posts, vocab(spark, base_dir), keep=posts.columns, text_out="_stripped").select(*posts.columns, "result")
