"""Link messages by what they quote, and build conversations from the links.

Quoted lines start with one ``>`` for each level. What a reply quotes is looked up
as a whole, together with the levels quoted below it, so of several messages with
the same words it answers the one that stood in the same conversation. Replies
that quote only parts are linked line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.tables import stored

_MARKS = r"^(?:[ \t]{0,3}>)+"


def quote_lines(text: Column) -> Column:
    """The lines of ``text`` as an array of ``depth`` (0: not quoted) and ``line`` without its marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: F.struct(
        F.char_length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("depth"),
        F.regexp_replace(x, _MARKS + " ?", "").alias("line")))


def _passage(line: Column) -> Column:
    """A line in lower case with single spaces."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def _contexts(levels: Column, above: int) -> Column:
    """Hashes of the first level of ``levels`` from depth ``above`` on, of the first two, and so on."""
    rest = F.transform(F.filter(levels, lambda x: x["depth"] >= above), lambda x: F.struct(
        (x["depth"] - above).alias("depth"), x["hash"].alias("hash")))
    return F.when(F.get(rest, F.lit(0))["depth"] == 0, F.transform(
        F.sequence(F.lit(1), F.size(rest)), lambda n: F.struct(
            F.lit(above == 0).alias("written"), n.alias("levels"), F.xxhash64(F.slice(rest, 1, n)).alias("hash")))
    ).otherwise(F.array())


def _latest_authors(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` that are not ``written``, with the latest earlier message that wrote their hash as ``author``.

    ``keys`` has hash, message_id and written. Rows are put in order over many
    tasks, so a frequent hash is spread over them; each task also gets the last
    author of the tasks before it. Rows without an author are left out.
    """
    placed = stored(keys.repartitionByRange("hash", "message_id").withColumn("task", F.spark_partition_id()), "passages")
    last, carried = (None, None), []
    for task, end in sorted(placed.groupBy("task").agg(
            F.max(F.when(F.col("written"), F.struct("hash", "message_id")))).collect(), key=lambda r: r[0]):
        carried.append((task, *last))
        last = end or last
    before = keys.sparkSession.createDataFrame(carried, placed.select("task", "hash", "message_id").schema).toDF(
        "task", "last_hash", "last_author")
    so_far = Window.partitionBy("hash", "task").orderBy("message_id", "written").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumn("author", F.max(F.when(F.col("written"), F.col("message_id"))).over(so_far))
    return found.where(~F.col("written")).join(F.broadcast(before), "task").withColumn("author", F.coalesce(
        "author", F.when(F.col("hash") == F.col("last_hash"), F.col("last_author")))).where(
        "author is not null").drop("task", "last_hash", "last_author", "written")


def _link_parts(lines: DataFrame, linked: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for the quoting messages of ``lines`` that are not in ``linked``, by single lines.

    A line also counts together with the line before it, which tells equal lines
    of different messages apart. The lowest level with a match decides, then such
    pairs, then how much is quoted; a line counts the less the more often it was written.
    """
    each = lines.select("message_id", F.posexplode("lines").alias("at", "q"), F.when(
        F.col("at") > 0, F.get("lines", F.col("at") - 1)).alias("p"))
    keys = each.select("message_id", "q.depth", "q.chars", F.inline(F.array(
        F.struct(F.lit(0).alias("pair"), F.col("q.hash").alias("hash")),
        F.struct(F.lit(1).alias("pair"), F.xxhash64(F.col("p.depth") - F.col("q.depth"), "p.hash", "q.hash").alias("hash")))))
    quoted = stored(keys.where("depth > 0").join(linked, "message_id", "left_anti"), "quoted-lines")
    written = keys.where("depth = 0").join(quoted.select("hash").distinct(), "hash", "left_semi")
    often = written.groupBy("hash").agg(F.count("*").alias("n"))
    found = _latest_authors(quoted.withColumn("written", F.lit(False)).unionByName(
        written.withColumn("written", F.lit(True)))).join(often, "hash").groupBy(
        "message_id", "depth", "pair", "author").agg(F.sum(F.col("chars") / F.col("n")).alias("weight"))
    best = F.max_by("author", F.struct(-F.col("depth"), "pair", "weight", "author"))
    return found.groupBy("message_id").agg(best.alias("parent_id"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for each message that quotes an earlier one.

    A message answers the one whose own text it quotes whole, with the most
    levels below that text equal; of several, the latest before it. Earlier
    means a smaller message_id.
    """
    split = F.transform(quote_lines(F.col("text")), lambda q: F.struct(
        q["depth"].alias("depth"), _passage(q["line"]).alias("passage")))
    lines = stored(messages.where("message_id is not null").select("message_id", F.explode(F.array(split)).alias("s")).select(
        "message_id", F.transform(F.filter("s", lambda q: q["passage"] != ""), lambda q: F.struct(
            q["depth"].alias("depth"), F.xxhash64(q["passage"]).alias("hash"),
            F.char_length(q["passage"]).alias("chars"))).alias("lines")), "quote-lines")
    levels = F.transform(F.array_sort(F.array_distinct(F.col("lines.depth"))), lambda d: F.struct(
        d.alias("depth"), F.xxhash64(F.transform(
            F.filter("lines", lambda q: q["depth"] == d), lambda q: q["hash"])).alias("hash")))
    keys = lines.select("message_id", F.explode(F.array(levels)).alias("levels")).select(
        "message_id", F.inline(F.concat(_contexts(F.col("levels"), 0), _contexts(F.col("levels"), 1))))
    whole = stored(_latest_authors(keys).groupBy("message_id").agg(
        F.max_by("author", F.struct("levels", "author")).alias("parent_id")), "links")
    quoting = lines.where(F.exists("lines", lambda q: q["depth"] > 0))
    if quoting.join(whole, "message_id", "left_anti").isEmpty():
        return whole
    return whole.unionByName(_link_parts(lines, whole))


def build_conversations(messages: DataFrame) -> DataFrame:
    """``message_id, conversation_id, parent_id, reply_depth, text`` in reply order.

    ``messages`` has message_id and text. ``conversation_id`` is the message
    that began it, ``reply_depth`` the number of answers from there, ``text``
    what the message itself says, without quotes. A message that quotes no
    other begins a conversation. A null text says nothing; repeated rows are
    kept; rows without a message_id have no conversation.
    """
    links = link_quotes(messages)
    # Each message points further up in every round, twice as far as before.
    up = stored(links.select("message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("far")), "replies")
    while True:
        above = up.select(F.col("message_id").alias("m"), F.col("top").alias("higher"), F.col("far").alias("further"))
        if up.join(above, up["top"] == above["m"], "left_semi").isEmpty():
            break
        up = stored(up.join(above, up["top"] == above["m"], "left").select(
            "message_id", "parent_id", F.coalesce("higher", "top").alias("top"),
            (F.col("far") + F.coalesce("further", F.lit(0))).alias("far")), "replies")
    own = F.array_join(F.transform(
        F.filter(quote_lines(F.col("text")), lambda q: q["depth"] == 0), lambda q: q["line"]), "\n")
    said = messages.select(F.col("message_id").alias("id"), F.trim(own).alias("text"))
    return said.join(up, said["id"] == up["message_id"], "left").select(
        F.col("id").alias("message_id"), F.coalesce("top", "id").alias("conversation_id"), "parent_id",
        F.when(F.col("id").isNotNull(), F.coalesce("far", F.lit(0))).alias("reply_depth"), "text").orderBy(
        "conversation_id", "reply_depth", "message_id")
