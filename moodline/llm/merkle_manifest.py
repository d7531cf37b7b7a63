"""A Merkle manifest of a dataset: one digest that stands for all documents.

Each document is a leaf. The leaves of a language form a tree, ordered by
document id, and the languages' roots form one more tree above them. Whoever holds
the root can check a document with the digests beside its path.

A leaf's place in its tree is its rank among the ids. No sort finds it: the ids
of a language are set bits in words of 64, a directory holds how many bits are set
before each word, and the rank is that number plus the bits set below the id in
its own word. Nodes then meet by key: the place divided by the tree's width names
the parent, the rest the slot in the parent's array of children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table, stored

#: Children of a node.
WIDTH = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of a word's number that each level of the directory leaves to the level above.
_LEVELS = (10, 16, 16)
_NO_ID = -(1 << 60)


def field(value: Column) -> Column:
    """A value with its length before it, so that no two rows look alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(text: Column) -> Column:
    """Digest of a document's fields with ``text`` as its text."""
    return F.sha2(F.concat(*(field(text if name == "text" else F.col(name)) for name in FIELDS)), 256)


def _before(nodes: DataFrame, levels: tuple[int, ...] = _LEVELS) -> DataFrame:
    """``tree, word, before, size``: how many ids the words before each one hold, and the whole tree.

    ``nodes`` has ``tree, word, held``. Each level of the directory adds up at most
    2 ** 16 neighbours, so no task sees a whole tree, however its ids are spread.
    """
    up = F.shiftright("word", levels[0]) if levels else F.lit(0)
    beside = Window.partitionBy("tree", "up")
    earlier = beside.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inside = nodes.select("tree", "word", up.alias("up"), "held").select(
        "tree", "word", "up", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("inside"),
        *([] if levels else [F.sum("held").over(beside).alias("size")]))
    if not levels:
        return inside.select("tree", "word", F.col("inside").alias("before"), "size")
    above = _before(nodes.groupBy("tree", up.alias("word")).agg(F.sum("held").alias("held")), levels[1:])
    return inside.join(above.withColumnRenamed("word", "up"), ["tree", "up"]).select(
        "tree", "word", (F.col("before") + F.col("inside")).alias("before"), "size")


def with_places(rows: DataFrame, key: str, tie: str) -> DataFrame:
    """``rows`` with ``place``, their rank by ``key`` (a long) in their ``tree`` from 0, and the tree's ``size``.

    Null keys come first. Rows that share a key follow each other by ``tie``; each
    such key is numbered in one task.
    """
    word = F.coalesce(F.shiftright(key, 6), F.lit(_NO_ID))
    bit = F.coalesce(F.col(key).bitwiseAND(63), F.lit(0)).cast("int")
    ids = rows.select("tree", word.alias("word"), bit.alias("bit")).groupBy("tree", "word", "bit").agg(
        F.count("*").alias("copies"))
    words = ids.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("copies").alias("held"),
        F.collect_list(F.when(F.col("copies") > 1, F.struct("bit", "copies"))).alias("repeated"))
    words = stored(words, "id-bitmaps")
    directory = words.join(_before(words), ["tree", "word"])
    found = rows.withColumns({"word": word, "bit": bit}).join(directory, ["tree", "word"])
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    more = F.aggregate("repeated", F.lit(0).cast("long"),
                       lambda n, r: n + F.when(r["bit"] < F.col("bit"), r["copies"] - 1).otherwise(0))
    found = found.select(*rows.columns, (F.col("before") + below + more).alias("place"), "size",
                         F.exists("repeated", lambda r: r["bit"] == F.col("bit")).alias("shared"))
    again = Window.partitionBy("tree", "place").orderBy(tie)
    return found.where("not shared").drop("shared").unionByName(
        found.where("shared").drop("shared").withColumn("place", F.col("place") + F.row_number().over(again) - 1))


def _reduced(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The roots of all trees, and the nodes beside the path of each.

    ``nodes`` has ``tree, size, place, digest``. Roots are ``tree, root``. Paths are
    ``tree, parent, slots, steps``: the children of each lowest parent, and for each
    level above it the digests left and right of the way up.
    """
    levels, roots = [], []
    slot = (F.col("place") % WIDTH).cast("int")
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.col("digest").alias("root")))
        slots = nodes.where("size > 1").groupBy(
            "tree", "size", F.expr(f"place div {WIDTH}").alias("parent")).agg(
            *(F.max(F.when(slot == i, F.col("digest"))).alias(f"s{i}") for i in range(WIDTH)))
        slots = stored(slots.select("tree", "size", "parent", F.array_compact(F.array(
            *(f"s{i}" for i in range(WIDTH)))).alias("slots")), "tree-level")
        if slots.isEmpty():
            break
        levels.append(slots.drop("size"))
        nodes = slots.select("tree", F.expr(f"(size + {WIDTH - 1}) div {WIDTH}").alias("size"),
                             F.col("parent").alias("place"), F.sha2(F.array_join("slots", ""), 256).alias("digest"))
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    paths = None
    for slots in reversed(levels):
        if paths is None:
            paths = slots.withColumn("steps", _no_steps())
        else:
            above = paths.select("tree", F.posexplode("slots").alias("i", "_"), "parent", "slots", "steps").select(
                "tree", (F.col("parent") * WIDTH + F.col("i")).alias("parent"),
                F.concat(F.array(beside(F.col("slots"), F.col("i"))), F.col("steps")).alias("steps"))
            # Trees end at different heights: the highest parent of a low one has nothing above it.
            paths = slots.join(above, ["tree", "parent"], "left").withColumn(
                "steps", F.coalesce("steps", _no_steps()))
    return found, paths


def _no_steps() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def beside(slots: Column, i: Column) -> Column:
    """The digests left and right of slot ``i``, joined."""
    return F.struct(F.array_join(F.slice(slots, 1, i), "").alias("left"),
                    F.array_join(F.slice(slots, i + 2, WIDTH), "").alias("right"))


def fold(start: Column, steps: Column) -> Column:
    """The root that a leaf leads to over ``steps``."""
    return F.aggregate(steps, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _with_steps(rows: DataFrame, paths: DataFrame | None) -> DataFrame:
    """``rows`` (tree, place) with the steps from each up to its tree's root; a lone leaf has none."""
    if paths is None:
        return rows.withColumn("steps", _no_steps())
    at = rows.withColumns({"parent": F.expr(f"place div {WIDTH}"), "i": (F.col("place") % WIDTH).cast("int")})
    own = F.concat(F.array(beside(F.col("slots"), F.col("i"))), F.col("steps"))
    return at.join(paths, ["tree", "parent"], "left").select(
        *rows.columns, F.coalesce(F.when(F.col("slots").isNotNull(), own), _no_steps()).alias("steps"))


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, leaf, lang, subroot, root, steps`` of every row of ``docs``.

    ``docs`` has the columns FIELDS; others are not looked at, but ``as_found``, if
    it is there, is passed on. ``steps`` are the digests left and right of the way
    from the leaf to the root. Null ids come first in their language, documents
    without a language form a tree of their own before all others, rows that
    share an id are ordered by their digests. An empty table gives no rows.
    """
    passed = [c for c in docs.columns if c == "as_found"]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = stored(docs.select("doc_id", "lang", tree.alias("tree"), leaf(F.col("text")).alias("leaf"), *passed), "leaves")
    placed = stored(with_places(leaves, "doc_id", "leaf"), "placed-leaves")
    subroots, paths = _reduced(placed.select("tree", "size", "place", F.col("leaf").alias("digest")))
    # One row per language.
    every = Window.partitionBy(F.lit(""))
    tops = stored(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("subroot"),
        F.count("*").over(every).alias("size"),
        (F.row_number().over(every.orderBy("tree")) - 1).cast("long").alias("place")), "subroots")
    roots, top_paths = _reduced(tops.select("tree", "size", "place", F.col("subroot").alias("digest")))
    tops = _with_steps(tops, top_paths).join(roots, "tree").select(
        F.col("of").alias("tree"), "subroot", "root", F.col("steps").alias("higher"))
    return _with_steps(placed, paths).join(tops, "tree").select(
        "doc_id", "leaf", "lang", "subroot", "root", F.concat("steps", "higher").alias("steps"), *passed)


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in the manifest, and whether it still leads to the root.

    A third of the documents, drawn by a checksum of their ids, is checked as if
    someone had lower-cased the text.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    drawn = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = F.when(drawn, leaf(F.translate("text", upper, upper.lower())))
    made = manifest(docs.select(*FIELDS, found.alias("as_found")))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return made.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("as_found", "leaf"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
