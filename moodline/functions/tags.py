"""Tag strings in the ``a;b;`` form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_array(tags: Column | str) -> Column:
    """The non-empty pieces of a tag string split at every ';', verbatim.

    Case, spaces and repeats are kept; 'a;b' gives a and b, 'a;;b;' gives
    a and b, and null, '' or ';' give an empty list (null stays null).
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    return F.filter(F.split(c, ";", -1), lambda piece: piece != "")


def explode_tags(df, tags_col: str = "tags", pos_col: str = "tag_pos",
                 tag_col: str = "tag", keep: list[str] | None = None):
    """One row per tag with its position among the post's kept tags.

    Posts without tags give no row. ``keep`` names the columns carried along
    (all columns but the tag string by default).
    """
    keep = keep if keep is not None else [c for c in df.columns if c != tags_col]
    exploded = F.posexplode(tag_array(tags_col)).alias(pos_col, tag_col)
    out = df.select(*keep, exploded)
    return out.withColumn(pos_col, F.col(pos_col).cast("int"))
