"""Text cleaning expressions.

Every step is a built-in regex or string function, so cleaning stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as cleaning understands it: space, tab, LF, VT, FF, CR.
_WS = r" \t\n\x0B\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lower-case ASCII letters and white space, one line per post.

    In order: delete every character that is not an ASCII letter or ASCII
    white space; strip white space at both ends; lower-case; turn each CRLF,
    then each remaining CR or LF, into one space. Inner tabs and runs of
    spaces stay. Null stays null. Cleaning twice equals cleaning once.
    """
    t = F.regexp_replace(_col(text), f"[^A-Za-z{_WS}]", "")
    t = F.regexp_replace(t, f"^[{_WS}]+|[{_WS}]+$", "")
    t = F.lower(t)
    return F.regexp_replace(t, r"\r\n|\r|\n", " ")


def strip_words(clean_text: Column | str, words: Iterable[str] | Column) -> Column:
    """Delete each whole word of ``words`` from cleaned text.

    A word is a maximal run of letters; the white space around a deleted word
    stays. The text is cut once into runs of letters and the runs between
    them, each letter run is looked up in a constant hash set, and the pieces
    are joined back: linear in the text length whatever the list size.
    Entries match literally; entries that are not plain runs of letters can
    never equal a word and are ignored. ``words`` may be an array column.
    """
    c = _col(clean_text)
    if isinstance(words, Column):
        def listed(piece: Column) -> Column:
            return F.array_contains(words, piece)
    else:
        entries = sorted({w for w in words if w and re.fullmatch(r"[a-z]+", w)})
        if not entries:
            return c

        def listed(piece: Column) -> Column:
            return piece.isin(entries)
    pieces = F.regexp_extract_all(c, F.lit("[a-z]+|[^a-z]+"), 0)
    return F.array_join(F.transform(pieces, lambda p: F.when(listed(p), F.lit("")).otherwise(p)), "")


def flatten_newlines(text: Column | str) -> Column:
    """Replace each LF by a space; CR and every other character stay."""
    return F.translate(_col(text), "\n", " ")


def first_sentence(text: Column | str) -> Column:
    """Text up to, not including, the first '.', '!' or '?' right after an
    ASCII letter; the whole text when there is none."""
    c = _col(text)
    head = F.regexp_extract(c, r"(?s)^(.*?[A-Za-z])[.!?]", 1)
    return F.when(head == "", c).otherwise(head)


def polarity_tokens(text: Column | str) -> Column:
    """Tokens for lexicon scoring: lower-case, apostrophes deleted, each
    maximal run of a-z in order. Null text gives null."""
    lowered = F.regexp_replace(F.lower(_col(text)), "'", "")
    return F.regexp_extract_all(lowered, F.lit("[a-z]+"), 0)


def space_tokens(text: Column | str) -> Column:
    """Split at every single space; trailing empty tokens are dropped while
    leading and inner ones count. '' gives one empty token; all-space text
    gives none. Tabs do not split."""
    c = _col(text)
    trimmed = F.regexp_replace(c, " +$", "")
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
