"""Find secrets in texts through a trigram index.

Every text that a rule's regular expression matches holds certain trigrams. They
are derived from the expression as a Boolean query (Cox 2012). The texts of a
batch are indexed by the trigrams that any rule asks for, the postings are
intersected and united as the query says, and only the texts that remain are
searched. A rule without a trigram that must occur is searched for everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import product
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table

#: Strings that one part of an expression may stand for before they are left open.
MAX_STRINGS = 64
#: Bytes of text indexed at once.
CHUNK = 1 << 21

#: Any of these sets of trigrams must be there whole; None if nothing must.
Query = frozenset[frozenset[str]] | None


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and what a match must satisfy besides."""
    kind: str
    pattern: str
    check: Callable[[re.Match], bool] = field(default=lambda m: True)


#: The first three are the kinds that are counted.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)


def _strings(items: list) -> list[tuple[set[str], Query]]:
    """For each part of a parsed expression: all strings it stands for, lower-cased,
    or an empty set where they are too many, and then what must occur in them."""
    out: list[tuple[set[str], Query]] = []
    for op, arg in items:
        if op is sre.LITERAL:
            out.append(({chr(arg).lower()}, None))
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            out.append(({chr(a).lower() for _, a in arg}, None))
        elif op is sre.SUBPATTERN:
            out += _strings(arg[3])
        elif op is sre.BRANCH:
            parts = [_joined(_strings(branch)) for branch in arg[1]]
            if all(whole for whole, _ in parts):
                out.append((set().union(*(whole for whole, _ in parts)), None))
            else:
                needs = [_trigrams(whole) if whole else query for whole, query in parts]
                out.append((set(), None if None in needs else frozenset().union(*needs)))
        elif op is sre.MAX_REPEAT and arg[1] == 1:
            whole, _ = _joined(_strings(arg[2]))
            out.append((whole | {""} if whole and not arg[0] else whole, None))
        elif op is sre.MAX_REPEAT and arg[0]:
            whole, query = _joined(_strings(arg[2]))
            out.append((set(), _trigrams(whole) if whole else query))
        elif op is not sre.AT:
            out.append((set(), None))
    return out


def _trigrams(strings: set[str]) -> Query:
    """One of ``strings`` must occur, and so all trigrams of one; None if one has none."""
    options = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)
    return None if frozenset() in options else options


def _both(a: Query, b: Query) -> Query:
    """What satisfies both; the shorter one alone if together they have too many cases."""
    if a is None or b is None:
        return a or b
    return frozenset(x | y for x, y in product(a, b)) if len(a) * len(b) <= MAX_STRINGS else min(a, b, key=len)


def _joined(parts: list[tuple[set[str], Query]]) -> tuple[set[str], Query]:
    """Join neighbouring parts: their strings if all are known, and what must occur."""
    query, run, whole = None, {""}, True
    for strings, inner in parts:
        longer = {a + b for a, b in product(run, strings)} if len(run) * len(strings) <= MAX_STRINGS else set()
        if not longer:
            query, whole = _both(_both(query, _trigrams(run)), inner), False
        run = longer or strings or {""}
    return (run if whole else set()), _both(query, _trigrams(run))


def trigram_query(pattern: str) -> Query:
    """The trigrams that must occur, lower-cased, in any text that ``pattern`` matches."""
    return _joined(_strings(list(_parser.parse(pattern))))[1]


def _postings(texts: pa.Array, wanted: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    """For each trigram of ``wanted`` (sorted codes), the rows of ``texts`` that hold it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    found: list[list[np.ndarray]] = [[] for _ in wanted]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for at in range(int(offsets[0]), int(offsets[-1]), CHUNK):
        end = min(at + CHUNK + 2, int(offsets[-1]))
        part = data[at:end].astype(np.int32)
        part[(part >= 65) & (part <= 90)] += 32
        codes = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        hits = np.flatnonzero(table[codes])
        rows = np.searchsorted(offsets, hits + at, "right") - 1
        inside = hits + at + 3 <= offsets[rows + 1]
        which = np.searchsorted(wanted, codes[hits[inside]])
        for i in np.unique(which):
            found[i].append(np.unique(rows[inside][which == i]))
    return [np.unique(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def find_secrets(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """``start, end, kind`` of the secrets in each of ``texts`` (an Arrow string array), by start, then rule."""
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    number = {g: int.from_bytes(g.encode(), "big") for q in queries.values() for c in q or () for g in c if g.isascii()}
    wanted = np.array(sorted(number.values()), np.int64)
    table = np.zeros(1 << 24, bool)
    table[wanted] = True
    postings = dict(zip(wanted.tolist(), _postings(texts, wanted, table)))
    found: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
    for rule, query in queries.items():
        search = re.compile(rule.pattern)
        if query is None:
            rows = range(len(texts))
        else:
            rows = sorted(set().union(*(
                set.intersection(*(set(postings[number[g]].tolist()) for g in case if g in number)) for case in query)))
        for row in rows:
            for m in search.finditer(texts[row].as_py() or ""):
                if rule.check(m):
                    found[row].append((*m.span(), rule.kind))
    order = {rule.kind: n for n, rule in enumerate(rules)}
    return [sorted(f, key=lambda s: (s[0], order[s[2]])) for f in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets in ``text`` as an array of start, end and kind; empty for a null or empty text.

    Positions count code points, ends are exclusive; matches of one kind do not overlap.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start:long,end:long,kind:string>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in find_secrets(texts, rules)], span)

    return search(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the main kinds and all spans."""
    found = corpus_table(spark, sf_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))
    main = [rule.kind for rule in RULES[:3]]

    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, main),
        F.sha2(line(F.filter("s", lambda s: s["kind"].isin(main))), 256).alias("base_sha256"),
        line(F.col("s")).alias("spans"))
