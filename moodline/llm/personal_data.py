"""Find and mask personal data with patterns and a semi-Markov random field.

Patterns find what is well formed. A semi-Markov conditional random field
(Sarawagi and Cohen 2004) adds spans that miss a pattern narrowly: it scores
whole candidate spans and chooses boundaries and kinds together, by dynamic
programming over spans of bounded length. It is trained on what the patterns
find in a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
#: Places with a digit or an at sign from which the random field learns, each with the text around it.
TRAINING_PLACES = 2000
_PLACE = r"(?s)[^0-9@]{0,40}[0-9@](?:\S{0,80}[0-9@])?(?:\s?\S{0,40}[0-9@]){0,8}\S{0,40}"
#: Atoms (letter or digit runs, single other characters) of the longest span.
MAX_ATOMS = 20
EPOCHS = 30

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ATOM = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
_EMAIL_SHAPE = re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", re.A)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost first without overlaps within a kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
        end = max(end, start)
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_up_to_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _up_to_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _windows(text: str) -> Iterator[tuple[int, list[str]]]:
    """The places where personal data can be, cut into atoms.

    A span holds a digit or an at sign, so only runs of white-space separated
    chunks with one matter, with the chunk before them.
    """
    start = end = 0
    for m in re.finditer("[0-9@]", text):
        if m.start() < end:
            continue
        left = m.start()
        while left > end and not text[left - 1].isspace():
            left -= 1
        right = m.end()
        while right < len(text) and not text[right].isspace():
            right += 1
        if left > end + 1 or not end:
            if end:
                yield start, _ATOM.findall(text[start:end])
            start = left
        end = right
    if end:
        yield start, _ATOM.findall(text[start:end])


def features(span: str, before: str, after: str) -> list[float]:
    """What a whole span looks like, whatever its kind."""
    digits = sum(map(str.isdigit, span))
    letters = any(map(str.isalpha, span))
    parts = span.split(".")
    numeric = len(parts) == 4 and all(p.isdecimal() and len(p) < 4 for p in parts)
    return [
        1.0, bool(_EMAIL_SHAPE.fullmatch(span)), "@" in span, numeric, numeric and all(map(_up_to_255, parts)),
        span[0] == "+", letters, not letters and "@" not in span and 10 <= digits <= 13,
        not letters and 14 <= digits <= 19, digits < 7, digits > 19, not (span[0].isalnum() or span[0] == "+"),
        not span[-1].isalnum(), before.isalnum() or before in ("+", "@"), after.isalnum() or after == "@",
        "  " in span or "\n" in span,
        14 <= digits <= 19 and luhn("".join(c for c in span if c.isdecimal()))]


def _candidates(atoms: list[str]) -> list[tuple[int, int, list[float]]]:
    """Spans of at most MAX_ATOMS atoms that can be personal data, with their features."""
    out = []
    for i, first in enumerate(atoms):
        if not (first[0].isalnum() or first == "+"):
            continue
        for j in range(i + 1, min(len(atoms), i + MAX_ATOMS) + 1):
            if atoms[j - 1][0].isalnum():
                span = "".join(atoms[i:j])
                if len(span) >= 7 and ("@" in span or sum(map(str.isdigit, span)) >= 4):
                    out.append((i, j, features(span, atoms[i - 1][-1] if i else " ", atoms[j][0] if j < len(atoms) else " ")))
    return out


def _best(n: int, spans: list[tuple[int, int, list[float]]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The segmentation of ``n`` atoms with the highest score, as from, to and kind."""
    if not spans:
        return []
    scores = np.array([s[2] for s in spans]) @ weights.T
    kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
    ending: dict[int, list[int]] = {}
    for k, s in enumerate(spans):
        if tops[k] > 0:
            ending.setdefault(s[1], []).append(k)
    best, back = [0.0] * (n + 1), [-1] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for k in ending.get(j, ()):
            if best[spans[k][0]] + tops[k] > best[j]:
                best[j], back[j] = best[spans[k][0]] + tops[k], k
    out, j = [], n
    while j:
        k = back[j]
        if k < 0:
            j -= 1
        else:
            out.append((spans[k][0], j, int(kinds[k])))
            j = spans[k][0]
    return out[::-1]


def train(texts: list[str]) -> np.ndarray:
    """Weights for each kind and feature that make the patterns' spans most likely.

    Windows with a number that just fails to be an address or a phone number
    teach nothing, so the field decides on those by what they have in common with
    well-formed spans. A card number that fails its check digit is none.
    """
    examples = []
    for text in texts:
        known = {(a, b): KINDS.index(k) for a, b, k in pattern_spans(text)}
        for start, atoms in _windows(text):
            ends = np.cumsum([start, *map(len, atoms)])
            spans = _candidates(atoms)
            gold = [(n, known[ends[i], ends[j]]) for n, (i, j, _) in enumerate(spans) if (ends[i], ends[j]) in known]
            sure = gold or not any(f[3] or f[7] for _, _, f in spans)
            if spans and sure:
                examples.append((len(atoms), spans, np.array([s[2] for s in spans], float), gold))
    weights = np.zeros((len(KINDS), len(features("0", " ", " "))))
    weights[:, 0] = -2.0
    for epoch in range(EPOCHS):
        slope = -0.001 * weights
        for n, spans, x, gold in examples:
            share = _marginals(n, spans, x @ weights.T)
            for k, kind in gold:
                share[k, kind] -= 1
            slope -= share.T @ x / len(examples)
        weights += 8.0 / (1 + epoch / 10) * slope
    return weights


def _marginals(n: int, spans: list[tuple[int, int, list[float]]], scores: np.ndarray) -> np.ndarray:
    """How likely each span and kind is under the field: forward and backward sums over segmentations."""
    whole = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    by_end: dict[int, list[int]] = {}
    by_start: dict[int, list[int]] = {}
    for k, (i, j, _) in enumerate(spans):
        by_end.setdefault(j, []).append(k)
        by_start.setdefault(i, []).append(k)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[k][0]] + whole[k] for k in by_end.get(j, ()))])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[k][1]] + whole[k] for k in by_start.get(i, ()))])
    at = np.array([ahead[i] + behind[j] for i, j, _ in spans]) - ahead[n]
    return np.exp(scores + at[:, None])


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: those and the field's that overlap none of them."""
    base = pattern_spans(text)
    taken, more = bytearray(len(text)), []
    for a, b, _ in base:
        taken[a:b] = b"\1" * (b - a)
    for start, atoms in _windows(text):
        if spans := _candidates(atoms):
            ends = np.cumsum([start, *map(len, atoms)]).tolist()
            for i, j, kind in _best(len(atoms), spans, weights):
                if 1 not in taken[ends[i]:ends[j]]:
                    more.append((ends[i], ends[j], KINDS[kind]))
    return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def learn(docs: DataFrame, places: int = TRAINING_PLACES) -> np.ndarray:
    """Train on the first ``places`` places of ``docs`` with a digit or an at sign, wherever in a text they are."""
    held = docs.where(F.col("text").rlike("[0-9@]")).select(F.explode(F.regexp_extract_all("text", F.lit(_PLACE), 0)))
    return train([t for (t,) in held.take(places)])


def personal_spans(text: Column, weights: np.ndarray) -> Column:
    """``base`` and ``spans`` of a text: arrays of start, end and kind; empty for a null or empty text.

    Positions count code points, ends are exclusive. Texts without a digit or
    an at sign are not sent to Python.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("base array<struct<start:long,end:long,kind:string>>, spans array<struct<start:long,end:long,kind:string>>")
    def search(texts: pa.Array) -> pa.Array:
        found = [find_spans(t, weights) if t else ([], []) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([
            pa.array([[dict(zip(("start", "end", "kind"), s)) for s in f[k]] for f in found], pa.list_(span))
            for k in (0, 1)], names=["base", "spans"])

    return search(F.when(text.rlike("[0-9@]"), text))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of well-formed items and all spans."""
    docs = corpus_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), learn(docs)).alias("f"))

    def line(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(line("f.base"), 256).alias("base_sha256"),
                        line("f.spans").alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind in brackets; n_chars follows the text."""
    weights = learn(docs)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            done, at = [], 0
            for start, end, kind in find_spans(text, weights)[1]:
                if end > at:
                    done += [text[at:start], f"[{kind}]"] if start >= at else []
                    at = end
            out.append("".join([*done, text[at:]]))
        return pa.array(out, pa.string())

    text = F.col("text")
    held = text.rlike("[0-9@]")
    masked = docs.withColumn("text", F.when(held, mask(F.when(held, text).otherwise(""))).otherwise(text))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)
