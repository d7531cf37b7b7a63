"""Find benchmark passages in documents, small edits included.

A passage of m characters that reappears with at most k edits keeps at least
m - q + 1 - k * q of its q-grams, and they all lie on k + 1 neighbouring
diagonals (text position minus passage position). So q-grams shared with each
benchmark item are counted in overlapping bands of diagonals, regions with
enough of them are kept, and only those are aligned, inside their band
(q-gram lemma: Jokinen and Ukkonen 1991; bands: Rasmussen, Stoye and Myers 2006).

A document may quote only part of an item. So longer items are searched for as a
whole and as overlapping pieces, each with an edit budget of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table

#: Characters of a q-gram; shorter benchmark items are not searched for.
Q = 8
#: Characters of a piece, half of which the next one shares. Every quotation of 1.5 pieces holds a whole one.
PIECE = 80
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.1
#: Benchmark characters searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Text characters held at once.
CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22
_SLOTS = 1 << 20
#: Bands aligned at once.
BANDS = 4096


def _codes(text: str) -> np.ndarray:
    """Code points with A-Z lower-cased and each white-space character a space."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[(codes >= 65) & (codes <= 90)] += np.uint64(32)
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q characters at each position."""
    if q == 1:
        return codes
    half = q // 2
    part = _grams(codes, half)
    power = np.uint64(pow(int(_BASE), half, 1 << 64))
    whole = part[:max(0, len(part) - half)] * power + part[half:]
    return whole[:-1] * _BASE + codes[q - 1:] if q % 2 else whole


@dataclass
class PassageIndex:
    """The q-grams of some benchmark items and their pieces, and what each of them allows."""
    ids: list[int]
    items: list[np.ndarray]
    edits: np.ndarray
    needs: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    at: np.ndarray
    seen: np.ndarray
    q: int


def _pieces(codes: np.ndarray) -> Iterator[np.ndarray]:
    """An item, and its overlapping pieces if it is longer than one and a half."""
    yield codes
    if 2 * len(codes) > 3 * PIECE:
        for at in [*range(0, len(codes) - PIECE, PIECE // 2), len(codes) - PIECE]:
            yield codes[at:at + PIECE]


def passage_index(rows: list[tuple[int, str]], q: int = Q, rate: float = EDIT_RATE) -> PassageIndex | None:
    """Index ``(item_id, text)`` rows; None if none has ``q`` characters.

    An item or piece of m characters may have ``rate * m`` edits, or fewer where
    that many could leave no q-gram whole.
    """
    kept = [(i, part) for i, t in rows if t and len(t) >= q for part in _pieces(np.maximum(_codes(t), 1))]
    if not kept:
        return None
    sizes = np.array([len(c) for _, c in kept])
    edits = np.minimum((rate * sizes).astype(np.int64), (sizes - q) // q)
    all_grams = [_grams(c, q) for _, c in kept]
    grams = np.concatenate(all_grams)
    order = np.argsort(grams, kind="stable")
    unique, first = np.unique(grams[order], return_index=True)
    seen = np.zeros(1 << _TABLE_BITS, bool)
    seen[unique >> np.uint64(64 - _TABLE_BITS)] = True
    return PassageIndex(
        [i for i, _ in kept], [c for _, c in kept], edits, sizes - q + 1 - edits * q, unique, np.r_[first, len(grams)],
        np.repeat(np.arange(len(kept)), [len(g) for g in all_grams])[order],
        np.concatenate([np.arange(len(g)) for g in all_grams])[order], seen, q)


def _regions(codes: np.ndarray, index: PassageIndex) -> tuple[np.ndarray, np.ndarray]:
    """Item numbers and first diagonals of the bands that hold enough shared q-grams."""
    grams = _grams(codes, index.q)
    at = np.flatnonzero(index.seen[grams >> np.uint64(64 - _TABLE_BITS)])
    found = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    real = index.grams[found] == grams[at]
    at, found = at[real], found[real]
    n = index.first[found + 1] - index.first[found]
    entry = np.repeat(index.first[found], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    item = index.item[entry]
    place, shift = index.at[entry], 1 << 40
    key = item * shift + (np.repeat(at, n) - place) // (index.edits[item] + 1) + (shift >> 1)
    # A band is a strip of k + 1 diagonals and the next one. First drop strips
    # that cannot be in a full one; strips that share a slot only add to it.
    slot = (item * 7919 + key % shift) & (_SLOTS - 1)
    held = np.bincount(slot, minlength=_SLOTS)
    band = held + np.roll(held, -1)
    full = np.maximum(band, np.roll(band, 1))[slot] >= index.needs[item]
    key, place = key[full], place[full]
    strip = np.sort(key)
    first = np.flatnonzero(np.r_[True, strip[1:] != strip[:-1]][:len(strip)])
    strip, count = strip[first], np.diff(np.r_[first, len(strip)])
    if not len(strip):
        return strip, strip
    starts = np.sort(np.concatenate([strip, strip - 1]))
    starts = starts[np.r_[True, starts[1:] != starts[:-1]]]
    both = np.zeros(len(starts), np.int64)
    for part in (0, 1):
        there = np.minimum(np.searchsorted(strip, starts + part), len(strip) - 1)
        both += np.where(strip[there] == starts + part, count[there], 0)
    bands = starts[both >= index.needs[starts // shift]]
    if len(bands):
        # A passage uses each of its q-grams once, however often the text repeats one.
        used = []
        for part in (0, 1):
            there = np.minimum(np.searchsorted(bands, key - part), len(bands) - 1)
            inside = bands[there] == key - part
            used.append(there[inside] * shift + place[inside])
        distinct = np.bincount(np.unique(np.concatenate(used)) // shift, minlength=len(bands))
        bands = bands[distinct >= index.needs[bands // shift]]
    item = bands // shift
    return item, (bands % shift - (shift >> 1)) * (index.edits[item] + 1)


def _align(codes: np.ndarray, index: PassageIndex, item: np.ndarray,
           diagonals: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``item, start, end, edits`` of the best alignment inside each band, where allowed.

    One row of cells for each character of the items, over the 2k + 2 diagonals
    of a band; all bands at once, the longest items first. A cell holds edits
    and, below them, the diagonal on which its alignment began.
    """
    sizes = np.array([len(index.items[i]) for i in item])
    order = np.argsort(-sizes)
    item, diagonals, sizes = item[order], diagonals[order], sizes[order]
    widths = 2 * index.edits[item] + 2
    most, one = int(widths.max()), 1 << 20
    steps = np.arange(most)
    letters = np.zeros((int(sizes[0]), len(item)), np.uint64)
    for n, i in enumerate(item):
        letters[:sizes[n], n] = index.items[i]
    pad = int(sizes[0]) + 2 * most
    line = np.concatenate([np.zeros(pad, np.uint64), codes, np.zeros(pad, np.uint64)])
    places = diagonals[:, None] + steps + pad
    cell = np.where(steps < widths[:, None], steps, one << 30)
    for j in range(int(sizes[0])):
        alive = int(np.searchsorted(-sizes, -j))
        cell = cell[:alive]
        kept = cell + one * (line[places[:alive] + j] != letters[j, :alive, None])
        kept[:, :-1] = np.minimum(kept[:, :-1], cell[:, 1:] + one)
        cell = np.minimum.accumulate(kept - one * steps, axis=1) + one * steps
        cell[steps >= widths[:alive, None]] = one << 30
        for n in range(int(np.searchsorted(-sizes, -j - 1)), alive):
            best = int(cell[n].argmin())
            edits, began = divmod(int(cell[n, best]), one)
            if edits <= index.edits[item[n]]:
                yield int(item[n]), int(diagonals[n]) + began, int(diagonals[n]) + best + j + 1, edits


def _chunks(texts: list[str | None], overlap: int, gap: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Code points of many texts in a line with ``gap`` zeros between them,
    and the ``row, place in the line, offset in the text`` of each piece.

    Long texts come in pieces that share ``overlap`` characters.
    """
    line, places, size = [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, len(text or ""), CHUNK):
            piece = text[offset:offset + CHUNK + overlap]
            places.append((row, size, offset))
            line.append(piece)
            size += len(piece) + gap
            if size >= CHUNK:
                yield _codes(("\0" * gap).join(line)), places
                line, places, size = [], [], 0
    if line:
        yield _codes(("\0" * gap).join(line)), places


def find_passages(texts: list[str | None], index: PassageIndex) -> list[tuple[int, int, int, int, int]]:
    """``row, item_id, start, end, edits`` of each benchmark passage in ``texts``.

    Of overlapping matches of one item, that of the whole item counts, else the
    one with the fewest edits.
    """
    most = int(index.edits.max()) + 1
    found = set()
    for codes, places in _chunks(texts, max(map(len, index.items)) + most, most):
        if len(codes) < index.q:
            continue
        items, diagonals = _regions(codes, index)
        starts = np.array([p[1] for p in places])
        for at in range(0, len(items), BANDS):
            for item, start, end, edits in _align(codes, index, items[at:at + BANDS], diagonals[at:at + BANDS]):
                row, place, offset = places[max(0, np.searchsorted(starts, (start + end) // 2, "right") - 1)]
                first = max(0, start - place) + offset
                found.add((row, index.ids[item], -len(index.items[item]), edits, first,
                           max(first, end - place + offset)))
    best: list[tuple[int, int, int, int, int]] = []
    for row, item_id, _, edits, start, end in sorted(found):
        x = (row, item_id, start, end, edits)
        same = (y for y in reversed(best) if y[:2] == x[:2]) if best and best[-1][:2] == x[:2] else ()
        if all(x[3] <= y[2] or y[3] <= x[2] for y in same):
            best.append(x)
    return best


def _indexes(benchmark: DataFrame, q: int, rate: float) -> Iterator[PassageIndex]:
    """The benchmark in blocks of bounded size, each to be searched for in one pass."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield passage_index(block, q, rate)
            block, size = [], 0
    yield passage_index(block, q, rate)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, q: int = Q, rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id, item_id, start_at, end_at, edits`` for each passage found, whole or in part.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; positions
    count code points, the end is exclusive. Case of A-Z and the kind of white
    space do not matter. Null and empty texts match nothing, and repeated rows are
    each reported. Items under ``q`` characters, which also turn up by chance, are
    searched for only with a smaller ``q``.
    """
    found = None
    columns = "doc_id long, item_id long, start_at long, end_at long, edits long"
    for index in filter(None, _indexes(benchmark, q, rate)):
        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                rows = find_passages(batch.column(1).to_pylist(), index)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r[0] for r in rows], pa.int64()))]
                    + [pa.array([r[c] for r in rows], pa.int64()) for c in range(1, 5)],
                    names=["doc_id", "item_id", "start_at", "end_at", "edits"])
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, columns)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], columns) if found is None else found


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold passages of the benchmark."""
    return benchmark_passages(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))


def _holds_passage(text: Column, index: PassageIndex) -> Column:
    """Whether ``text`` holds a passage of ``index``."""
    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        rows = {r[0] for r in find_passages(texts.to_pylist(), index)}
        return pa.array([i in rows for i in range(len(texts))])

    return search(text)


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage."""
    for index in filter(None, _indexes(corpus_table(spark, sf_dir, "benchmark"), Q, EDIT_RATE)):
        docs = docs.where(~_holds_passage(F.col("text"), index))
    return docs
