"""Fingerprints and numbers against plain versions, on texts made up for the tests."""

import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from moodline.llm import personal_data, quality_cascade, simhash, warc_packages


def test_fingerprints_equal_counting_bits():
    rnd = random.Random(2)
    made = [None, "", " \n\t", "One", "one TWO", "é É x", *(
        " ".join(rnd.choice(["The", "and", "of", "É", "x y"]) for _ in range(rnd.randint(1, 60))) for _ in range(200))]
    for text in made:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(None if text is None else text.encode()) % (1 << 64) == want


def test_cards_and_phones_equal_plain_expressions():
    def passes(digits: str) -> bool:
        total = 0
        for n, d in enumerate(reversed(digits)):
            twice = int(d) * (1 + n % 2)
            total += twice - 9 if twice > 9 else twice
        return total % 10 == 0

    rnd, found = random.Random(3), {"card": 0, "phone": 0}
    for _ in range(20_000):
        text = "".join(rnd.choice("0123456789012345678901234567890123456789 -+(.x") for _ in range(rnd.randint(10, 40)))
        want = []
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and passes(digits):
                want.append((*m.span(), "card"))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                want.append((*m.span(), "phone"))
        got = [s for s in personal_data.pattern_spans(text) if s[2] in found]
        assert sorted(got) == sorted(want)
        for *_, kind in want:
            found[kind] += 1
    assert min(found.values()) > 50


def test_chosen_segments_score_highest_of_all_segmentations():
    def highest(at: int, n: int, tops: list) -> float:
        """The best score from atom ``at`` on, by trying everything."""
        if at >= n:
            return 0.0
        return max([highest(at + 1, n, tops), *(top + highest(j, n, tops) for i, j, top in tops if i == at)])

    rnd = np.random.default_rng(4)
    for n in [0, 1, *rnd.integers(2, 9, 200)]:
        spans = [(i, j, rnd.normal(size=3).tolist()) for i in range(n) for j in range(i + 1, n + 1) if rnd.random() < 0.5]
        weights = rnd.normal(size=(4, 3))
        got = personal_data._best(int(n), spans, weights)
        score = {(i, j): (weights @ f) for i, j, f in spans}
        assert all(a[1] <= b[0] for a, b in zip(got, got[1:]))
        assert sum(score[i, j][kind] for i, j, kind in got) == pytest.approx(
            highest(0, int(n), [(i, j, s.max()) for (i, j), s in score.items()]))


def test_quality_measures_and_verdicts_equal_plain_counting(spark, scratch):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols, again = len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        poor = failed or (25 * symbols > len(text) or 3 * sum(c.isupper() for c in text) > len(text)
                          or 5 * sum(a == b for a, b in zip(words, words[1:])) > len(words)
                          or 2 * again > text.count("\n") + 1)
        return len(words), sum(map(len, words)), symbols, again, len(repeated), failed, not poor

    rnd = random.Random(5)
    made = [None, "", " \n\x0b", "\n".join(["a line that comes again"] * 9)]
    for _ in range(300):
        parts = rnd.choice([["the", "of", "é", "\u00a0x"], [f"w{i}" for i in range(300)], ["#", "a1", "b2|", "<c>"], ["AB", "CD", "e"]])
        made.append("".join(rnd.choice(parts) + rnd.choice("  \t\n") for _ in range(rnd.randint(1, 90))))
        if rnd.random() < 0.3:
            made[-1] += made[-1][:rnd.randint(0, 200)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    docs.selectExpr("doc_id", "'s' AS source", "'en' AS lang", "0L AS n_chars", "text").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r[1:] for r in quality_cascade.document_quality(spark, scratch).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()}
    want = {i: plain(t) for i, t in enumerate(made)}
    assert {i: (got[i], made[i]) for i in want if tuple(got[i]) != want[i]} == {}
    assert {w[5:] for w in want.values()} == {(True, False), (False, False), (False, True)}


def test_zip64_directories_are_read(monkeypatch, scratch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # 64-bit fields for all that is longer or further in
    members = {"a": b"short", "b": b"x" * 5000, "c": b"", "d": b"last one, after the others"}
    with zipfile.ZipFile(f"{scratch}/a.zip", "w") as made:
        for name, data in members.items():
            made.writestr(name, data)
    whole = open(f"{scratch}/a.zip", "rb").read()
    assert b"PK\6\6" in whole and b"PK\6\7" in whole
    with pa.OSFile(f"{scratch}/a.zip") as file:
        found = warc_packages.read_directory(file)
    assert {name: whole[start:start + size] for name, (start, size) in found.items()} == members
