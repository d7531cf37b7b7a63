"""Token counts, whitening and the Merkle manifest against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodline.llm import merkle_manifest, token_counts, whitening

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(n: int = 150) -> list[str]:
    rnd = random.Random(3)
    parts = ["a", "B", "é", "é", " ", "  \n", "'", "'s", "'RE", "12", "!", "İ", "Σ", "日本", "<|endoftext|>",
             "<|end", "the", "ing", "tion", "😀", "hello", "\x1c", " ", "zz" * 20]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_counts_of_all_prefixes_equal_the_library(spark):
    library = Tokenizer.from_file(PATH)
    texts = [None, "", " ", "word " * 3000, *(unicodedata.normalize("NFC", t) for t in made_up_texts())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "prefix_tokens", F.lit("clash"))
    counts = F.col("prefix_tokens")
    rows = token_counts.prefix_counts(docs, PATH).select(
        "*", token_counts.longest_prefix(counts, 3).alias("cut"), token_counts.tokens_before(counts, 2).alias("two")
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        cuts = range(1, len(text) + 1) if len(text) < 1000 else [len(text)]
        want = {i: len(library.encode(text[:i], add_special_tokens=False).ids) for i in cuts}
        assert len(r.prefix_tokens) == len(text) and {i: r.prefix_tokens[i - 1] for i in cuts} == want, text
        if len(text) < 1000:
            assert r.cut == max((i for i in cuts if want[i] <= 3), default=0)
            assert r.two == want.get(min(2, len(text)), 0)
    assert token_counts.prefix_counts(docs.limit(0), PATH).count() == 0


def test_texts_that_are_not_normalized_count_as_the_library_has_them():
    library, counter = Tokenizer.from_file(PATH), token_counts.PrefixCounter(PATH)
    for text, counts in zip(made_up_texts(400), counter.texts(made_up_texts(400))):
        assert (counts[-1] if len(counts) else 0) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("high", [1, 2, 300, 1 << 40])
def test_common_bits_give_exact_products(high):
    x = np.random.default_rng(1).integers(0, high, (777, 5))
    assert (whitening.products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_plain_arithmetic(spark):
    rnd = np.random.default_rng(2)
    rows = [v.tolist() for v in (rnd.normal(size=(300, 6)) @ rnd.normal(size=(6, 6)) * 3).astype(np.float32)]
    rows += rows[:40] + [rows[0]] * 50  # repeats count once
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>").withColumn("x", F.lit(1))
    got = whitening.whiten(df, "vec_id", "embedding").orderBy("vec_id", "component").collect()
    assert len(got) == 6 * len(rows)
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in rows], object)
    distinct = np.array(sorted({tuple(v) for v in x}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = ((n * x - sums).astype(float) / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert [r.deviation for r in got[::6]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(np.abs([r.whitened for r in got]).reshape(-1, 6), np.abs(white), atol=1e-9)
    assert np.allclose([r.explained for r in got[:6]], values[::-1] / values.sum())
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert whitening.whiten(df.where("embedding is null"), "vec_id", "embedding").count() == 0


def test_a_dimension_without_variance_has_no_component(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0]), (3, [3.0, 5.0])], "vec_id long, e array<double>")
    got = whitening.whiten(df, "vec_id", "e").orderBy("vec_id", "component").collect()
    assert [r.whitened is None for r in got] == [False, True] * 3 and {abs(r.whitened) for r in got[::2]} == {1.0}


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """doc_id, leaf, subroot, root and the digests beside the path, by walking lists."""
    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def tree(nodes):
        beside, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for k, p in enumerate(at):
                run, i = nodes[p // 8 * 8:p // 8 * 8 + 8], p % 8
                beside[k].append(("".join(run[:i]), "".join(run[i + 1:])))
                at[k] = p // 8
            nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        return nodes[0], beside

    languages = defaultdict(list)
    for r in rows:
        languages[r[2]].append(r)
    order = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    made = []
    for lang in order:
        held = sorted(languages[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        made.append((held, *tree([leaf(r) for r in held])))
    root, tops = tree([sub for _, sub, _ in made])
    return [(r[0], leaf(r), sub, root, p + top) for (held, sub, paths), top in zip(made, tops)
            for r, p in zip(held, paths)]


def test_manifest_equals_lists(spark):
    rnd = random.Random(4)
    ids = [*range(150), *(rnd.randrange(-(1 << 63), 1 << 63) for _ in range(60)), 63, 64, 64, 64, None, None]
    rows = [(i, rnd.choice("ab"), rnd.choice(["en", "en", "en", "é", "", None]), rnd.choice([None, 7]),
             rnd.choice([None, "", "Text", "ñ" * 30])) for i in ids]
    rows += [rows[0], (5, None, "alone", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").withColumn(
        "place", F.lit("clash"))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in
           merkle_manifest.manifest(docs).collect()]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows), key=repr)
    assert merkle_manifest.manifest(docs.limit(0)).count() == 0


def test_changed_text_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"Text {i}") for i in range(70)],
                                 "doc_id long, source string, lang string, n_chars int, text string")
    found = merkle_manifest.leaf(F.when(F.col("doc_id") == 9, "text 9").otherwise(F.col("text")))
    made = merkle_manifest.manifest(docs.withColumn("as_found", found))
    bad = made.where(merkle_manifest.fold(F.col("as_found"), F.col("steps")) != F.col("root"))
    assert [r.doc_id for r in bad.collect()] == [9]
