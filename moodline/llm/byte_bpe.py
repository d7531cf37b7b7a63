"""Byte-level BPE: texts to token ids and back, from a table of merge ranks.

A text is cut into words by the tokenizer's pattern. Each distinct word of a
batch starts as an array of single bytes, and the neighbours whose
concatenation has the lowest rank are merged until no pair has a rank. Decoding
puts the tokens' bytes together again.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table

#: Words of a text. White space is Unicode's; a run before a word leaves it one space.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 600_000
#: Bytes of a word from which a queue of pairs is faster than looking at all.
LONG_WORD = 64
#: Words turned into ids at once.
_WORDS = 1 << 19
_remembered: dict[bytes, list[int]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merge the lowest-ranked pair, the leftmost of equals, until none is left."""
    if word in ranks:
        return [ranks[word]]
    parts = [word[i:i + 1] for i in range(len(word))]
    if len(parts) >= LONG_WORD:
        return _encode_long(parts, ranks)
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _encode_long(parts: list[bytes | None], ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a queue, for words whose pairs are too many to look at each time."""
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(r, i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := ranks.get(a + b)) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, None
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
        for left, right in ((before[i], i), (i, k)):
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                if (r := ranks.get(joined)) is not None:
                    heapq.heappush(queue, (r, left, joined))
    return [ranks[p] for p in parts if p is not None]


def _encode_words(words: pa.Array, ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words`` in a row, and how many each word has; equal words are encoded once."""
    coded = words.cast(pa.binary()).dictionary_encode()
    found = []
    for word in coded.dictionary.to_pylist():
        ids = _remembered.get(word)
        if ids is None:
            ids = encode_word(word, ranks)
            if len(word) < LONG_WORD:
                if len(_remembered) >= REMEMBERED:
                    _remembered.clear()
                _remembered[word] = ids
        found.append(ids)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    tokens = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
    which = coded.indices.to_numpy()
    n = sizes[which]
    starts = (np.cumsum(sizes) - sizes)[which]
    return tokens[np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())], n


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of ``text``; none for a null or empty one. Special tokens are ordinary text."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        offsets = texts.offsets.to_numpy()
        words = texts.values
        done, sizes = [], [np.zeros(1, np.int64)]
        for at in range(offsets[0], offsets[-1], _WORDS):
            tokens, n = _encode_words(words.slice(at, min(_WORDS, offsets[-1] - at)), ranks)
            done.append(tokens)
            sizes.append(n)
        ends = np.cumsum(np.concatenate(sizes))
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]].astype(np.int32)),
                                        pa.array(np.concatenate(done) if done else np.zeros(0, np.int32)))

    return ids(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0)))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for, in their order."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    table = F.split(F.lit(",".join(p.hex() for p in pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``, by the rank file at ``path``."""
    return docs.select("doc_id", encode(F.col("text"), read_ranks(path)).alias("token_ids"))


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text they give back."""
    coded = encode_documents(corpus_table(spark, sf_dir, "documents"), _rank_file())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), read_ranks(_rank_file())), 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of ``docs``, with where each text is from."""
    return docs.select("doc_id", "lang", "source", encode(F.col("text"), read_ranks(_rank_file())).alias("token_ids"))
