"""Exact token counts for every prefix of a text.

A text that must be cut costs another encoding per try if only its ids are
known. Here each word is walked once. The encoding of its first i symbols is that
of its first j symbols and one more token, for the only j at which this token
stays apart from the one before it. So the count at i is the count at j plus one,
and one pass gives the counts of all prefixes. With them stored, how many tokens
a text has, what a part of it costs and where it must be cut for a budget are
look-ups.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import corpus_table

#: Words of a text in lower case.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Tokens of a text that goes into one training sequence.
LIMIT = 2048
#: Runs between spaces, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 600_000
#: Characters counted together.
CHARS = 1 << 22
#: Ends the last token of a word.
END = "</w>"

# A byte that prints stands for itself in the vocabulary, the others for the code points from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class _Remembered(dict):
    """Results of ``make`` by argument; starts anew when it is full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = made = self.make(key)
        return made


class PrefixCounter:
    """Counts tokens by the vocabulary of a byte-level BPE file with word ends (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        self.vocab = made["model"]["vocab"]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(made["model"]["merges"])}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.longest = max(len(t.removesuffix(END)) for t in self.vocab)
        special = [t["content"] for t in made["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.edges = _Remembered(self._edge)
        self.apart = _Remembered(self._apart)
        self.steps = _Remembered(self._steps)
        # What is known of the prefixes of the last word: tokens with and without a word end.
        self.walked, self.last, self.count, self.ended = "", [""], [0], [0]

    def _edge(self, asked: tuple[str, int]) -> list[tuple[str, int]]:
        """The parts that a token has on one side while it is made, with the merge that takes each up."""
        token, side = asked
        edge = [(token, len(self.ranks))]
        while pair := self.halves.get(token):
            token = pair[side]
            edge.append((token, self.ranks[pair]))
        return edge

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether no merge joins two neighbouring tokens while they are made.

        Of equal merges the left one comes first.
        """
        left, right = self.edges[pair[0], 1], self.edges[pair[1], 0]
        return not any((rank := self.ranks.get((a, b))) is not None and rank < until_a and rank <= until_b
                       for a, until_a in left for b, until_b in right)

    def _fits(self, at: int, token: str) -> bool:
        """Whether ``token`` follows the tokens of the first ``at`` symbols."""
        return token in self.vocab and (not at or self.apart[self.last[at], token])

    def _start(self, text: str, i: int, end: str) -> int:
        """Where the last token of the first ``i`` symbols starts; there is exactly one place."""
        return next(j for j in range(i - 1, max(-1, i - self.longest - 1), -1) if self._fits(j, text[j:i] + end))

    def word(self, word: str) -> list[int]:
        """The number of tokens of each prefix of ``word``, by code points.

        What it shares with the word before it is not walked again.
        """
        text = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(_SYMBOLS)
        vocab, apart, last, count, ended = self.vocab, self.apart, self.last, self.count, self.ended
        same = 0
        for a, b in zip(text, self.walked):
            if a != b:
                break
            same += 1
        del last[same + 1:], count[same + 1:], ended[same + 1:]
        self.walked = text
        start = same - len(last[same])
        for i in range(same + 1, len(text) + 1):
            # Most often the last token grows, or ends the word as it is.
            token = text[start:i]
            if token not in vocab or start and not apart[last[start], token]:
                start = self._start(text, i, "")
                token = text[start:i]
            final = token + END
            if final in vocab and (not start or apart[last[start], final]):
                ended.append(count[start] + 1)
            else:
                ended.append(count[self._start(text, i, END)] + 1)
            last.append(token)
            count.append(count[start] + 1)
        if len(text) == len(word):
            return ended[1:]
        return [n for n, after in zip(ended[1:], [*word.encode()[1:], 0]) if after & 0xC0 != 0x80]

    def _steps(self, run: str) -> bytes:
        """What each character of a run of text adds to the count."""
        if run.isalpha():
            counts = self.word(run)
            return array("i", map(sub, counts, (0, *counts))).tobytes()
        steps, at = array("i"), 0
        for found in WORDS.finditer(run):
            word = found[0]
            if len(word) > 1 and word[0] == "'" and word[1].isalpha():
                # Cut inside, a short form such as 're is an apostrophe and letters.
                counts = [sum(self.word(p)[-1] for p in WORDS.findall(word[:i])) for i in range(1, len(word))]
                counts.append(self.word(word)[-1])
            else:
                counts = self.word(word)
            steps.frombytes(bytes(4 * (found.start() - at)))
            steps.extend(map(sub, counts, [0, *counts]))
            at = found.end()
        steps.frombytes(bytes(4 * (len(run) - at)))
        return steps.tobytes()

    def _plain(self, text: str) -> np.ndarray:
        lower = _lower(text)
        # A space adds nothing, as all white space.
        counts = np.cumsum(np.frombuffer(bytes(4).join(map(self.steps.__getitem__, lower.split(" "))), np.int32),
                           dtype=np.int32)
        if len(lower) == len(text):
            return counts
        # Only a capital I with a dot has two characters in lower case.
        return counts[np.cumsum([2 if c == "İ" else 1 for c in text]) - 1]

    def text(self, text: str) -> np.ndarray:
        """The number of tokens of each non-empty prefix of ``text``, by code points of its NFC form."""
        done, before, at = [], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            part = unicodedata.normalize("NFC", text[at:found.start()])
            counts = self._plain(part + found[0]) + before
            before = counts[-1] = (counts[len(part) - 1] if part else before) + 1
            done.append(counts)
            at = found.end()
        done.append(self._plain(unicodedata.normalize("NFC", text[at:])) + before)
        return np.concatenate(done, dtype=np.int32)

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        """``text`` for each; new words are walked in order, so that each goes on from the one before it."""
        new: set[str] = set()
        for text in texts:
            new.update(_lower(text).split(" "))
        for run in sorted(new - self.steps.keys()):
            self.steps[run]
        return [self.text(t) for t in texts]


def _lower(text: str) -> str:
    """Lower case, each character by itself, with plain spaces for the commonest white space."""
    return text.replace("Σ", "σ").lower().replace("\n", " ").replace("\t", " ").replace("\r", " ")


@cache
def _counter(path: str) -> PrefixCounter:
    """One counter a worker and file, which keeps what it remembers between tasks."""
    return PrefixCounter(path)


def _portions(batch: pa.RecordBatch) -> Iterable[tuple[int, list[str]]]:
    """The texts of a batch in portions of about ``CHARS``, each with the row it starts at."""
    held, size, at = [], 0, 0
    for row, text in enumerate(batch.column("text"), 1):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= CHARS or row == batch.num_rows:
            yield at, held
            held, size, at = [], 0, row


def prefix_counts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``prefix_tokens`` in place of ``text``, by the vocabulary file at ``path``.

    Its element i is the exact number of tokens of the first i + 1 characters
    (code points of the text's NFC form), as if they stood alone: no tokens for
    begin and end, one for each special token that the text spells out. A longer
    prefix can have fewer tokens. A null or an empty text has an empty array.
    """
    others = [c for c in docs.columns if c not in ("text", "prefix_tokens")]
    schema = docs.select(*others, F.lit(None).cast("array<int>").alias("prefix_tokens")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _portions(batch):
                counts = _counter(path).texts(texts)
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in others),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))],
                    names=[*others, "prefix_tokens"])

    return docs.select(*others, "text").mapInArrow(count, schema)


def tokens_before(counts: Column, chars: Column | int) -> Column:
    """The tokens of the first ``chars`` characters; those of the whole text if it is shorter."""
    n = F.least(F.size(counts), chars if isinstance(chars, Column) else F.lit(chars))
    return F.when(n > 0, F.get(counts, n - 1)).otherwise(0)


def longest_prefix(counts: Column, budget: int) -> Column:
    """The most characters that have at most ``budget`` tokens."""
    fits = F.array_position(F.transform(F.reverse(counts), lambda n: n <= budget), F.lit(True))
    return F.when(fits > 0, F.size(counts) - fits + 1).otherwise(0)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's bytes and tokens, whether it is too long for one training sequence, and what fits in."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = corpus_table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counts = F.col("prefix_tokens")
    counted = prefix_counts(docs, path).select(
        "*", tokens_before(counts, F.size(counts)).cast("long").alias("n_tokens"))
    over = F.col("n_tokens") > LIMIT
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"),
                          F.when(over, longest_prefix(counts, LIMIT)).otherwise(F.size(counts)).alias("chars_within"))
