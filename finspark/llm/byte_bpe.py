"""Byte-level byte pair encoding and decoding with a public rank file."""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from finspark.session import bound_batches

#: Words, numbers and other signs with one leading space at most, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two other signs. Matches never reach across it, except that it belongs to the next one.
SPACE = re.compile(r" (?<=\S )(?=\S)")
#: Distinct strings remembered by each Python worker, and the longest of them in characters.
MEMORY_STRINGS, MEMORY_CHARS = 500_000, 40
#: Bytes from which a word's merges are kept in a heap; rank of a pair that is no token.
LONG_WORD, NEVER = 256, 1 << 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Remembered(dict):
    """Results of a function of a string; forgets all when full."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= MEMORY_CHARS:
            if len(self) >= MEMORY_STRINGS:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers.

    A word's bytes are folded by repeatedly merging the neighbours whose union
    has the lowest rank, the leftmost first.  Each worker folds a word once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Remembered(self.encode_word)
        self.spaced = Remembered(lambda unit: self.encode_words(" " + unit))

    def __reduce__(self):
        return BytePairs, (self.ranks,)

    def encode(self, text: str | None) -> bytes:
        first, *others = SPACE.split(text or "")
        return self.encode_words(first) + b"".join(map(self.spaced.__getitem__, others))

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed or b"").cast("I")))

    def encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def encode_word(self, word: str) -> bytes:
        ids = self.fold(word.encode("utf-8", "surrogatepass"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def fold(self, word: bytes) -> list[int]:
        """Merge by scanning for the lowest rank, which is fastest for words of usual length."""
        if word in self.ranks:
            return [self.ranks[word]]
        if len(word) > LONG_WORD:
            return self.fold_long(word)
        rank = self.ranks.get
        parts = [word[i:i + 1] for i in range(len(word))]
        pairs = [rank(word[i:i + 2], NEVER) for i in range(len(word) - 1)] + [NEVER]
        while (lowest := min(pairs)) != NEVER:
            at = pairs.index(lowest)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            pairs[at] = rank(parts[at] + parts[at + 1], NEVER) if at + 1 < len(parts) else NEVER
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
        return [self.ranks[part] for part in parts]

    def fold_long(self, word: bytes) -> list[int]:
        """The same merges taken from a heap, for words of thousands of bytes."""
        ranks = self.ranks
        ends = list(range(1, len(word) + 1))  # of the part that starts here; 0 if none does
        starts = list(range(-1, len(word)))  # of the part before the one that starts here
        merges = [(ranks[pair], i, i + 2) for i in range(len(word) - 1) if (pair := word[i:i + 2]) in ranks]
        heapify(merges)
        while merges:
            _, at, end = heappop(merges)
            middle = ends[at]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has been merged since
            ends[at], ends[middle] = end, 0
            starts[end] = at
            if end < len(word) and (rank := ranks.get(word[at:ends[end]])) is not None:
                heappush(merges, (rank, at, ends[end]))
            if at and (rank := ranks.get(word[starts[at]:end])) is not None:
                heappush(merges, (rank, starts[at], end))
        return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


def encode_and_decode(ranks: dict[bytes, int]) -> tuple:
    """Functions for columns: text to packed token ids, and packed token ids to the text's bytes.

    Each match of the split pattern is encoded by itself, and the text of a
    special token is ordinary text.  Null counts as empty.
    """
    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(BytePairs(ranks))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.encode)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode)

    return encode, decode
