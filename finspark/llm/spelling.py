"""Spelling variants: words one edit apart, each led to its most frequent form."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.session import ensure_checkpoint_dir, ship_package

LETTERS = "A-Za-zÀ-ÿ"
WORD, GAP = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
#: Characters read at once, and distinct words a task holds before it passes their counts on.
PIECE_CHARS, HELD_WORDS = 1 << 20, 200_000
#: Words searched in one task call, on average.
CELL_WORDS = 20_000
LAST = "\U0010ffff"


def pieces(text: str) -> Iterator[str]:
    """Cut a text into parts of about a million characters, never inside a word."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        gap = GAP.search(text, start + PIECE_CHARS)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each run of letters with A-Z lower-cased: ``word, n``.  Null texts have none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                for piece in pieces(text):
                    found.update(WORD.findall(piece.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(found) > HELD_WORDS:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"]).astype({"word": str, "n": "int64"})

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_words(words: list[str], shared: int = 0) -> Iterator[tuple[str, str]]:
    """All pairs one edit apart in a sorted list of distinct words with the same first ``shared`` characters.

    For each word, those after it are read in order.  Row ``d`` of the edit
    matrix holds the distances of the first ``d`` characters read to the word's
    first ``d - 1``, ``d`` and ``d + 1``; no other cell can lead to one edit.  A
    word keeps the rows of the prefix it has in common with the one read before.
    Once every cell of a row exceeds one edit, so does every word with that
    prefix, and all of them are skipped.
    """
    for at, word in enumerate(words, 1):
        size, padded = len(word), word + "\0\0"
        before, rows = word, [(2, 0, 1)] + [(1, 0, 1)] * size
        while at < len(words):
            other, d = words[at], shared
            while d < len(rows) - 1 and d < len(other) and before[d] == other[d]:
                d += 1
            del rows[d + 1:]
            left, same, right = rows[d]
            while d < len(other) and d <= size:
                c = other[d]
                left = min(left + (c != padded[d - 1]), same + 1)
                same = min(same + (c != padded[d]), left + 1, right + 1)
                right = min(right + (c != padded[d + 1]), same + 1) if d < size else 2
                if left > 1 and same > 1 and right > 1:
                    break
                rows.append((left, same, right))
                d += 1
            before = other
            if d < len(other):
                at = bisect_right(words, other[:d + 1] + LAST, at)
            else:
                if abs(size - d) <= 1 and rows[d][size - d + 1] == 1:
                    yield word, other
                at += 1


def _pairs(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Both directions of each pair of words one edit apart: ``word, near, near_n``.

    Going by the shorter one's length, two such words agree in their first two
    thirds, in their last two thirds, or in the first and the last third.  Each
    word is dealt to the cells of these parts, taking itself as the shorter or
    as the longer one.  Last parts are read backwards, so that they too are
    prefixes in a sorted list.
    """
    size, dealt = F.length("word"), []
    for shorter in (size, size - 1):
        part = F.greatest(F.floor(shorter * 2 / 3), F.lit(1)).cast("int")
        ends = F.concat(F.left("word", shorter - part), F.lit(" "), F.right("word", shorter - part))
        for side, text, key in (("first", F.col("word"), F.left("word", part)), ("last", F.reverse("word"), F.right("word", part)),
                                ("ends", F.col("word"), ends)):
            dealt.append(F.struct(F.lit(side).alias("side"), shorter.alias("shorter"), part.alias("part"), text.alias("text"),
                                  F.xxhash64(F.lit(side), shorter, key).alias("key")))
    cells = max(1, ceil(vocabulary.count() * len(dealt) / CELL_WORDS))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        n, out = dict(zip(zip(rows["side"], rows["text"]), rows["n"])), []
        ordered = sorted(zip(rows["side"], rows["shorter"], rows["part"], rows["key"], rows["text"]))
        for (side, shorter, part, _), group in groupby(ordered, lambda r: r[:4]):
            for a, b in near_words([r[4] for r in group], shorter - part if side == "ends" else part):
                # A pair belongs to its shorter word's length, and to the first of the sides that agree.
                if min(len(a), len(b)) != shorter or side == "last" and a[-part:] == b[-part:] \
                        or side == "ends" and (a[:part] == b[:part] or a[-part:] == b[-part:]):
                    continue
                found = [(a, b, n[side, b]), (b, a, n[side, a])]
                out += [(w[::-1], v[::-1], k) for w, v, k in found] if side == "last" else found
        return pd.DataFrame(out, columns=["word", "near", "near_n"]).astype({"word": str, "near": str, "near_n": "int64"})

    return (vocabulary.select("n", F.inline(F.array(*dealt))).where(F.col("shorter") >= min_length)
            .groupBy(F.pmod("key", F.lit(cells)).alias("cell"))
            .applyInPandas(search, "word string, near string, near_n long"))


def spelling_variants(counts: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead each word to the form it is probably a variant of: ``word, form, root, n, n_near, form_n``.

    ``counts`` holds distinct words and their occurrences ``n``.  Words under
    ``min_length`` characters or ``min_count`` occurrences are left out, and so
    are null words.  Two words are near if one inserted, deleted or replaced
    character turns one into the other; ``n_near`` counts these.  ``form`` is
    the most frequent near word, the smallest of several, if it is at least
    ``ratio`` times as frequent as the word, else null.  ``root`` is where the
    chain of forms ends: the word itself if it has none.
    """
    spark = counts.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    vocabulary = counts.select("word", "n").where((F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    best = _pairs(vocabulary, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    strong = -F.col("best.n") >= ratio * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, -F.col("best.n")).alias("form_n")).checkpoint()

    # Each round doubles the steps taken.  Frequencies double with every step, so chains are short.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
