"""Spelling variants against all pairs; words are made up for the tests."""

import random
from collections import Counter

import pytest

from finspark.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, n, letters="abé", longest=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, longest + 1))) for _ in range(n)})


@pytest.mark.parametrize("shared", [0, 2])
@pytest.mark.parametrize("seed", range(4))
def test_near_words_are_all_pairs_one_edit_apart(seed, shared):
    words = [("ba"[:shared] + w) for w in made_up_words(seed, 300)]
    got = list(spelling.near_words(words, shared))
    assert sorted(got) == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)]


def expected(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("shortest", [1, 5])
def test_variants_match_brute_force(spark, monkeypatch, shortest):
    monkeypatch.setattr(spelling, "CELL_WORDS", 200)
    rng = random.Random(2)
    counts = {w: rng.choice([3, 4, 6, 7, 13, 30, 64, 200]) for w in made_up_words(9, 900, longest=8) if len(w) >= shortest}
    rows = list(counts.items()) + [("ababa" * 2000, 5), ("" if shortest == 1 else "rare", 99), ("abbab" * 3, 2), (None, 9)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").selectExpr("*", "1 root", "2 near"),
                                     min_length=shortest).collect()
    assert len(got) == len(counts) + 1
    assert {tuple(r) for r in got} == expected(counts | {"ababa" * 2000: 5})
    assert sum(r["root"] not in (r["word"], r["form"]) for r in got) > 5


def test_counts_cover_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_CHARS", 7)
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["Ab ab, aB-Éa éa×b 漢ab1ab", "", None, "x" * 1000 + " y" * 50]
    got = spelling.count_words(spark.createDataFrame([(t, "x") for t in texts * 2], "text string, word string")).collect()
    want = Counter("ab ab ab Éa éa×b ab ab".split() * 2 + ["x" * 1000] * 2 + ["y"] * 100)
    assert {(r["word"], r["n"]) for r in got} == set(want.items())
    assert spelling.spelling_variants(spelling.count_words(spark.createDataFrame([], "text string"))).count() == 0
