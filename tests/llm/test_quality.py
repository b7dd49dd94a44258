"""Quality measures against plain Python; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from finspark.llm import quality

PROSE = "the cat sat on a mat and the dog ran to the old house by the river".split()


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(PROSE) for _ in range(rng.randrange(120, 200))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["a b c", "a  b c", "", " ", "x y z 漢字 é", "# | b"]) for _ in range(9)) for _ in range(20)]
    texts += [None, "", " \t\v\f\r\n ", "a", "a a a a a", "a a a a a a", "word " * 20_000, "y" * 50_000]
    junk = [" ".join(rng.choice(PROSE).upper() + "!!" + str(rng.randrange(9)) * 3 for _ in range(150 + i)) for i in range(3)]
    return [(i, t, "en" if i % 7 else None) for i, t in enumerate(texts)] + [(1000, j, "en") for j in junk] + [(None, "a b", "xx")]


def test_measures_match_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 reference", "2 common", "3 words")
    got = quality.quality_rules(docs).collect()
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert (Counter((r["doc_id"], *(r[m] for m in measures)) for r in got)
            == Counter((i, *expected(t)) for i, t, _ in rows))
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    verdicts = {r["doc_id"]: r["kept"] for r in got if not r["base_failed"]}
    assert verdicts.pop(1000) is False and all(verdicts.values()) and len(verdicts) > 40


def test_empty_table(spark):
    assert quality.quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_distance_of_histograms(spark):
    from pyspark.sql import functions as F

    def distance(a, b):
        return spark.range(1).select(quality.js_distance(*(F.lit(x) for x in (a, b)))).first()[0]

    p, q = [0.5, 0.5, 0.0], [0.25, 0.5, 0.25]
    middle = [(x + y) / 2 for x, y in zip(p, q)]
    want = sum(x * math.log2(x / m) / 2 for side in (p, q) for x, m in zip(side, middle) if x)
    assert distance(p, q) == pytest.approx(math.sqrt(want))
    assert distance([1.0, 0.0], [0.0, 1.0]) == pytest.approx(1) and distance(p, p) == pytest.approx(0, abs=1e-7)
