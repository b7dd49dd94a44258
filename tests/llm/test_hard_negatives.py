"""Hard negatives against all pairs of made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from finspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, every, positives=5, negatives=3):
    usable = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            vector = [math.floor(256 * float(np.float32(x))) for x in v]
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    out = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, of == label) for i, (of, other) in usable.items() if i != a)
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            found = [(n, j) for n, j, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(found[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(70)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.8) for c in centres[i % 5]], rng.choice([i % 5, i % 5, 9])) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(60)] + [rows[3], (5, rows[6][1], 0)]
    odd = [None, [], [1.0], [None] * 70, [float("nan")] * 70, [float("inf")] * 70, [0.0] * 70]
    return rows + [(400 + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1), (410, rows[0][1], None)]


@pytest.mark.parametrize("block", [4096, 7])
def test_same_as_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 anchor", "2 vector", "3 score")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_intervals_hold_the_scores_and_rule_pairs_out():
    import pandas as pd

    rng = np.random.default_rng(1)
    table = pd.DataFrame({"vec_id": range(400), "label": 0, "vector": list(np.floor(rng.standard_normal((400, 64)) * 32).astype(int))})
    anchors, rows = hard_negatives.Anchors(table[:50], 64), hard_negatives.Codes(table, 64).encode()
    i, j = (x.ravel() for x in np.meshgrid(np.arange(50), np.arange(400), indexing="ij"))
    exact = (anchors.vectors[i] * rows.vectors[j]).sum(axis=1)
    scored = []
    anchors.vectors, vectors = type("Seen", (), {"__getitem__": lambda self, at: scored.append(len(at)) or vectors[at]})(), anchors.vectors
    low, high = np.full(50, 20_000), np.full(50, 60_000)
    got = anchors.scores(i, rows, j, low, high)
    wanted = (exact >= 20_000) & (exact <= 60_000)
    assert sorted(zip(*got)) == sorted(zip(i[wanted], j[wanted], exact[wanted]))
    assert scored[0] < len(i) / 4


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
