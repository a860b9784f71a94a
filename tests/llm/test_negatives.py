"""Hard negatives against scoring every pair by itself."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from thermoscope.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, family string"  # one column with a name used inside


def expected(rows, k):
    vectors = {i: ([math.floor(256 * x) for x in v], str(label)) for i, v, label, _ in rows}
    out = set()
    for anchor, (own, label) in vectors.items():
        if anchor % 5:
            continue
        score = {i: sum(a * b for a, b in zip(own, v)) for i, (v, _) in vectors.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if vectors[i][1] == label][:k]:
            top = score[positive]
            near = [i for i in order if vectors[i][1] != label and 80 * top <= 100 * score[i] <= 100 * top][:k]
            out |= {(anchor, positive, n + 1, i, top, score[i]) for n, i in enumerate(near)}
    return out


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 20)
    monkeypatch.setattr(negatives, "TILE", 8)
    random = np.random.default_rng(1)
    rows = [(i, (random.normal(size=11) * 0.3 + 0.2).tolist(), i % 3, "f") for i in range(90)]
    rows += [(100 + i, rows[1][1], i % 3, "f") for i in range(12)]  # equal vectors under several labels
    rows += [(200, [0.0] * 11, 1, "f"), (201, [0.5], 2, "f")]  # all zeros, and a short one
    odd = [(300, None, 1, "f"), (301, [None] * 11, 1, "f"), (302, [float("nan")] * 11, 1, "f"), (303, rows[0][1], None, "f"), (None, rows[0][1], 1, "f"), rows[5]]
    got = negatives.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 5 == 0, 4, 4).collect()
    fields = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = expected(rows, 4)
    assert {tuple(r[f] for f in fields) for r in got} == want and len(got) == len(want) > 20


def test_empty_table_and_lone_rows(spark):
    for rows in ([], [(0, [1.0], 1, "f")], [(0, [], 1, "f"), (5, [], 1, "f")]):
        assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_are_inner_products():
    random = np.random.default_rng(2)
    a, b = random.integers(-300, 300, (7, 13)), random.integers(-300, 300, (9, 13))
    assert (negatives.scores(negatives.pack_planes(b, 10), negatives.subset_sums(a)) == b @ a.T).all()
